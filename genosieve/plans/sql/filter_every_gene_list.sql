WITH candidates AS {{carried}}
SELECT list_name, {{report_columns}} FROM {{kept_per_gene_list}}
