SELECT * FROM {{filter_all_genes}}
