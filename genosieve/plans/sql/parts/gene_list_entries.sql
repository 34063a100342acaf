SELECT list_name, line_no, replace(replace(value, chr(160), ''), chr(10), '') AS symbol FROM gene_lists
