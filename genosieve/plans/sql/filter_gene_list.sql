SELECT * EXCLUDE (list_name) FROM {{filter_every_gene_list}} WHERE list_name = 'cardiac'
