SELECT chromosome, start, reference, alternate,
       consequence, vep_impact, symbol, ensembl_gene_id, refseq_mrna_id, hgvsc, hgvsp
FROM consequences
WHERE original_canonical
