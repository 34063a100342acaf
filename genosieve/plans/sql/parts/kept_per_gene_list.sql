-- Reads `candidates`: those that each gene list keeps.
WITH listed AS (SELECT DISTINCT list_name, symbol FROM {{gene_list_entries}})
SELECT *
FROM {{judged_candidates}}
JOIN listed USING (symbol)
LEFT JOIN (SELECT a.*, list_name FROM {{pathogenic_assertions}} a JOIN listed ON symbol = clinvar_gene)
    USING (list_name, chromosome, start, reference, alternate)
LEFT JOIN (SELECT m.*, list_name FROM {{disease_mutations}} m JOIN listed ON symbol = hgmd_gene)
    USING (list_name, chromosome, start, reference, alternate)
WHERE passes OR variation_id IS NOT NULL OR hgmd_id IS NOT NULL
