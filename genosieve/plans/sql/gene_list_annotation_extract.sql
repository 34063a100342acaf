WITH listed AS (SELECT symbol FROM {{gene_list_entries}} WHERE list_name = 'cardiac'),
in_genes AS (SELECT * FROM {{canonical_consequences}} WHERE symbol IN (FROM listed)),
extracted AS (
    SELECT 'consequences' AS table_name, * FROM in_genes
    UNION ALL BY NAME SELECT 'dbnsfp' AS table_name, * FROM dbnsfp
    UNION ALL BY NAME SELECT 'clinvar' AS table_name, * FROM {{pathogenic_assertions}} WHERE clinvar_gene IN (FROM listed)
    UNION ALL BY NAME SELECT 'hgmd' AS table_name, * FROM {{disease_mutations}} WHERE hgmd_gene IN (FROM listed))
SELECT table_name, chromosome, count(*) AS row_count, count(DISTINCT (start, reference, alternate)) AS variants
FROM extracted SEMI JOIN in_genes USING (chromosome, start, reference, alternate)
GROUP BY ALL
