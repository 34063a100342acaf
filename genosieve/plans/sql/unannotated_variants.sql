WITH missing AS (
    SELECT chromosome, start, reference, alternate,
           count(DISTINCT biospecimen_id) AS samples, bool_or(max_gnomad_topmed < maf) AS rare
    FROM {{carried}} ANTI JOIN {{canonical_consequences}} USING (chromosome, start, reference, alternate)
    GROUP BY ALL)
SELECT chromosome, start, reference, alternate, coalesce(reason, 'absent') AS reason, samples, rare,
       (SELECT string_agg(ensembl_gene_id, ',' ORDER BY ensembl_gene_id) FROM genes g
        WHERE g.chromosome = missing.chromosome AND missing.start BETWEEN gene_start AND gene_end) AS gene_ids
FROM missing
LEFT JOIN (SELECT DISTINCT chromosome, start, reference, alternate, 'no_canonical' AS reason FROM consequences)
    USING (chromosome, start, reference, alternate)
