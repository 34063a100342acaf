-- Reads `candidates`: those that pass or that either database knows.
SELECT *
FROM {{judged_candidates}}
LEFT JOIN {{pathogenic_assertions}} USING (chromosome, start, reference, alternate)
LEFT JOIN {{disease_mutations}} USING (chromosome, start, reference, alternate)
WHERE passes OR variation_id IS NOT NULL OR hgmd_id IS NOT NULL
