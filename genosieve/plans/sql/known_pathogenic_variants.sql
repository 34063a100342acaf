SELECT chromosome, start, reference, alternate,
       CASE WHEN count(hgmd_id) = 0 THEN 'clinvar' WHEN count(variation_id) = 0 THEN 'hgmd' ELSE 'both' END AS sources,
       string_agg(DISTINCT variation_id, ',' ORDER BY variation_id) AS variation_ids,
       string_agg(DISTINCT hgmd_id, ',' ORDER BY hgmd_id) AS hgmd_ids
FROM (SELECT * FROM {{pathogenic_assertions}} UNION ALL BY NAME SELECT * FROM {{disease_mutations}})
WHERE coalesce(variation_id, hgmd_id) || chromosome || start || reference || alternate IS NOT NULL
GROUP BY chromosome, start, reference, alternate
