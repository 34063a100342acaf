SELECT * EXCLUDE (clinvar_gene, hgmd_gene) REPLACE (AS_TEXT(clin_sig) AS clin_sig, AS_TEXT(conditions) AS conditions)
FROM {{canonical_consequences}}
LEFT JOIN {{damage_predictions}} USING (chromosome, start, reference, alternate)
LEFT JOIN {{pathogenic_assertions}} USING (chromosome, start, reference, alternate)
LEFT JOIN {{disease_mutations}} USING (chromosome, start, reference, alternate)
WHERE alternate IS NOT NULL
