WITH candidates AS {{carried}}
SELECT {{base_report_columns}}, hgmd_id, variant_class, phen
FROM {{judged_candidates}}
LEFT JOIN {{disease_mutations}} USING (chromosome, start, reference, alternate)
WHERE passes OR hgmd_id IS NOT NULL
