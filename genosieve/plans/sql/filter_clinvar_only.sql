WITH candidates AS {{carried}}
SELECT {{base_report_columns}}, variation_id, AS_TEXT(clin_sig) AS clin_sig, AS_TEXT(conditions) AS conditions
FROM {{judged_candidates}}
LEFT JOIN {{pathogenic_assertions}} USING (chromosome, start, reference, alternate)
WHERE passes OR variation_id IS NOT NULL
