SELECT file_id, chromosome, start, reference, alternate, called_at,
       bool_or(coalesce(valid_from <= called_at, true) AND coalesce(valid_to > called_at, true)) AS pathogenic_then,
       bool_or(valid_to IS NULL) AS pathogenic_now
FROM {{carried}}
JOIN vcf_files USING (file_id)
JOIN {{clinvar_history}} USING (chromosome, start, reference, alternate)
WHERE pathogenic
GROUP BY ALL HAVING pathogenic_then OR pathogenic_now
