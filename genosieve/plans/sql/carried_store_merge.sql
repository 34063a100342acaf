WITH newest AS (
    SELECT file_id, biospecimen_id FROM vcf_files
    WHERE biospecimen_id IS NOT NULL
      AND (file_id IN (SELECT file_id FROM vcf_records)
           OR file_id IN (SELECT file_id FROM {{vcf_file_checks}} WHERE accepted AND sample_matches))
    QUALIFY row_number() OVER (PARTITION BY biospecimen_id ORDER BY called_at DESC, file_id DESC) = 1),
offered AS (
    SELECT file_id, chromosome, start, reference, alternate, dp, variant_allele_fraction,
           AS_TEXT(adjusted_calls) AS adjusted_calls
    FROM (SELECT * FROM {{carried}} UNION ALL BY NAME SELECT * FROM {{delivered_carried}}))
SELECT biospecimen_id, chromosome, start, reference, alternate, file_id, dp, variant_allele_fraction, adjusted_calls
FROM offered JOIN newest USING (file_id)
QUALIFY row_number() OVER (PARTITION BY file_id, chromosome, start, reference, alternate
                           ORDER BY dp DESC NULLS LAST, variant_allele_fraction DESC NULLS LAST, adjusted_calls DESC) = 1
