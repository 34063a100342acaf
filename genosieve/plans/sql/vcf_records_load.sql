WITH loaded AS (
    SELECT file_id, count(DISTINCT line_no) AS lines, count(*) FILTER (sample_no > 0) AS samples,
           count(*) FILTER (list_max(calls) > 0) AS variants
    FROM {{scanned_samples}} WHERE af_declared GROUP BY file_id),
left_out AS (
    SELECT file_id, count(*) AS skipped FROM {{checked_lines}} WHERE reason IS NOT NULL OR NOT af_declared GROUP BY ALL)
SELECT file_id, CASE WHEN names IS NULL THEN 'no_header' WHEN NOT af_declared THEN 'no_frequency_field' END AS reason,
       coalesce(lines, 0) AS records, coalesce(samples, 0) AS genotypes, coalesce(variants, 0) AS variant_genotypes,
       coalesce(skipped, 0) AS skipped
FROM {{file_headers}} LEFT JOIN loaded USING (file_id) LEFT JOIN left_out USING (file_id)
