WITH sets AS (
    SELECT file_id, list(DISTINCT concat_ws(':', chromosome, start, reference, alternate)) AS variants
    FROM {{carried}} GROUP BY file_id),
pairs AS (
    SELECT file_id, lag(file_id) OVER by_time AS previous_file_id, biospecimen_id,
           coalesce(variants, []) AS now, coalesce(lag(variants) OVER by_time, []) AS earlier
    FROM vcf_files LEFT JOIN sets USING (file_id)
    WHERE biospecimen_id IS NOT NULL AND file_id IN (SELECT file_id FROM vcf_records)
    WINDOW by_time AS (PARTITION BY biospecimen_id ORDER BY called_at, file_id))
SELECT file_id, previous_file_id, biospecimen_id,
       len(list_intersect(now, earlier)) AS shared, len(now) - shared AS gained, len(earlier) - shared AS lost,
       shared / nullif(shared + gained + lost, 0) AS concordance
FROM pairs WHERE previous_file_id IS NOT NULL
