SELECT file_id, sample_name, records, coalesce(report_rows, 0) AS report_rows
FROM {{report_sample_names}}
LEFT JOIN (SELECT file_id, count(*) AS report_rows FROM {{deleterious}} GROUP BY ALL) USING (file_id)
