WITH checked AS {{checked_lines}},
counts AS (SELECT file_id, count(*) AS data_lines, count(reason) AS bad_lines FROM checked GROUP BY ALL),
steps AS (
    SELECT file_id, position - lag(position) OVER (PARTITION BY file_id, fields[1] ORDER BY line_no) AS step
    FROM (SELECT *, try_cast(fields[2] AS BIGINT) AS position FROM checked WHERE reason IS NULL)),
falls AS (SELECT file_id, count(*) AS out_of_order FROM steps WHERE step < 0 GROUP BY ALL)
SELECT file_id, coalesce(data_lines, 0) AS data_lines, coalesce(bad_lines, 0) AS bad_lines,
       greatest(coalesce(len(names), 0) - 9, 0)::INTEGER AS sample_count,
       names[10] AS first_sample,
       coalesce(names[10] = biospecimen_id, false) AS sample_matches,
       af_declared, af_declared AND names IS NOT NULL AS accepted,
       coalesce(out_of_order, 0) AS out_of_order
FROM {{file_headers}}
LEFT JOIN counts USING (file_id) LEFT JOIN falls USING (file_id) LEFT JOIN vcf_files USING (file_id)
