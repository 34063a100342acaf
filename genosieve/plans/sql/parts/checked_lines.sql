SELECT *,
       CASE WHEN names IS NULL THEN 'no_header'
            WHEN len(fields) < 8 OR len(fields) <> len(names) THEN 'field_count'
            WHEN NOT regexp_full_match(fields[2], '0*[1-9][0-9]{0,9}') OR try_cast(fields[2] AS DOUBLE) > 2147483647
                THEN 'bad_position'
            WHEN NOT regexp_full_match(fields[4], '[ACGTNacgtn]+') THEN 'bad_reference'
       END AS reason
FROM {{split_lines}} JOIN {{file_headers}} USING (file_id)
WHERE text <> '' AND NOT starts_with(text, '#')
