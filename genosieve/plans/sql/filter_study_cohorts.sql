SELECT study_id, {{report_columns}}
FROM {{deleterious}} JOIN biospecimens USING (biospecimen_id)
WHERE study_id IN ('ST_VORNEL', 'ST_KASPIT')
