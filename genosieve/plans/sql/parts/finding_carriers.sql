SELECT DISTINCT biospecimen_id, chromosome, start, reference, alternate
FROM {{deleterious}} WHERE biospecimen_id IS NOT NULL AND list_contains(adjusted_calls, 1)
