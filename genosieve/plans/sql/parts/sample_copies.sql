SELECT biospecimen_id, chromosome, start, reference, alternate,
       least(2, max(len(list_filter(adjusted_calls, lambda c: c = 1)))) AS copies
FROM {{carried}} WHERE biospecimen_id IS NOT NULL GROUP BY ALL HAVING copies > 0
