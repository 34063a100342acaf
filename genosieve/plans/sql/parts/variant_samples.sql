SELECT chromosome, start, reference, alternate, count(DISTINCT biospecimen_id) AS samples FROM {{carried}} GROUP BY ALL
