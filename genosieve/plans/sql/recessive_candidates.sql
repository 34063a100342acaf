WITH hits AS (
    SELECT biospecimen_id, symbol, max(len(list_filter(adjusted_calls, lambda c: c = 1))) AS copies
    FROM {{deleterious}} WHERE biospecimen_id IS NOT NULL AND symbol IS NOT NULL
    GROUP BY biospecimen_id, symbol, chromosome, start, reference, alternate)
SELECT biospecimen_id, symbol,
       count(*) FILTER (copies >= 2) AS homozygous_variants, count(*) FILTER (copies = 1) AS heterozygous_variants,
       CASE WHEN max(copies) >= 2 THEN 'homozygous' ELSE 'two_heterozygous' END AS pattern
FROM hits GROUP BY biospecimen_id, symbol HAVING homozygous_variants >= 1 OR heterozygous_variants >= 2
