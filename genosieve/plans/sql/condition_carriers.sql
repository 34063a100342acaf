WITH kept AS {{deleterious}},
named AS (
    SELECT *, lower(regexp_replace(name, '^ +|[ ?]+$', '', 'g')) AS disease
    FROM (SELECT *, 'hgmd' AS source, phen AS name FROM kept UNION ALL SELECT *, 'clinvar', unnest(conditions) FROM kept))
SELECT disease, count(DISTINCT biospecimen_id) AS samples,
       count(DISTINCT (chromosome, start, reference, alternate)) AS variants,
       CASE WHEN count(DISTINCT source) = 2 THEN 'both' ELSE min(source) END AS sources
FROM named WHERE disease NOT IN ('', 'not provided') GROUP BY disease
