WITH findings AS (
    SELECT *, unnest(['study_impact', 'study', 'impact', 'total']) AS group_level
    FROM {{report_findings}} LEFT JOIN biospecimens USING (biospecimen_id))
SELECT group_level,
       CASE WHEN group_level LIKE 'study%' THEN coalesce(study_id, 'unknown') ELSE 'ALL' END AS study_id,
       CASE WHEN group_level LIKE '%impact' THEN coalesce(worst_impact, 'unknown') ELSE 'ALL' END AS worst_impact,
       count(*) AS findings, count(*) FILTER (known) AS known_findings,
       count(DISTINCT biospecimen_id) AS samples, count(DISTINCT (chromosome, start, reference, alternate)) AS variants
FROM findings GROUP BY 1, 2, 3
