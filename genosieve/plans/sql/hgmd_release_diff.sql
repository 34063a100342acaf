WITH releases AS (SELECT 'previous' AS release, * FROM hgmd_previous UNION ALL SELECT 'latest', * FROM hgmd),
contents AS (
    SELECT release, id,
           list_sort(list(DISTINCT (chromosome, start, reference, alternate, variant_class, phen, symbol))) AS content,
           list_sort(list(DISTINCT (chromosome, start, reference, alternate))) AS variants,
           bool_or(variant_class LIKE 'DM%') AS dm
    FROM releases WHERE id IS NOT NULL GROUP BY ALL)
SELECT id AS hgmd_id,
       CASE WHEN p.content IS NULL THEN 'added' WHEN l.content IS NULL THEN 'removed' ELSE 'changed' END AS difference,
       coalesce(p.dm, false) AS was_dm, coalesce(l.dm, false) AS is_dm,
       difference = 'changed' AND p.variants IS DISTINCT FROM l.variants AS moved
FROM (FROM contents WHERE release = 'previous') p FULL JOIN (FROM contents WHERE release = 'latest') l USING (id)
WHERE p.content IS DISTINCT FROM l.content
