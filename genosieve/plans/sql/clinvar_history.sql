WITH versions AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY name ORDER BY changed_at, change_id) AS valid_to FROM {{valid_changes}}
    UNION ALL BY NAME
    SELECT *, 'upsert' AS change_type, (SELECT min(changed_at) FROM {{valid_changes}} v WHERE v.name = c.name) AS valid_to
    FROM clinvar c WHERE name IS NOT NULL)
SELECT DISTINCT name, chromosome, start, reference, alternate,
       coalesce(list_has_any(clin_sig, ['Pathogenic', 'Likely_pathogenic']), false) AS pathogenic,
       changed_at AS valid_from, valid_to
FROM versions
WHERE change_type = 'upsert' AND coalesce(changed_at <> valid_to, true)
