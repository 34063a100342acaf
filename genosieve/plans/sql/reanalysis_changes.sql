WITH candidates AS {{carried}},
judged AS (SELECT * FROM {{judged_candidates}} WHERE biospecimen_id IS NOT NULL),
known_before AS (
    SELECT chromosome, start, reference, alternate FROM {{pathogenic_assertions}} WHERE variation_id IS NOT NULL
    UNION SELECT chromosome, start, reference, alternate FROM hgmd_previous WHERE id IS NOT NULL AND variant_class LIKE 'DM%'),
known_now AS (
    SELECT chromosome, start, reference, alternate FROM {{updated_clinvar}}
    WHERE name IS NOT NULL AND list_has_any(clin_sig, ['Pathogenic', 'Likely_pathogenic'])
    UNION SELECT chromosome, start, reference, alternate FROM {{disease_mutations}} WHERE hgmd_id IS NOT NULL),
findings_before AS (
    SELECT biospecimen_id, chromosome, start, reference, alternate
    FROM (FROM judged WHERE passes UNION ALL FROM judged SEMI JOIN known_before USING (chromosome, start, reference, alternate))),
findings_now AS (
    SELECT biospecimen_id, chromosome, start, reference, alternate
    FROM (FROM judged WHERE passes UNION ALL FROM judged SEMI JOIN known_now USING (chromosome, start, reference, alternate)))
SELECT *, 'gained' AS difference FROM (FROM findings_now EXCEPT FROM findings_before)
UNION ALL
SELECT *, 'lost' FROM (FROM findings_before EXCEPT FROM findings_now)
