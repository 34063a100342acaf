WITH benign AS (
    SELECT DISTINCT chromosome, start, reference, alternate, true AS called_benign FROM clinvar
    WHERE list_has_any(clin_sig, ['Benign', 'Likely_benign', 'Benign/Likely_benign'])),
frequent AS (
    SELECT chromosome, start, reference, alternate, max(frequency) AS max_cohort_af
    FROM (SELECT *, unnest([twinsuk_af, alspac_af, uk10k_af]) AS frequency FROM dbnsfp)
    WHERE NOT isnan(frequency) GROUP BY ALL)
SELECT chromosome, start, reference, alternate, sources, coalesce(called_benign, false) AS called_benign, max_cohort_af
FROM {{known_pathogenic_variants}}
LEFT JOIN benign USING (chromosome, start, reference, alternate)
LEFT JOIN frequent USING (chromosome, start, reference, alternate)
WHERE called_benign OR max_cohort_af >= 0.01
