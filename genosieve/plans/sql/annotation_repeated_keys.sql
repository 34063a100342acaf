WITH usable AS (
    SELECT 'consequences' AS table_name, * FROM consequences WHERE original_canonical
    UNION ALL BY NAME SELECT 'dbnsfp' AS table_name, * FROM dbnsfp
    UNION ALL BY NAME SELECT 'clinvar' AS table_name, * FROM clinvar
                      WHERE list_has_any(clin_sig, ['Pathogenic', 'Likely_pathogenic'])
    UNION ALL BY NAME SELECT 'hgmd' AS table_name, * FROM hgmd WHERE variant_class LIKE 'DM%')
SELECT table_name, chromosome, start, reference, alternate, count(*) AS row_count, count(DISTINCT usable) AS distinct_rows
FROM usable
WHERE chromosome || start || reference || alternate IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
