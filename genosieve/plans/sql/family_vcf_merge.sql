WITH members AS (
    SELECT family_id, biospecimen_id FROM biospecimens SEMI JOIN {{sequenced}} USING (biospecimen_id)
    WHERE family_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY family_id) >= 2),
cells AS (
    SELECT family_id, biospecimen_id, chromosome, start, reference, alternate,
           if(len(adjusted_calls) = 0, '.',
              array_to_string(list_transform(adjusted_calls, lambda c: if(c >= 0, c::VARCHAR, '.')), '/'))
           || ':' || coalesce(dp::VARCHAR, '.') AS cell
    FROM {{carried}} JOIN members USING (biospecimen_id)
    QUALIFY row_number() OVER (
        PARTITION BY biospecimen_id, chromosome, start, reference, alternate
        ORDER BY dp DESC NULLS LAST, variant_allele_fraction DESC NULLS LAST, AS_TEXT(adjusted_calls) DESC) = 1)
SELECT family_id, chromosome, start, reference, alternate,
       string_agg(biospecimen_id, chr(9) ORDER BY biospecimen_id) AS samples,
       string_agg(coalesce(cell, './.:.'), chr(9) ORDER BY biospecimen_id) AS genotypes
FROM (SELECT DISTINCT family_id, chromosome, start, reference, alternate FROM cells)
JOIN members USING (family_id)
LEFT JOIN cells USING (family_id, biospecimen_id, chromosome, start, reference, alternate)
GROUP BY family_id, chromosome, start, reference, alternate
