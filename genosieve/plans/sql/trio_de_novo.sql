WITH candidates AS (
    SELECT * FROM {{trio_calls}}
    WHERE AS_TEXT(adjusted_calls) <> '[0, 0]' AND ad[1]::BIGINT + ad[2] >= 10 AND father_reads >= 10 AND mother_reads >= 10
      AND father.allele_depths[2] = 0 AND mother.allele_depths[2] = 0)
SELECT file_id, biospecimen_id, chromosome, start, reference, alternate,
       max(variant_allele_fraction) AS child_fraction, string_agg(DISTINCT symbol, ',' ORDER BY symbol) AS symbols
FROM {{kept_candidates}} GROUP BY ALL
