WITH usable AS (
    SELECT file_id, biospecimen_id,
           (variant_allele_fraction >= 0.2)::INTEGER + (variant_allele_fraction > 0.8)::INTEGER AS copies,
           (father_fraction > 0.8)::INTEGER + (mother_fraction > 0.8)::INTEGER AS fewest,
           (father_fraction >= 0.2)::INTEGER + (mother_fraction >= 0.2)::INTEGER AS most
    FROM {{trio_calls}}
    WHERE chromosome IN (SELECT n::VARCHAR FROM range(1, 23) r(n)) AND copies + fewest IS NOT NULL)
SELECT file_id, biospecimen_id, count(*) AS records, count(*) FILTER (copies < fewest OR copies > most) AS errors,
       errors / records AS error_rate
FROM usable GROUP BY file_id, biospecimen_id
