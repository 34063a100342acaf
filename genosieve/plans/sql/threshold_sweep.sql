WITH thresholds AS (
    SELECT maf::DOUBLE AS maf, dpc_l::DOUBLE AS dpc_l, 1::DOUBLE AS dpc_u, aaf::DOUBLE AS aaf
    FROM unnest([0.00001, 0.0001, 0.001, 0.01]) m(maf), unnest([0.3, 0.5, 0.7]) d(dpc_l), unnest([0.1, 0.2, 0.3]) a(aaf)),
sites AS {{loaded_sites}},
candidates AS {{carried_sites}}
SELECT maf, dpc_l, aaf,
       count(file_id) AS report_rows,
       count(*) FILTER (NOT passes) AS rescued_rows,
       count(DISTINCT (chromosome, start, reference, alternate)) FILTER (file_id IS NOT NULL) AS variants,
       count(DISTINCT biospecimen_id) AS samples
FROM thresholds LEFT JOIN {{kept_candidates}} USING (maf, dpc_l, aaf)
GROUP BY ALL
