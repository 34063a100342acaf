-- Reads `candidates`: each with its canonical consequences and predictions, and whether it is rare and damaging.
SELECT *,
       max_gnomad_topmed < maf AND (pred_count_ratio_d2t IS NULL OR pred_count_ratio_d2t BETWEEN dpc_l AND dpc_u) AS passes
FROM candidates
JOIN {{canonical_consequences}} USING (chromosome, start, reference, alternate)
LEFT JOIN {{damage_predictions}} USING (chromosome, start, reference, alternate)
