SELECT chromosome, start, reference, alternate, damage_pred_count,
       CASE WHEN isfinite(damaging) AND isfinite(total) AND total <> 0 THEN damaging / total END AS pred_count_ratio_d2t,
       twinsuk_af, alspac_af, uk10k_af
FROM (SELECT *,
             try_cast(string_split(damage_pred_count, '_')[1] AS DOUBLE) AS damaging,
             try_cast(string_split(damage_pred_count, '_')[2] AS DOUBLE) AS total
      FROM dbnsfp)
