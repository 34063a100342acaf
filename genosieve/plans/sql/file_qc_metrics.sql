WITH classed AS (
    SELECT *,
           upper(reference) IN ('A', 'C', 'G', 'T') AND upper(alternate) IN ('A', 'C', 'G', 'T')
               AND upper(reference) <> upper(alternate) AS snv,
           (upper(reference) IN ('A', 'G')) = (upper(alternate) IN ('A', 'G')) AS same_ring
    FROM {{carried}})
SELECT file_id, count(*) AS variants, count(*) FILTER (snv) AS snvs,
       count(*) FILTER (snv AND same_ring) / nullif(count(*) FILTER (snv AND NOT same_ring), 0) AS ti_tv_ratio,
       count(*) FILTER (variant_allele_fraction <= 0.8)
           / nullif(count(*) FILTER (variant_allele_fraction > 0.8), 0) AS het_hom_ratio,
       avg(dp) AS mean_dp, median(dp::DOUBLE) AS median_dp, count(*) FILTER (filters = ['PASS']) / count(*) AS pass_share
FROM classed GROUP BY file_id
