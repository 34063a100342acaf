WITH figures AS (
    SELECT file_id, coalesce(assay, 'unknown') AS assay,
           unnest(['variants', 'ti_tv_ratio', 'het_hom_ratio', 'mean_dp']) AS metric,
           unnest([variants::DOUBLE, ti_tv_ratio, het_hom_ratio, mean_dp]) AS metric_value
    FROM {{file_qc_metrics}} LEFT JOIN vcf_files USING (file_id)),
centred AS (SELECT *, median(metric_value) OVER (PARTITION BY assay, metric) AS assay_median FROM figures),
spread AS (SELECT *, median(abs(metric_value - assay_median)) OVER (PARTITION BY assay, metric) AS spread FROM centred)
SELECT file_id, metric, assay, metric_value, assay_median, (metric_value - assay_median) / (1.4826 * spread) AS robust_z
FROM spread WHERE spread > 0 AND abs(robust_z) > 3.5
