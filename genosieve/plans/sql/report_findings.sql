SELECT biospecimen_id, chromosome, start, reference, alternate,
       string_agg(DISTINCT symbol, ',' ORDER BY symbol) AS symbols,
       arg_min(vep_impact, list_position(['HIGH', 'MODERATE', 'LOW', 'MODIFIER'], vep_impact)) AS worst_impact,
       max(pred_count_ratio_d2t) AS max_ratio,
       count(variation_id) + count(hgmd_id) > 0 AS known,
       string_agg(DISTINCT variation_id, ',' ORDER BY variation_id) AS variation_ids,
       string_agg(DISTINCT hgmd_id, ',' ORDER BY hgmd_id) AS hgmd_ids,
       count(DISTINCT file_id) AS file_count,
       count(*) AS report_rows
FROM {{deleterious}} WHERE biospecimen_id IS NOT NULL GROUP BY ALL
