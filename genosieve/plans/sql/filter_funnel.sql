WITH annotated AS (SELECT DISTINCT chromosome, start, reference, alternate, true AS annotated FROM {{canonical_consequences}}),
predicted AS (
    SELECT chromosome, start, reference, alternate,
           bool_or(pred_count_ratio_d2t IS NULL OR pred_count_ratio_d2t BETWEEN 0.5 AND 1) AS damaging
    FROM {{damage_predictions}} GROUP BY ALL),
fates AS (
    SELECT file_id,
           CASE WHEN coalesce(len(alternate_alleles), 0) <> 1 THEN 'not_biallelic'
                WHEN coalesce(split_from_multi_allelic, true) THEN 'was_split'
                WHEN adjusted_calls IS NULL OR AS_TEXT(adjusted_calls) = '[0, 0]' THEN 'not_carried'
                WHEN annotated IS NULL THEN 'no_consequence'
                WHEN max_gnomad_topmed < maf AND coalesce(damaging, true) THEN 'kept_rare'
                WHEN sources IS NOT NULL THEN 'kept_known'
                WHEN NOT max_gnomad_topmed < maf THEN 'too_common'
                ELSE 'not_damaging'
           END AS fate
    FROM {{loaded_calls}}
    LEFT JOIN annotated USING (chromosome, start, reference, alternate)
    LEFT JOIN predicted USING (chromosome, start, reference, alternate)
    LEFT JOIN {{known_pathogenic_variants}} USING (chromosome, start, reference, alternate))
SELECT file_id, count(*) AS records,
       count(*) FILTER (fate = 'not_biallelic') AS not_biallelic,
       count(*) FILTER (fate = 'was_split') AS was_split,
       count(*) FILTER (fate = 'not_carried') AS not_carried,
       count(*) FILTER (fate = 'no_consequence') AS no_consequence,
       count(*) FILTER (fate = 'kept_rare') AS kept_rare,
       count(*) FILTER (fate = 'kept_known') AS kept_known,
       count(*) FILTER (fate = 'too_common') AS too_common,
       count(*) FILTER (fate = 'not_damaging') AS not_damaging
FROM fates GROUP BY file_id
