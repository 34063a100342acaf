WITH candidates AS (
    SELECT * FROM {{loaded_calls}}
    WHERE NOT split_from_multi_allelic AND variant_allele_fraction >= 0.05 AND variant_allele_fraction < 0.2 AND ad[2] >= 5)
SELECT * EXCLUDE (adjusted_calls) FROM (SELECT {{report_columns}} FROM {{kept_candidates}})
