WITH sites AS (SELECT *, [other_depth, alt_depth] AS ad, false AS split_from_multi_allelic FROM {{split_alleles}}),
     thresholds AS {{default_thresholds}},
     candidates AS {{carried_sites}}
SELECT file_id, biospecimen_id, chromosome, start, reference, alternate, allele_no, consequence, vep_impact, symbol,
       variant_allele_fraction, AS_TEXT(adjusted_calls) AS adjusted_calls, max_gnomad_topmed, pred_count_ratio_d2t,
       variation_id, hgmd_id
FROM {{kept_candidates}}
