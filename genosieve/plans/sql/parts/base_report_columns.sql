file_id, chromosome, start, reference, alternate,
consequence, vep_impact, symbol, ensembl_gene_id, refseq_mrna_id, hgvsc, hgvsp,
AS_TEXT(ad) AS ad, dp, variant_allele_fraction, AS_TEXT(calls) AS calls, AS_TEXT(adjusted_calls) AS adjusted_calls,
AS_TEXT(filters) AS filters, biospecimen_id, info_gnomad_3_1_1_af, max_gnomad_topmed,
damage_pred_count, pred_count_ratio_d2t, twinsuk_af, alspac_af, uk10k_af
