{{base_report_columns}},
variation_id, AS_TEXT(clin_sig) AS clin_sig, AS_TEXT(conditions) AS conditions, hgmd_id, variant_class, phen
