SELECT chromosome, start, reference, alternate,
       variation_id, AS_TEXT(clin_sig) AS clin_sig, AS_TEXT(conditions) AS conditions, clinvar_gene AS gene
FROM {{pathogenic_assertions}}
