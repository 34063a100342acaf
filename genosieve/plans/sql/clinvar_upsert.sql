SELECT * REPLACE (AS_TEXT(clin_sig) AS clin_sig, AS_TEXT(conditions) AS conditions) FROM {{updated_clinvar}}
