SELECT file_id, biospecimen_id, chromosome, start, reference, alternate, AS_TEXT(ad) AS ad, dp, variant_allele_fraction,
       AS_TEXT(calls) AS calls, AS_TEXT(adjusted_calls) AS adjusted_calls, AS_TEXT(filters) AS filters, max_gnomad_topmed
FROM {{carried}}
