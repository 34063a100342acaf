SELECT * EXCLUDE (af_declared)
         REPLACE (AS_TEXT(alternate_alleles) AS alternate_alleles, AS_TEXT(filters) AS filters,
                  AS_TEXT(calls) AS calls, AS_TEXT(allele_depths) AS allele_depths)
FROM {{scanned_samples}}
