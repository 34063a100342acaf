SELECT * REPLACE (AS_TEXT(calls) AS calls) FROM {{split_alleles}}
