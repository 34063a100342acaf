WITH classed AS (
    SELECT coalesce(caller, 'unknown') AS caller,
           CASE WHEN coalesce(len(calls), 0) = 0 OR len(list_filter(calls, lambda c: c >= 0)) < len(calls) THEN 'missing'
                WHEN len(list_filter(calls, lambda c: c = 0)) = len(calls) THEN 'hom_ref'
                WHEN NOT list_contains(calls, 0) THEN 'hom_alt'
                ELSE 'het' END AS called_as,
           CASE WHEN variant_allele_fraction < 0.2 THEN 'hom_ref' WHEN variant_allele_fraction <= 0.8 THEN 'het'
                WHEN variant_allele_fraction > 0.8 THEN 'hom_alt' ELSE 'no_fraction' END AS adjusted_to
    FROM {{loaded_calls}} LEFT JOIN vcf_files USING (file_id)
    WHERE NOT split_from_multi_allelic AND len(alternate_alleles) = 1)
SELECT *, count(*) AS records, count(*) / sum(count(*)) OVER (PARTITION BY caller) AS caller_share
FROM classed GROUP BY caller, called_as, adjusted_to
