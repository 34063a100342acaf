WITH cohort AS (SELECT count(*) AS size FROM {{sequenced}})
SELECT chromosome, start, reference, alternate, count(DISTINCT biospecimen_id) AS samples, samples / size AS cohort_share,
       avg(variant_allele_fraction) AS mean_fraction, count(*) FILTER (filters = ['PASS']) / count(*) AS pass_share
FROM {{carried}}, cohort
WHERE biospecimen_id IS NOT NULL AND max_gnomad_topmed < maf
GROUP BY chromosome, start, reference, alternate, size HAVING samples >= 3 AND samples * 20 >= size
