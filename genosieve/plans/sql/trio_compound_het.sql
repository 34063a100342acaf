WITH candidates AS (SELECT * FROM {{trio_calls}} WHERE variant_allele_fraction BETWEEN 0.2 AND 0.8),
hits AS (SELECT *, concat_ws(':', chromosome, start, reference, alternate) AS variant FROM {{kept_candidates}})
SELECT DISTINCT biospecimen_id, symbol, p.variant AS paternal_variant, m.variant AS maternal_variant
FROM hits p JOIN hits m USING (biospecimen_id, symbol)
WHERE p.father_fraction >= 0.2 AND p.mother_fraction < 0.2 AND m.mother_fraction >= 0.2 AND m.father_fraction < 0.2
  AND p.variant <> m.variant
