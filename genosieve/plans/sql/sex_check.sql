WITH on_x AS (SELECT * FROM {{carried}} WHERE chromosome IN ('X', 'x'))
SELECT biospecimen_id, count(variant_allele_fraction) AS x_calls,
       count(*) FILTER (variant_allele_fraction <= 0.8) / nullif(x_calls, 0) AS het_share,
       CASE WHEN x_calls < 4 THEN NULL WHEN het_share < 0.2 THEN 'male' ELSE 'female' END AS inferred_sex,
       sex AS reported_sex,
       CASE WHEN sex IN ('male', 'female') THEN sex <> inferred_sex END AS mismatch
FROM biospecimens LEFT JOIN on_x USING (biospecimen_id) GROUP BY biospecimen_id, sex
