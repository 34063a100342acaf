SELECT rank() OVER (ORDER BY sort_key, start) AS sort_rank, *
FROM (SELECT CASE WHEN chromosome IN ('X', 'Y', 'x', 'y') THEN '2' || chromosome
                  ELSE right('00' || left(chromosome, 2), 2) END AS sort_key, *
      FROM {{filter_all_genes}})
