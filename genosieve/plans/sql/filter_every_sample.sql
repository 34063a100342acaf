WITH samples AS (SELECT *, unnest(genotypes) AS g, generate_subscripts(genotypes, 1) AS sample_no FROM {{loaded_sites}}),
     sites AS (SELECT * REPLACE (g.sample_id AS biospecimen_id, g.allele_depths AS ad, g.depth AS dp, g.calls AS calls)
               FROM samples),
     thresholds AS {{default_thresholds}},
     candidates AS {{carried_sites}}
SELECT sample_no::INTEGER AS sample_no, {{report_columns}} FROM {{kept_candidates}}
