WITH people AS (SELECT * FROM biospecimens JOIN {{sequenced}} USING (biospecimen_id) WHERE affected IS NOT NULL),
per_gene AS (
    SELECT symbol,
           count(DISTINCT biospecimen_id) FILTER (affected) AS a, count(DISTINCT biospecimen_id) FILTER (NOT affected) AS b,
           (SELECT count(*) FROM people WHERE affected) AS cases, (SELECT count(*) FROM people WHERE NOT affected) AS controls
    FROM {{deleterious}} JOIN people USING (biospecimen_id) WHERE symbol IS NOT NULL GROUP BY symbol),
tails AS (
    SELECT symbol, a, b, cases, controls,
           sum(exp(lgamma(cases + 1) - lgamma(k + 1) - lgamma(cases - k + 1)
                   + lgamma(controls + 1) - lgamma(a + b - k + 1) - lgamma(controls - a - b + k + 1)
                   - lgamma(cases + controls + 1) + lgamma(a + b + 1) + lgamma(cases + controls - a - b + 1))) AS p
    FROM (SELECT *, unnest(generate_series(a, least(a + b, cases))) AS k FROM per_gene) GROUP BY ALL)
SELECT symbol, a AS case_carriers, b AS control_carriers, cases, controls,
       (a + 0.5::DOUBLE) * (controls - b + 0.5::DOUBLE) / ((cases - a + 0.5::DOUBLE) * (b + 0.5::DOUBLE)) AS odds_ratio,
       CASE WHEN p < 1e-300 THEN 0 ELSE least(p, 1) END AS p_value
FROM tails
