WITH known AS {{known_pathogenic_variants}},
positions AS (SELECT DISTINCT chromosome, start AS position FROM known),
reported AS (
    SELECT DISTINCT chromosome, start, reference, alternate
    FROM {{deleterious}} ANTI JOIN known USING (chromosome, start, reference, alternate))
SELECT chromosome, start, reference, alternate,
       first(position ORDER BY abs(position - start), position) AS nearest_start,
       min(abs(position - start)) AS distance,
       count(*) FILTER (abs(position - start) <= 1000) AS known_nearby
FROM reported LEFT JOIN positions USING (chromosome) GROUP BY ALL
