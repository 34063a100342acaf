WITH positions AS (
    SELECT biospecimen_id, chromosome, start,
           bool_and(len(list_filter(adjusted_calls, lambda c: c = 1)) > 1) AS homozygous
    FROM {{carried}}
    WHERE biospecimen_id IS NOT NULL AND list_contains(adjusted_calls, 1)
          AND chromosome IN (SELECT range::VARCHAR FROM range(1, 23))
    GROUP BY ALL),
marked AS (
    SELECT *, coalesce(NOT lag(homozygous) OVER strand OR start - lag(start) OVER strand > 1000000, true) AS opens
    FROM positions WINDOW strand AS (PARTITION BY biospecimen_id, chromosome ORDER BY start)),
islands AS (
    SELECT *, max(start) FILTER (opens) OVER (PARTITION BY biospecimen_id, chromosome ORDER BY start) AS island
    FROM marked),
stretches AS (
    SELECT biospecimen_id, count(*) AS sites, max(start) - min(start) + 1 AS bases,
           sites >= 25 AND bases >= 1000000 AND bases / sites <= 50000 AS is_run
    FROM islands WHERE homozygous GROUP BY biospecimen_id, chromosome, island)
SELECT biospecimen_id, sum(sites)::BIGINT AS homozygous_sites, max(sites) AS most_in_a_row,
       count(*) FILTER (is_run) AS runs, coalesce(sum(bases) FILTER (is_run), 0)::BIGINT AS run_bases
FROM stretches GROUP BY biospecimen_id
