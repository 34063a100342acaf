WITH candidates AS (
    SELECT * REPLACE (greatest(max_gnomad_topmed, coalesce(info_topmed_af, 0)) AS max_gnomad_topmed) FROM {{carried}})
SELECT {{report_columns}}, info_topmed_af FROM {{kept_candidates}}
