-- Reads `sites` and `thresholds`: each site with the calls that its reads support.
SELECT *,
       greatest(coalesce(info_gnomad_3_1_1_af, 0), 0) AS max_gnomad_topmed,
       CASE WHEN variant_allele_fraction IS NULL THEN calls
            WHEN variant_allele_fraction < aaf THEN [0, 0]
            WHEN variant_allele_fraction <= 1 - aaf THEN [0, 1]
            ELSE [1, 1]
       END AS adjusted_calls
FROM (SELECT *, ad[2]::DOUBLE / nullif(ad[1]::BIGINT + ad[2], 0) AS variant_allele_fraction FROM sites), thresholds
