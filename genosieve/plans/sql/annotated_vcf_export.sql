WITH candidates AS {{delivered_carried}},
kept AS (SELECT DISTINCT file_id, line_no, 'DELETERIOUS' AS verdict FROM {{kept_candidates}}),
effects AS (
    SELECT chromosome, start, reference, alternate, string_agg(DISTINCT gene, ',' ORDER BY gene) AS symbols,
           arg_min(vep_impact, list_position(['HIGH', 'MODERATE', 'LOW', 'MODIFIER'], vep_impact)) AS impact
    FROM (SELECT *, nullif(regexp_replace(symbol, '[^A-Za-z0-9.-]', '_', 'g'), '') AS gene
          FROM {{canonical_consequences}})
    GROUP BY chromosome, start, reference, alternate),
records AS (
    SELECT file_id, line_no, fields, regexp_replace(fields[1], '(?i)^chr[^0-9XYM]*', '') AS chromosome,
           try_cast(fields[2] AS BIGINT) AS start, fields[4] AS reference,
           CASE WHEN fields[5] <> '.' AND NOT contains(fields[5], ',') THEN fields[5] END AS alternate
    FROM {{checked_lines}} WHERE reason IS NULL AND af_declared),
annotated AS (
    SELECT *, concat_ws(';', 'GENES=' || symbols, 'IMPACT=' || impact, 'KNOWN=' || sources, verdict) AS added,
           CASE WHEN added = '' THEN fields[8] WHEN fields[8] IN ('.', '') THEN added
                ELSE fields[8] || ';' || added END AS info
    FROM records
    LEFT JOIN effects USING (chromosome, start, reference, alternate)
    LEFT JOIN {{known_pathogenic_variants}} USING (chromosome, start, reference, alternate)
    LEFT JOIN kept USING (file_id, line_no))
SELECT file_id, line_no, array_to_string(fields[:7] || [info] || fields[9:], chr(9)) AS line FROM annotated
