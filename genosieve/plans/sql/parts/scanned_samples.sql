WITH samples AS (
    SELECT *, string_split(fields[8], ';') AS info, string_split(fields[9], ':') AS format_keys,
           unnest(CASE WHEN len(fields) > 9 THEN range(1, len(fields) - 8) ELSE [0] END) AS sample_no
    FROM {{checked_lines}} WHERE reason IS NULL),
texts AS (
    SELECT *,
           list_filter(info, lambda item: split_part(item, '=', 1) = 'gnomad_3_1_1_AF')[1] AS frequency_item,
           split_part(substr(frequency_item, len('gnomad_3_1_1_AF=') + 1), ',', 1) AS frequency,
           CASE WHEN sample_no > 0 THEN string_split(fields[9 + sample_no], ':') END AS sample_values,
           sample_values[list_position(format_keys, 'GT')] AS gt,
           sample_values[list_position(format_keys, 'AD')] AS ad,
           sample_values[list_position(format_keys, 'DP')] AS dp,
           '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|(?i:nan)' AS number
    FROM samples)
SELECT file_id, line_no, sample_no::INTEGER AS sample_no,
       fields[1] AS contig_name,
       try_cast(fields[2] AS BIGINT) - 1 AS start,
       fields[4] AS reference_allele,
       CASE WHEN fields[5] = '.' THEN [] ELSE string_split(fields[5], ',') END AS alternate_alleles,
       CASE WHEN regexp_full_match(fields[6], number) THEN try_cast(fields[6] AS DOUBLE) END AS qual,
       CASE WHEN fields[7] = '.' THEN [] ELSE string_split(fields[7], ';') END AS filters,
       len(list_filter(info, lambda item: split_part(item, '=', 1) = 'OLD_MULTIALLELIC')) > 0 AS split_from_multi_allelic,
       CASE WHEN regexp_full_match(frequency, number) THEN try_cast(frequency AS DOUBLE) END AS info_gnomad_3_1_1_af,
       CASE WHEN sample_no > 0 THEN names[9 + sample_no] END AS sample_id,
       list_transform(string_split(replace(gt, '|', '/'), '/'), lambda piece:
           CASE WHEN piece = '.' THEN -1
                WHEN regexp_full_match(piece, '[+-]?[0-9]+') THEN try_cast(piece AS INTEGER) END) AS calls,
       list_transform(string_split(nullif(ad, '.'), ','), lambda piece:
           CASE WHEN regexp_full_match(piece, '[+-]?[0-9]+') THEN try_cast(piece AS INTEGER) END) AS allele_depths,
       CASE WHEN regexp_full_match(dp, '[+-]?[0-9]+') THEN try_cast(dp AS INTEGER) END AS depth,
       af_declared
FROM texts
