SELECT file_id,
       arg_min(fields, line_no) FILTER (starts_with(line, '#CHROM')) AS names,
       bool_or(starts_with(line, '##INFO=<ID=gnomad_3_1_1_AF,')) AS af_declared
FROM {{split_lines}} GROUP BY file_id
