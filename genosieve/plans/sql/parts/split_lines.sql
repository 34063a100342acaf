SELECT *, string_split(text, chr(9)) AS fields FROM (SELECT *, regexp_replace(line, '\r$', '') AS text FROM vcf_lines)
