WITH declarations AS (
    SELECT file_id, line_no, split_part(text, 'Description=', 1) AS head,
           CASE WHEN starts_with(line, '##INFO') THEN 'INFO' ELSE 'FORMAT' END AS section,
           regexp_extract(head, '<ID=([^,>]*)', 1) AS field_id
    FROM {{split_lines}}
    WHERE starts_with(line, '##INFO=<ID=') OR starts_with(line, '##FORMAT=<ID=')),
firsts AS (
    SELECT *,
           regexp_extract_all(head, ',Number=([^,>]*)', 1)[1] AS declared_number,
           regexp_extract_all(head, ',Type=([^,>]*)', 1)[1] AS declared_type,
           CASE declared_type WHEN 'Integer' THEN 'int' WHEN 'Float' THEN 'double' ELSE 'string' END AS element
    FROM (SELECT file_id, section, field_id, arg_min(head, line_no) AS head, count(*) AS declarations
          FROM declarations GROUP BY ALL))
SELECT file_id, section, field_id, declared_number, declared_type,
       CASE WHEN declared_type = 'Flag' THEN 'boolean' WHEN declared_number = '1' THEN element
            ELSE 'array<' || element || '>' END AS column_type,
       declarations
FROM firsts
