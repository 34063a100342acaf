WITH known AS (
    SELECT symbol, count(*) AS consequence_rows FROM {{canonical_consequences}} WHERE symbol IS NOT NULL GROUP BY ALL),
entries AS (
    SELECT *, trim(symbol, ' ' || chr(9)) AS bare,
           row_number() OVER (PARTITION BY list_name, symbol ORDER BY line_no) AS occurrence
    FROM {{gene_list_entries}} LEFT JOIN known USING (symbol)),
judged AS (
    SELECT *,
           CASE WHEN bare = '' THEN 'blank' WHEN occurrence > 1 THEN 'repeat' WHEN consequence_rows > 0 THEN 'ok'
                WHEN nearest IS NOT NULL THEN 'near_miss' ELSE 'unknown' END AS status
    FROM (SELECT *, (SELECT min(k.symbol) FROM known k
                     WHERE translate(k.symbol, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
                         = translate(bare, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')) AS nearest
          FROM entries))
SELECT list_name, line_no, symbol, status, CASE WHEN status = 'near_miss' THEN nearest END AS suggestion,
       coalesce(consequence_rows, 0) AS consequence_rows
FROM judged
