WITH ids AS (SELECT *, unnest([variation_id, hgmd_id]) AS id FROM {{deleterious}})
SELECT chromosome, start, reference, alternate,
       concat_ws(chr(9), 'chr' || chromosome, start, coalesce(string_agg(DISTINCT id, ';' ORDER BY id), '.'),
                 reference, alternate, '.', '.', 'CARRIERS=' || count(DISTINCT biospecimen_id)) AS line
FROM ids GROUP BY chromosome, start, reference, alternate
