SELECT chromosome, start, reference, alternate, count(*) AS report_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM {{deleterious}} GROUP BY chromosome, start, reference, alternate
QUALIFY report_rows * 500 >= total_rows
