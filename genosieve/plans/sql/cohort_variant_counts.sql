SELECT chromosome, start, reference, alternate,
       count(*) AS carriers, count(*) FILTER (copies = 2) AS homozygous, sum(copies)::BIGINT AS allele_count,
       sum(copies) / (SELECT 2 * count(*) FROM {{sequenced}}) AS allele_frequency
FROM {{sample_copies}} GROUP BY chromosome, start, reference, alternate
