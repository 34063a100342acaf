WITH alleles AS (
    SELECT * EXCLUDE (alternate), unnest(alternate_alleles) AS alternate,
           generate_subscripts(alternate_alleles, 1)::INTEGER AS allele_no
    FROM {{loaded_sites}}
    WHERE len(alternate_alleles) > 1),
tails AS (
    SELECT *, len(list_filter(range(1, least(len(reference), len(alternate))),
                              lambda n: right(reference, n) = right(alternate, n))) AS tail
    FROM alleles
    WHERE regexp_full_match(alternate, '[ACGT]+')),
cut AS (
    SELECT * REPLACE (left(reference, len(reference) - tail) AS reference, left(alternate, len(alternate) - tail) AS alternate)
    FROM tails),
heads AS (
    SELECT *, len(list_filter(range(1, least(len(reference), len(alternate))),
                              lambda n: left(reference, n) = left(alternate, n))) AS head
    FROM cut)
SELECT file_id, chromosome, start + head AS start,
       substr(reference, head + 1) AS reference, substr(alternate, head + 1) AS alternate,
       allele_no, biospecimen_id,
       list_sum(list_filter(ad, lambda depth, place: place <> allele_no + 1))::BIGINT AS other_depth,
       ad[allele_no + 1] AS alt_depth,
       list_transform(calls, lambda c: CASE WHEN c = allele_no THEN 1 WHEN c > 0 THEN 0 ELSE c END) AS calls,
       frequencies[allele_no] AS info_gnomad_3_1_1_af
FROM heads
