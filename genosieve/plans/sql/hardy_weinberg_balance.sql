WITH counted AS (
    SELECT *, allele_count AS a FROM {{cohort_variant_counts}}, (SELECT count(*) AS n FROM {{sequenced}})
    WHERE chromosome IN (SELECT range::VARCHAR FROM range(1, 23))),
fractions AS (
    SELECT chromosome, start, reference, alternate, avg(variant_allele_fraction) AS het_fraction
    FROM {{carried}} WHERE adjusted_calls = [0, 1] GROUP BY ALL)
SELECT chromosome, start, reference, alternate, carriers - homozygous AS heterozygous,
       2 * allele_frequency * (1 - allele_frequency) * n AS expected_heterozygous,
       1 - heterozygous / nullif(expected_heterozygous, 0) AS inbreeding,
       least(1, list_sum(list_transform(range(greatest(0, a - n), homozygous + 1), lambda h: exp(
           lgamma(n + 1) + lgamma(a + 1) + lgamma(2 * n - a + 1) + (a - 2 * h) * ln(2)
           - lgamma(2 * n + 1) - lgamma(h + 1) - lgamma(a - 2 * h + 1) - lgamma(n - a + h + 1))))) AS p_value,
       p_value < 0.01::DOUBLE AS excess, het_fraction,
       excess OR coalesce(heterozygous >= 30 AND abs(het_fraction - 0.5) > 0.1, false) AS artifact
FROM counted LEFT JOIN fractions USING (chromosome, start, reference, alternate)
