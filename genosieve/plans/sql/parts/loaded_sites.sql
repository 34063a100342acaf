-- Every loaded record with its variant key and its first genotype.
SELECT file_id,
       regexp_replace(contig_name, '(?i)^chr[^0-9XYM]*', '') AS chromosome,
       start + 1 AS start,
       reference_allele AS reference,
       CASE WHEN len(alternate_alleles) = 1 THEN alternate_alleles[1] END AS alternate,
       alternate_alleles, filters, split_from_multi_allelic,
       info_gnomad_3_1_1_af AS frequencies,
       info_gnomad_3_1_1_af[1] AS info_gnomad_3_1_1_af,
       info_topmed_af, genotypes,
       genotypes[1].sample_id AS biospecimen_id,
       genotypes[1].allele_depths AS ad,
       genotypes[1].depth AS dp,
       genotypes[1].calls AS calls
FROM vcf_records
