SELECT DISTINCT genotypes[1].sample_id AS biospecimen_id FROM vcf_records WHERE genotypes[1].sample_id IS NOT NULL
