-- The variants that the first sample of each accepted VCF file carries.
WITH sites AS (
    SELECT file_id, line_no, regexp_replace(contig_name, '(?i)^chr[^0-9XYM]*', '') AS chromosome, start + 1 AS start,
           reference_allele AS reference, CASE WHEN len(alternate_alleles) = 1 THEN alternate_alleles[1] END AS alternate,
           filters, split_from_multi_allelic, info_gnomad_3_1_1_af,
           sample_id AS biospecimen_id, allele_depths AS ad, depth AS dp, calls
    FROM {{scanned_samples}} WHERE sample_no = 1 AND af_declared),
thresholds AS {{default_thresholds}}
SELECT * FROM {{carried_sites}}
