SELECT file_id, chromosome, start, reference, alternate, split_from_multi_allelic, info_gnomad_3_1_1_af
FROM {{loaded_sites}}
