SELECT *,
       father.allele_depths[1]::BIGINT + father.allele_depths[2] AS father_reads,
       mother.allele_depths[1]::BIGINT + mother.allele_depths[2] AS mother_reads,
       father.allele_depths[2] / nullif(father_reads, 0) AS father_fraction,
       mother.allele_depths[2] / nullif(mother_reads, 0) AS mother_fraction
FROM (SELECT *,
             list_filter(genotypes, lambda g: g.sample_id = father_id)[1] AS father,
             list_filter(genotypes, lambda g: g.sample_id = mother_id)[1] AS mother
      FROM {{loaded_calls}} JOIN biospecimens USING (biospecimen_id)
      WHERE NOT split_from_multi_allelic AND alternate IS NOT NULL
        AND biospecimen_id <> father_id AND biospecimen_id <> mother_id AND father_id <> mother_id)
WHERE father.sample_id IS NOT NULL AND mother.sample_id IS NOT NULL
