SELECT chromosome, start, reference, alternate,
       arg_min(vep_impact, list_position(['MODERATE', 'LOW', 'MODIFIER'], vep_impact))
           FILTER (original_canonical) AS canonical_impact,
       string_agg(DISTINCT ensembl_transcript_id, ',' ORDER BY ensembl_transcript_id)
           FILTER (vep_impact = 'HIGH') AS transcripts,
       count(DISTINCT biospecimen_id) AS samples
FROM {{carried}} JOIN consequences USING (chromosome, start, reference, alternate)
WHERE max_gnomad_topmed < maf
GROUP BY ALL
HAVING count(*) FILTER (vep_impact = 'HIGH') > 0 AND count(*) FILTER (vep_impact = 'HIGH' AND original_canonical) = 0
