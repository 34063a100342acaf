WITH missense AS (
    SELECT DISTINCT chromosome, start, reference, alternate, ensembl_transcript_id, hgvsp, hgvsp[:-4] AS residue,
           concat_ws(':', chromosome, start, reference, alternate) AS variant
    FROM consequences
    WHERE original_canonical AND regexp_full_match(hgvsp, 'p[.][A-Z][a-z]{2}[0-9]+[A-Z][a-z]{2}') AND hgvsp NOT LIKE '%Ter'),
known AS (
    SELECT ensembl_transcript_id, residue, variant AS supporter, hgvsp AS supporter_change
    FROM missense SEMI JOIN {{known_pathogenic_variants}} USING (chromosome, start, reference, alternate))
SELECT chromosome, start, reference, alternate, ensembl_transcript_id, hgvsp,
       count(DISTINCT supporter) AS supporters, bool_or(supporter_change = hgvsp) AS same_change, samples
FROM missense
JOIN {{variant_samples}} USING (chromosome, start, reference, alternate)
JOIN known USING (ensembl_transcript_id, residue)
WHERE supporter <> variant GROUP BY ALL
