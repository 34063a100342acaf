WITH assertions AS (
    SELECT *,
           flatten(list_transform(clin_sig, lambda term: string_split(lower(term), '/'))) AS pieces,
           list_transform(string_split(geneinfo, '|'), lambda gene: split_part(gene, ':', 1)) AS gene_names
    FROM clinvar WHERE name IS NOT NULL)
SELECT chromosome, start, reference, alternate, symbol, name AS variation_id,
       bool_or(NOT list_has_any(clin_sig, ['Pathogenic', 'Likely_pathogenic'])) AS wording_missed,
       bool_or(symbol <> gene_names[1]) AS gene_missed,
       samples
FROM {{variant_samples}}
JOIN {{canonical_consequences}} USING (chromosome, start, reference, alternate)
JOIN assertions USING (chromosome, start, reference, alternate)
WHERE list_has_any(pieces, ['pathogenic', 'likely_pathogenic']) AND list_contains(gene_names, symbol)
GROUP BY ALL HAVING wording_missed OR gene_missed
