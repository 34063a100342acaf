SELECT chromosome, start, reference, alternate, name AS variation_id, clin_sig, conditions,
       regexp_extract(geneinfo, '^[^|:]*') AS clinvar_gene
FROM clinvar
WHERE list_has_any(clin_sig, ['Pathogenic', 'Likely_pathogenic'])
