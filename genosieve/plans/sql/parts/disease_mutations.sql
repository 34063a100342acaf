SELECT chromosome, start, reference, alternate, id AS hgmd_id, variant_class, phen, symbol AS hgmd_gene
FROM hgmd
WHERE variant_class LIKE 'DM%'
