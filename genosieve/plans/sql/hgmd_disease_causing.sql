SELECT chromosome, start, reference, alternate, hgmd_id, variant_class, phen, hgmd_gene AS gene
FROM {{disease_mutations}}
