"""Binned range join between variant positions and gene intervals."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    explode,
    expr,
    sequence,
    shiftright,
    struct,
)

from genosieve.operators.joins import skew_join

# Bins of 131,072 bases: most genes span one or two bins, and each bin contains only a few genes.
_BIN_BITS = 17


def with_overlapping_genes(variants: DataFrame, genes: DataFrame) -> DataFrame:
    """Add `gene_ids`: genes on the same chromosome whose inclusive range contains `start` (null or empty if none).

    A range condition alone would compare each variant with every gene on its chromosome. Collecting genes by
    genomic bin turns this into an equi-join with no row fan-out.
    """
    gene_bins = sequence(
        shiftright("gene_start", _BIN_BITS), shiftright("gene_end", _BIN_BITS)
    )
    genes_by_bin = (
        genes.filter("gene_start <= gene_end")
        .withColumn("_bin", explode(gene_bins))
        .groupBy("chromosome", "_bin")
        .agg(
            collect_list(struct("ensembl_gene_id", "gene_start", "gene_end")).alias(
                "_genes"
            )
        )
    )
    binned_variants = variants.withColumn("_bin", shiftright("start", _BIN_BITS))
    overlapping_ids = expr(
        "filter(_genes, gene -> start BETWEEN gene.gene_start AND gene.gene_end).ensembl_gene_id"
    )
    joined = skew_join(binned_variants, genes_by_bin, ["chromosome", "_bin"], "left")
    return joined.withColumn("gene_ids", overlapping_ids).drop("_bin", "_genes")
