"""Potentially relevant variants that the filter silently excludes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    count_distinct,
    explode,
    expr,
    when,
)

from genosieve.analyses.cohort import with_sample_counts
from genosieve.functions.annotations import (
    all_genes,
    first_gene,
    impact_name,
    impact_rank,
    is_canonical,
    is_pathogenic,
)
from genosieve.functions.genotypes import alternate_reads
from genosieve.functions.text import join_sorted, concat_distinct
from genosieve.operators.calls import first_sample_calls, is_plain_site
from genosieve.operators.filtering import is_rare
from genosieve.operators.intervals import with_overlapping_genes
from genosieve.operators.joins import skew_join
from genosieve.operators.screens import VariantScreen
from genosieve.schema import VARIANT_KEY
from genosieve.settings import DEFAULT_SETTINGS, FilterSettings


def find_low_fraction_calls(
    records: DataFrame,
    settings: FilterSettings = DEFAULT_SETTINGS,
    min_fraction: float = 0.05,
    min_reads: int = 5,
) -> DataFrame:
    """Return calls below the carrier allele fraction threshold that have too many alternate reads to be noise."""
    fraction = col("variant_allele_fraction")
    is_low_fraction = (
        (fraction >= min_fraction)
        & (fraction < settings.min_fraction)
        & (alternate_reads("ad") >= min_reads)
    )
    return (
        first_sample_calls(records, settings)
        .filter(is_plain_site() & is_low_fraction)
        .drop("adjusted_calls")
    )


def find_variants_without_canonical_consequence(
    carried: DataFrame,
    consequences: DataFrame,
    genes: DataFrame,
    settings: FilterSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return carried variants that have no canonical consequence, with their carrier counts and overlapping genes."""
    annotated = consequences.groupBy(*VARIANT_KEY).agg(
        bool_or(is_canonical().eqNullSafe(True)).alias("canonical")
    )
    missing_canonical = (
        skew_join(carried, annotated, VARIANT_KEY, "left")
        .filter("canonical IS NOT TRUE")
        .groupBy(
            *VARIANT_KEY,
            expr("if(canonical IS NULL, 'absent', 'no_canonical') AS reason")
        )
        .agg(
            count_distinct("biospecimen_id").alias("samples"),
            bool_or(is_rare(settings)).alias("rare"),
        )
    )
    gene_ids = join_sorted(col("gene_ids")).alias("gene_ids")
    return with_overlapping_genes(missing_canonical, genes).select(
        *missing_canonical.columns, gene_ids
    )


def find_noncanonical_high_impact_variants(
    carried: DataFrame,
    consequences: DataFrame,
    settings: FilterSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return rare carried variants that have a high impact only on non-canonical transcripts."""
    is_high_impact = col("vep_impact") == "HIGH"
    per_variant = (
        VariantScreen.of(consequences.filter(is_high_impact))
        .apply(consequences)
        .groupBy(*VARIANT_KEY)
        .agg(
            bool_or(is_high_impact).alias("high"),
            impact_name(
                F.min(when(is_canonical(), impact_rank(col("vep_impact"))))
            ).alias("canonical_impact"),
            concat_distinct(when(is_high_impact, col("ensembl_transcript_id"))).alias(
                "transcripts"
            ),
        )
    )
    noncanonical_high_impact = per_variant.filter(
        "high AND canonical_impact IS DISTINCT FROM 'HIGH'"
    ).drop("high")
    return with_sample_counts(
        noncanonical_high_impact, carried.filter(is_rare(settings))
    )


def find_missed_assertions(
    carried: DataFrame, consequences: DataFrame, clinvar: DataFrame
) -> DataFrame:
    """Return pathogenic assertions on carried variants that the filter misses due to `clin_sig` wording or gene order."""
    has_pathogenic_term = array_join("clin_sig", "/").rlike(
        r"(?i)(?:\A|/)(?:likely_)?pathogenic(?:/|\z)"
    )
    missed = (
        clinvar.filter(col("name").isNotNull() & has_pathogenic_term)
        .withColumn("symbol", explode(all_genes("geneinfo")))
        .withColumns(
            {
                "wording": ~is_pathogenic(),
                "gene": col("symbol") != first_gene("geneinfo"),
            }
        )
        .filter("wording OR gene")
        .groupBy(*VARIANT_KEY, "symbol", col("name").alias("variation_id"))
        .agg(
            bool_or("wording").alias("wording_missed"),
            bool_or("gene").alias("gene_missed"),
        )
    )
    gene_matched = skew_join(
        missed,
        consequences.filter(is_canonical()),
        [*VARIANT_KEY, "symbol"],
        "left_semi",
    )
    return with_sample_counts(gene_matched, carried)
