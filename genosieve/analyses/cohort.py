"""Cohort-level aggregations: carrier counts, allele frequencies, artifacts and gene burden."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    exp,
    explode,
    expr,
    least,
    lit,
    sequence,
    try_divide,
)

from genosieve.functions.genotypes import passed_filters
from genosieve.functions.statistics import log_factorials
from genosieve.operators.filtering import is_rare
from genosieve.operators.joins import skew_join
from genosieve.operators.screens import VariantScreen
from genosieve.schema import VARIANT_KEY
from genosieve.settings import DEFAULT_SETTINGS, FilterSettings
from genosieve.storage.working import materialize

MIN_P_VALUE = 1e-300


def count_samples_per_variant(carried: DataFrame) -> DataFrame:
    """Count the distinct biospecimens (`samples`) for each carried variant."""
    return carried.groupBy(*VARIANT_KEY).agg(
        count_distinct("biospecimen_id").alias("samples")
    )


def with_sample_counts(variants: DataFrame, carried: DataFrame) -> DataFrame:
    """Add `samples` and drop variants with no carriers. Calls of other variants are filtered before the shuffle."""
    materialized = materialize(variants)
    return skew_join(
        materialized,
        count_samples_per_variant(VariantScreen.of(materialized).apply(carried)),
        VARIANT_KEY,
    )


def get_variant_copies(carried: DataFrame) -> DataFrame:
    """Return `copies` (1 or 2) per biospecimen and variant, taking the maximum across the biospecimen's files."""
    per_sample = carried.filter("biospecimen_id IS NOT NULL").groupBy(
        "biospecimen_id", *VARIANT_KEY
    )
    return per_sample.agg(F.max("copies").alias("copies")).filter("copies > 0")


def compute_allele_counts(copies: DataFrame, cohort_size: int) -> DataFrame:
    """Compute carrier count, allele count and allele frequency per variant, treating non-carriers as reference."""
    return copies.groupBy(*VARIANT_KEY).agg(
        count("*").alias("carriers"),
        expr("count_if(copies = 2) AS homozygous"),
        F.sum("copies").alias("allele_count"),
        try_divide(F.sum("copies"), lit(2 * cohort_size)).alias("allele_frequency"),
    )


def find_likely_artifacts(
    carried: DataFrame,
    cohort_size: int,
    settings: FilterSettings = DEFAULT_SETTINGS,
    min_samples: int = 3,
    min_cohort_fraction: float = 0.05,
) -> DataFrame:
    """Return variants that are rare in the population but common in the cohort, with call quality metrics."""
    per_variant = (
        carried.filter(col("biospecimen_id").isNotNull() & is_rare(settings))
        .groupBy(*VARIANT_KEY)
        .agg(
            count_distinct("biospecimen_id").alias("samples"),
            try_divide(count_distinct("biospecimen_id"), lit(cohort_size)).alias(
                "cohort_share"
            ),
            avg("variant_allele_fraction").alias("mean_fraction"),
            avg(passed_filters(col("filters")).cast("int")).alias("pass_share"),
        )
    )
    return per_variant.filter(
        (col("samples") >= min_samples) & (col("cohort_share") >= min_cohort_fraction)
    )


def get_gene_carriers(deleterious: DataFrame) -> DataFrame:
    """Return the distinct pairs of biospecimen and gene (`symbol`) that have a deleterious variant."""
    return deleterious.select("biospecimen_id", "symbol").dropna().distinct()


def run_burden_test(
    carriers: DataFrame, biospecimens: DataFrame, sequenced: DataFrame
) -> DataFrame:
    """Count `carriers` per gene among sequenced cases and controls, with an odds ratio and one-sided Fisher test."""
    status = biospecimens.filter("affected IS NOT NULL").select(
        "biospecimen_id", "affected"
    )
    count_exprs = (
        expr("count_if(affected) AS case_carriers"),
        expr("count_if(NOT affected) AS control_carriers"),
    )
    num_cases, num_controls = (
        status.join(sequenced, "biospecimen_id", "left_semi").agg(*count_exprs).first()
    )
    odds_ratio = """(case_carriers + 0.5D) * (controls - control_carriers + 0.5D)
                    / ((cases - case_carriers + 0.5D) * (control_carriers + 0.5D))"""
    per_gene = (
        skew_join(carriers, status, ["biospecimen_id"])
        .groupBy("symbol")
        .agg(*count_exprs)
        .selectExpr(
            "*",
            f"{num_cases}L AS cases",
            f"{num_controls}L AS controls",
            f"{odds_ratio} AS odds_ratio",
        )
    )
    return with_fisher_p_value(per_gene)


def with_fisher_p_value(contingency_tables: DataFrame) -> DataFrame:
    """Add `p_value` to distinct rows: the hypergeometric probability of at least `case_carriers` cases among carriers.

    Terms further than 5 * sqrt(carriers) + 20 from the largest one are below e^-50 of it (Hoeffding's bound) and
    are negligible at double precision, so a gene with millions of carriers needs only thousands of terms.
    """
    bounds = contingency_tables.selectExpr(
        "*",
        "case_carriers + control_carriers AS drawn",
        "bigint(drawn / (cases + controls) * cases) AS expected",
        "bigint(5 * sqrt(drawn)) + 20 AS reach",
        "greatest(case_carriers, expected - reach) AS lowest",
        "least(drawn, cases, greatest(case_carriers, expected) + reach) AS highest",
    )
    log_numerator = log_factorials("cases, controls, drawn, cases + controls - drawn")
    log_denominator = log_factorials(
        "hits, cases - hits, drawn - hits, controls - drawn + hits, cases + controls"
    )
    tail_probability = least(F.sum(exp(log_numerator - log_denominator)), lit(1.0))
    terms = bounds.withColumn("hits", explode(sequence("lowest", "highest")))
    p_values = terms.groupBy(*contingency_tables.columns).agg(
        tail_probability.alias("p_value")
    )
    return p_values.withColumn(
        "p_value", expr(f"if(p_value < {MIN_P_VALUE}D, 0D, p_value)")
    )
