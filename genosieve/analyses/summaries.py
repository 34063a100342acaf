"""Approximate summaries of large datasets: distinct-count sketches and quantiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    when,
)

from genosieve.analyses.quality import with_delivery_label
from genosieve.functions.variants import variant_hash
from genosieve.operators.filtering import is_rare
from genosieve.operators.joins import skew_join
from genosieve.settings import DEFAULT_SETTINGS, FilterSettings

# HyperLogLog sketches of 2^14 registers take at most 16 KB and have a standard error of 0.8%.
SKETCH_BITS = 14
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def build_study_sketches(
    carrier_calls: DataFrame,
    biospecimens: DataFrame,
    settings: FilterSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Per study, its number of carried rows and sketches of its distinct variants and distinct rare variants."""
    hashed_calls = carrier_calls.select(
        "biospecimen_id",
        variant_hash().alias("variant"),
        is_rare(settings).alias("rare"),
    )
    return (
        skew_join(
            hashed_calls,
            biospecimens.select("biospecimen_id", "study_id"),
            ["biospecimen_id"],
            "left",
        )
        .fillna("unknown", ["study_id"])
        .groupBy("study_id")
        .agg(
            count("*").alias("carried_rows"),
            hll_sketch_agg("variant", SKETCH_BITS).alias("variants"),
            hll_sketch_agg(when(col("rare"), col("variant")), SKETCH_BITS).alias(
                "rare_variants"
            ),
        )
    )


def estimate_distinct_variants(sketches: DataFrame) -> DataFrame:
    """Estimate distinct variant counts per study and overall from one or more runs of `build_study_sketches`."""
    estimates = sketches.rollup("study_id").agg(
        expr("if(grouping(study_id) = 1, 'total', 'study') AS group_level"),
        F.sum("carried_rows").alias("carried_rows"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in ("variants", "rare_variants")
        ),
    )
    return estimates.fillna("ALL", ["study_id"]).selectExpr(
        "group_level", "* EXCEPT (group_level)"
    )


def compute_assay_quantiles(
    carrier_calls: DataFrame,
    deliveries: DataFrame,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
) -> DataFrame:
    """Compute approximate read depth and allele fraction quantiles of carrier calls per assay in a single pass."""
    metrics = ("dp", "variant_allele_fraction")
    probabilities = [percentile / 100 for percentile in percentiles]
    summary_exprs = [
        struct(
            count(metric).alias("value_count"),
            percentile_approx(
                col(metric).cast("double"), probabilities, QUANTILE_ACCURACY
            ).alias("estimates"),
        ).alias(metric)
        for metric in metrics
    ]
    per_assay = (
        with_delivery_label(carrier_calls, deliveries, "assay")
        .groupBy("assay")
        .agg(*summary_exprs)
    )
    per_metric = per_assay.unpivot("assay", list(metrics), "metric", "summary").select(
        "assay", "metric", "summary.*"
    )
    exploded_estimates = explode(
        map_from_arrays(lit(list(percentiles)), "estimates")
    ).alias("percent", "estimate")
    return per_metric.select("*", exploded_estimates).select(
        "assay", "metric", "percent", "value_count", "estimate"
    )
