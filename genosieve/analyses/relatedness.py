"""Hidden relatives, from the rare variants that biospecimens share."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    greatest,
    sort_array,
)

from genosieve.operators.graphs import connected_components
from genosieve.operators.joins import skew_join
from genosieve.schema import VARIANT_KEY
from genosieve.storage.working import checkpoint, materialize


def build_relatedness_edges(
    carrier_calls: DataFrame,
    max_frequency: float = 0.001,
    max_carriers: int = 50,
    min_shared: int = 5,
    min_shared_fraction: float = 0.25,
) -> DataFrame:
    """Build (`source`, `target`) edges between biospecimens that share enough informative variants to be related.

    A variant is informative if it is rare and has at most `max_carriers` carriers; more common variants do not indicate
    kinship. Carriers are counted before `collect_list`, so no array exceeds `max_carriers` elements.
    """
    rare_calls = carrier_calls.filter(
        col("biospecimen_id").isNotNull() & (col("max_gnomad_topmed") < max_frequency)
    )
    sample_variants = materialize(
        rare_calls.select("biospecimen_id", *VARIANT_KEY).distinct()
    )
    common_variants = (
        sample_variants.groupBy(*VARIANT_KEY)
        .count()
        .filter(col("count") > max_carriers)
    )
    carrier_lists = checkpoint(
        skew_join(sample_variants, common_variants, VARIANT_KEY, "left_anti")
        .groupBy(*VARIANT_KEY)
        .agg(sort_array(collect_list("biospecimen_id")).alias("carriers"))
        .select("carriers")
    )
    variant_counts = (
        carrier_lists.selectExpr("explode(carriers) AS sample")
        .groupBy("sample")
        .count()
    )
    edges = (
        carrier_lists.selectExpr("carriers", "posexplode(carriers) AS (place, source)")
        .selectExpr(
            "source", f"explode(slice(carriers, place + 2, {max_carriers})) AS target"
        )
        .groupBy("source", "target")
        .agg(count("*").alias("shared"))
        .filter(col("shared") >= min_shared)
    )
    for endpoint in ("source", "target"):
        edges = skew_join(
            edges, variant_counts.toDF(endpoint, f"{endpoint}_size"), [endpoint]
        )
    related_pairs = edges.filter(
        col("shared") >= min_shared_fraction * greatest("source_size", "target_size")
    )
    return related_pairs.select("source", "target")


def with_group_id(samples: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `group_id`: the minimum biospecimen ID in the sample's connected component, or its own ID if isolated."""
    components = connected_components(materialize(edges)).toDF(
        "biospecimen_id", "group_id"
    )
    grouped_samples = samples.join(components, "biospecimen_id", "left")
    return grouped_samples.withColumn(
        "group_id", coalesce("group_id", "biospecimen_id")
    )


def find_related_groups(carrier_calls: DataFrame, biospecimens: DataFrame) -> DataFrame:
    """Return each biospecimen's group of genetic relatives, with its size and number of declared families."""
    samples = carrier_calls.select("biospecimen_id").dropna().distinct()
    sample_families = samples.join(
        biospecimens.select("biospecimen_id", "family_id"), "biospecimen_id", "left"
    )
    grouped_samples = checkpoint(
        with_group_id(sample_families, build_relatedness_edges(carrier_calls))
    )
    group_stats = grouped_samples.groupBy("group_id").agg(
        count("*").alias("group_size"),
        count_distinct("family_id").alias("declared_families"),
    )
    return skew_join(grouped_samples, group_stats, ["group_id"]).select(
        "biospecimen_id", *group_stats.columns
    )
