"""Filter calls to those that are rare and likely damaging, or known to be pathogenic."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, expr, lit

from genosieve.functions.text import stringify_array_columns
from genosieve.operators.annotation import (
    Annotation,
    annotate_directly,
    are_broadcastable,
    build_annotation,
    build_annotation_for_genes,
    prune_sources_to_calls,
    is_known,
)
from genosieve.operators.calls import carried_calls
from genosieve.operators.joins import broadcast_join, skew_join
from genosieve.schema import REPORT_COLUMNS, VARIANT_KEY
from genosieve.settings import DEFAULT_SETTINGS, FilterSettings
from genosieve.sources.annotations import AnnotationSources

UNKNOWN_SAMPLE = "unknown"

JoinFunction = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]


def is_rare(settings: FilterSettings = DEFAULT_SETTINGS) -> Column:
    """Return whether a call's population frequency is below the threshold. NaN is not considered rare."""
    return col("max_gnomad_topmed") < settings.max_frequency


def is_damaging(settings: FilterSettings = DEFAULT_SETTINGS) -> Column:
    """Return whether the damage ratio is within the configured bounds. Variants with no predictions pass."""
    return coalesce(
        col("pred_count_ratio_d2t").between(settings.min_damage, settings.max_damage),
        lit(True),
    )


def mark_candidates(
    calls: DataFrame,
    annotation: Annotation,
    settings: FilterSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Add a `candidate` flag for calls that could pass the filter: rare or possibly known, and possibly in scope."""
    is_candidate = is_rare(settings)
    if annotation.known:
        calls = annotation.known.mark(calls, "_known")
        is_candidate = is_candidate | col("_known")
    if annotation.scope:
        calls = annotation.scope.mark(calls, "_in_scope")
        is_candidate = is_candidate & col("_in_scope")
    return calls.withColumn("candidate", is_candidate).drop("_known", "_in_scope")


def prefilter_calls(
    calls: DataFrame,
    annotation: Annotation,
    settings: FilterSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the calls that could pass the filter, without shuffling any calls.

    A common call can only pass as a known variant, so the Bloom filter of known variants removes most calls in a
    real cohort, including the hot keys that cause skew.
    """
    return (
        mark_candidates(calls, annotation, settings)
        .filter("candidate")
        .drop("candidate")
    )


def filter_candidates(
    candidates: DataFrame,
    annotation_df: DataFrame,
    settings: FilterSettings = DEFAULT_SETTINGS,
    join_fn: JoinFunction = skew_join,
) -> DataFrame:
    """Join candidate calls to annotation rows and keep each match that is known, or both rare and damaging."""
    known = is_known(annotation_df)
    return join_fn(
        candidates, annotation_df.filter(known | is_damaging(settings)), VARIANT_KEY
    ).filter(known | is_rare(settings))


def filter_deleterious_calls(
    calls: DataFrame,
    annotation: Annotation,
    settings: FilterSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return deleterious calls, broadcasting a small annotation or otherwise prefiltering before the shuffle."""
    if annotation.is_small:
        return filter_candidates(calls, annotation.rows, settings, broadcast_join)
    return filter_candidates(
        prefilter_calls(calls, annotation, settings), annotation.rows, settings
    )


def filter_variants(
    records: DataFrame,
    sources: AnnotationSources,
    settings: FilterSettings = DEFAULT_SETTINGS,
    genes: DataFrame | None = None,
) -> DataFrame:
    """Return the deleterious variants of each record's first sample, optionally limited to the `symbol`s in `genes`.

    All input columns are kept and arrays remain arrays. Use `report_layout` to format the result for a report.
    """
    calls = carried_calls(records, settings)
    sources = sources.with_known_sources(settings.known_sources)
    if genes is not None and are_broadcastable(sources):
        annotated = annotate_directly(calls, sources.in_genes(genes))
        return annotated.filter(
            is_known(annotated) | (is_rare(settings) & is_damaging(settings))
        )
    annotation = (
        build_annotation(prune_sources_to_calls(sources, calls))
        if genes is None
        else build_annotation_for_genes(sources, genes)
    )
    return filter_deleterious_calls(calls, annotation, settings)


def report_layout(
    df: DataFrame, first: Sequence[str] = ("file_id",), last: Sequence[str] = ()
) -> DataFrame:
    """Select `first`, the available report columns in report order, then `last`, converting arrays to strings."""
    available_columns = set(df.columns)
    return stringify_array_columns(
        df.selectExpr(
            *first,
            *(name for name in REPORT_COLUMNS if name in available_columns),
            *last,
        )
    )


def classify_variants(
    annotation: Annotation, settings: FilterSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return `damaging` and `known` flags per variant, each true if any of its annotation rows qualifies."""
    return annotation.rows.groupBy(*VARIANT_KEY).agg(
        bool_or(is_damaging(settings)).alias("damaging"),
        bool_or(is_known(annotation.rows)).alias("known"),
    )


def resolve_sample_names(calls: DataFrame, consequences: DataFrame) -> DataFrame:
    """Return the `records` count for each file in `calls` and the `sample_name` used to name its report.

    The name is the minimum sample ID with an unsplit, carried call on a chromosome in `consequences`, or "unknown".
    """
    sample = expr(
        "CASE WHEN carried AND NOT split_from_multi_allelic THEN biospecimen_id END AS sample"
    )
    annotated_chromosomes = consequences.selectExpr(
        "chromosome", "true AS annotated"
    ).distinct()
    return (
        skew_join(
            calls.groupBy("file_id", "chromosome", sample).count(),
            annotated_chromosomes,
            ["chromosome"],
            "left",
        )
        .groupBy("file_id")
        .agg(
            expr(
                f"coalesce(min(sample) FILTER (WHERE annotated), '{UNKNOWN_SAMPLE}') AS sample_name"
            ),
            F.sum("count").alias("records"),
        )
    )
