"""Filter diagnostics: record counts by filter outcome and threshold sensitivity analysis."""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, explode, expr, lit, sequence, when

from genosieve.functions.genotypes import is_carried
from genosieve.operators.annotation import Annotation, is_known
from genosieve.operators.calls import carried_calls, first_sample_calls
from genosieve.operators.filtering import (
    is_damaging,
    is_rare,
    filter_deleterious_calls,
    classify_variants,
)
from genosieve.operators.joins import skew_join
from genosieve.schema import VARIANT_KEY
from genosieve.settings import DEFAULT_SETTINGS, FilterSettings

# Order matters: each record is assigned the first outcome whose condition matches.
FILTER_OUTCOMES = {
    "not_biallelic": "array_size(alternate_alleles) IS DISTINCT FROM 1",
    "was_split": "split_from_multi_allelic IS NOT FALSE",
    "not_carried": "carried IS NOT TRUE",
    "no_consequence": "damaging IS NULL",
    "kept_rare": "rare AND damaging",
    "kept_known": "known",
    "too_common": "NOT rare",
    "not_damaging": "true",
}
_NUM_PRE_ANNOTATION_OUTCOMES = 3
_BITS_PER_MASK = 63


def count_filter_outcomes(
    records: DataFrame,
    annotation: Annotation,
    settings: FilterSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Count the records dropped or kept by each filter step, per file. Each record is counted exactly once."""
    when_clauses = [
        f"WHEN {condition} THEN {index}"
        for index, condition in enumerate(FILTER_OUTCOMES.values())
    ]
    pre_join_sql, post_join_sql = (
        " ".join(clauses)
        for clauses in (
            when_clauses[:_NUM_PRE_ANNOTATION_OUTCOMES],
            when_clauses[_NUM_PRE_ANNOTATION_OUTCOMES:],
        )
    )
    calls = first_sample_calls(records, settings).select(
        "file_id",
        *VARIANT_KEY,
        is_rare(settings).alias("rare"),
        expr(f"CASE {pre_join_sql} END AS fate"),
    )
    annotated = skew_join(
        calls.filter("fate IS NULL"),
        classify_variants(annotation, settings),
        VARIANT_KEY,
        "left",
    )
    pre_join_outcomes = calls.filter("fate IS NOT NULL").select("file_id", "fate")
    outcomes = pre_join_outcomes.union(
        annotated.selectExpr("file_id", f"CASE {post_join_sql} END")
    )
    count_exprs = (
        expr(f"count_if(fate = {index}) AS {name}")
        for index, name in enumerate(FILTER_OUTCOMES)
    )
    return outcomes.groupBy("file_id").agg(count("*").alias("records"), *count_exprs)


def sweep_thresholds(
    records: DataFrame,
    annotation: Annotation,
    max_frequencies: Sequence[float],
    min_damages: Sequence[float],
    min_fractions: Sequence[float],
) -> DataFrame:
    """Compute result counts for each combination of the `maf`, `dpc_l` and `aaf` thresholds.

    The filter runs once with the loosest thresholds. Each row then gets a bitmask of the combinations that keep it.
    This avoids duplicating rows per combination and reduces distinct counts to a bitwise OR per variant and per sample.
    """
    grid = [
        FilterSettings(
            max_frequency=frequency, min_damage=damage, min_fraction=fraction
        )
        for frequency, damage, fraction in dict.fromkeys(
            product(max_frequencies, min_damages, min_fractions)
        )
    ]
    loosest_settings = FilterSettings(
        max_frequency=max(max_frequencies),
        min_damage=min(min_damages),
        min_fraction=min(min_fractions),
    )
    candidates = filter_deleterious_calls(
        carried_calls(records, loosest_settings), annotation, loosest_settings
    )
    chunk_results = (
        _evaluate_grid(candidates, grid[offset : offset + _BITS_PER_MASK])
        for offset in range(0, len(grid), _BITS_PER_MASK)
    )
    return reduce(DataFrame.union, chunk_results)


def _evaluate_grid(candidates: DataFrame, grid: Sequence[FilterSettings]) -> DataFrame:
    def build_mask(
        threshold: str, predicate: Callable[[FilterSettings], Column]
    ) -> Column:
        settings_by_value = {
            getattr(settings, threshold): settings for settings in grid
        }
        mask_by_value = {
            value: sum(
                1 << bit for bit, s in enumerate(grid) if getattr(s, threshold) == value
            )
            for value in settings_by_value
        }
        return sum(
            when(predicate(settings_by_value[value]), mask_by_value[value])
            .otherwise(0)
            .cast("long")
            for value in settings_by_value
        )

    fraction = col("variant_allele_fraction")
    calls = col("calls")
    carried_mask = build_mask(
        "min_fraction",
        lambda settings: is_carried(fraction, calls, settings.min_fraction),
    )
    passed_mask = carried_mask.bitwiseAND(
        build_mask("max_frequency", is_rare)
    ).bitwiseAND(build_mask("min_damage", is_damaging))
    kept_mask = when(is_known(candidates), carried_mask).otherwise(passed_mask)
    row_masks = candidates.select(
        *VARIANT_KEY,
        "biospecimen_id",
        kept_mask.alias("row_kept"),
        passed_mask.alias("passed"),
    )

    group_masks = row_masks.groupingSets(
        [VARIANT_KEY, ["biospecimen_id"], ["row_kept", "passed"]], *row_masks.columns
    ).agg(expr("bit_or(row_kept) AS kept"), count("*").alias("rows"))
    counts_by_mask = group_masks.groupBy("kept", "passed").agg(
        expr("sum(rows) FILTER (WHERE passed IS NOT NULL) AS rows"),
        count("start").alias("variants"),
        count("biospecimen_id").alias("samples"),
    )
    counts_by_bit = (
        counts_by_mask.withColumn("bit", explode(sequence(lit(0), lit(len(grid) - 1))))
        .filter("getbit(kept, bit) = 1")
        .groupBy("bit")
        .agg(
            expr("sum(rows) AS report_rows"),
            expr("sum(rows) FILTER (WHERE getbit(passed, bit) = 0) AS rescued_rows"),
            expr("sum(variants) AS variants"),
            expr("sum(samples) AS samples"),
        )
    )
    grid_table = pa.Table.from_pylist(
        [
            {
                "bit": bit,
                "maf": float(s.max_frequency),
                "dpc_l": float(s.min_damage),
                "aaf": float(s.min_fraction),
            }
            for bit, s in enumerate(grid)
        ]
    )
    return (
        candidates.sparkSession.createDataFrame(grid_table)
        .join(counts_by_bit, "bit", "left")
        .drop("bit")
        .fillna(0)
    )
