"""Model each caller's allele fractions as a mixture of three binomials: noise, heterozygous and homozygous calls.

Calls with the same read counts are interchangeable, so expectation-maximisation runs on a read count histogram. Its
size depends on the range of depths, not on the number of calls.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, lit

from genosieve.analyses.quality import with_delivery_label
from genosieve.functions.genotypes import alternate_reads, reference_reads
from genosieve.operators.joins import skew_join
from genosieve.storage.working import checkpoint, materialize

INITIAL_FRACTIONS = (0.1, 0.5, 0.9)
LEAST_FRACTION, GREATEST_FRACTION = 0.001, 0.999
# Histograms with up to this many cells (about 100 MB of arrays) are fitted in a single task.
CELLS_PER_TASK = 1_000_000


def build_read_count_histogram(
    calls: DataFrame, deliveries: DataFrame, min_reads: int = 10
) -> DataFrame:
    """Count calls with at least `min_reads` reads, grouped by `caller` and the `ref` and `alt` read counts."""
    reads = calls.select(
        "file_id",
        reference_reads("ad").alias("ref"),
        alternate_reads("ad").alias("alt"),
    )
    valid_reads = reads.where(
        f"ref >= 0 AND alt >= 0 AND bigint(ref) + alt >= {min_reads}"
    )
    with_caller = with_delivery_label(valid_reads, deliveries, "caller")
    return with_caller.groupBy("caller", "ref", "alt").agg(count("*").alias("calls"))


def fit_mixtures(
    histogram: DataFrame, iterations: int = 20, cells_per_task: int = CELLS_PER_TASK
) -> DataFrame:
    """Return the fitted `fraction` and `weight` per caller and `component`, with the caller's total `observations`.

    If any caller's histogram is too large for one task, each iteration runs as a distributed aggregation instead.
    """
    histogram = checkpoint(histogram)
    if (
        histogram.groupBy("caller")
        .count()
        .where(col("count") > cells_per_task)
        .isEmpty()
    ):
        schema = "caller string, component int, fraction double, weight double, observations long"
        return histogram.groupBy("caller").applyInPandas(
            lambda cells: _fit_local(cells, iterations), schema
        )
    return _fit_distributed(histogram, iterations)


def _fit_local(cells: pd.DataFrame, iterations: int) -> pd.DataFrame:
    ref, alt, calls = (cells[name].to_numpy(float) for name in ("ref", "alt", "calls"))
    fractions = np.array(INITIAL_FRACTIONS)
    weights = np.full(len(fractions), 1 / len(fractions))
    for _ in range(iterations):
        with np.errstate(divide="ignore", invalid="ignore"):
            log_probs = (
                np.log(weights)
                + np.outer(alt, np.log(fractions))
                + np.outer(ref, np.log1p(-fractions))
            )
            relative_probs = np.exp(log_probs - log_probs.max(axis=1, keepdims=True))
            soft_counts = relative_probs * (calls / relative_probs.sum(axis=1))[:, None]
            reads = (ref + alt) @ soft_counts
            fractions = np.where(
                reads > 0,
                np.clip(alt @ soft_counts / reads, LEAST_FRACTION, GREATEST_FRACTION),
                fractions,
            )
        weights = soft_counts.sum(axis=0) / calls.sum()
    params = {
        "component": range(len(fractions)),
        "fraction": fractions,
        "weight": weights,
    }
    return pd.DataFrame(
        {
            "caller": cells["caller"].iloc[0],
            **params,
            "observations": cells["calls"].sum(),
        }
    )


def _fit_distributed(histogram: DataFrame, iterations: int) -> DataFrame:
    component_ids = range(len(INITIAL_FRACTIONS))
    params = histogram.groupBy("caller").agg(
        lit(list(INITIAL_FRACTIONS)).alias("fractions"),
        lit([1 / len(component_ids)] * len(component_ids)).alias("weights"),
        F.sum("calls").alias("observations"),
    )
    fractions = array(*(expr(f"""if(sum(shares[{k}]) > 0,
                       least({GREATEST_FRACTION}D, greatest({LEAST_FRACTION}D,
                             sum(shares[{k}] * alt) / sum(shares[{k}] * ref + shares[{k}] * alt))),
                       max(fractions[{k}]))""") for k in component_ids))
    weights = array(*(expr(f"sum(shares[{k}]) / sum(calls)") for k in component_ids))
    log_probs = "zip_with(fractions, weights, (f, w) -> coalesce(ln(w), double('-inf')) + alt * ln(f) + ref * log1p(-f))"
    for _ in range(iterations):
        soft_counts = skew_join(histogram, params, ["caller"]).selectExpr(
            "*",
            f"{log_probs} AS logs",
            "transform(logs, value -> exp(value - array_max(logs))) AS odds",
            "transform(odds, value -> value * calls / aggregate(odds, 0D, (a, b) -> a + b)) AS shares",
        )
        params = materialize(
            soft_counts.groupBy("caller").agg(
                fractions.alias("fractions"),
                weights.alias("weights"),
                F.sum("calls").alias("observations"),
            )
        )
    components = params.selectExpr(
        "*", "posexplode(fractions) AS (component, fraction)"
    )
    return components.selectExpr(
        "caller",
        "component",
        "fraction",
        "weights[component] AS weight",
        "observations",
    )
