"""Model the probability that a call fails its caller's filters, trained on calls that have a filter status.

Every feature is discretised into a few levels, so the number of level combinations is bounded regardless of the number
of calls. The calls are aggregated in a single pass, and the regression iterates over the weighted combinations only.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, size, when

from genosieve.functions.genotypes import allele_fraction, passed_filters
from genosieve.functions.variants import chromosome_name
from genosieve.models.logistic import LogisticModel, is_held_out


class CategoricalFeature(NamedTuple):
    """A feature's number of levels and the SQL expression for a record's zero-based level."""

    count: int
    level: str


def _bucketize(expr: str, num_buckets: int) -> CategoricalFeature:
    """Bucket `expr` by its integer part into levels 1 to `num_buckets`; null, negative and NaN values map to 0."""
    return CategoricalFeature(
        num_buckets + 1,
        f"if(nanvl(double({expr}), -1) >= 0, int(least({expr}, {num_buckets - 1})) + 1, 0)",
    )


FEATURES = {
    "site_quality": _bucketize("2 * log2(1 + qual)", 26),
    "read_depth": _bucketize("2 * log2(1D + genotype.depth)", 20),
    "genotype_quality": _bucketize("genotype.genotype_quality / 10", 10),
    "allele_fraction": _bucketize("10 * fraction", 11),
    "zygosity": CategoricalFeature(
        4,
        """CASE WHEN coalesce(array_min(genotype.calls), -1) < 0 THEN 0
                WHEN array_max(genotype.calls) = 0 THEN 1
                WHEN array_min(genotype.calls) = 0 THEN 2
                ELSE 3
           END""",
    ),
    "allele_kind": CategoricalFeature(
        3,
        """CASE WHEN array_size(alternate_alleles) IS DISTINCT FROM 1 THEN 0
                WHEN length(reference_allele) = length(get(alternate_alleles, 0)) THEN 1
                ELSE 2
           END""",
    ),
}


def build_call_examples(records: DataFrame) -> DataFrame:
    """Return each record's features, `held_out` and `label` (0 if passed, 1 if failed, null if no filters were run)."""
    calls = records.withColumns(
        {
            "chromosome": chromosome_name("contig_name"),
            "genotype": get("genotypes", 0),
            "fraction": allele_fraction(get("genotypes", 0).allele_depths),
            "label": when(
                size("filters") > 0, (~passed_filters(col("filters"))).cast("int")
            ),
        }
    ).withColumn("held_out", is_held_out())
    feature_exprs = (f"{level} AS {name}" for name, (_, level) in FEATURES.items())
    return calls.selectExpr(
        "file_id",
        "chromosome",
        "start + 1L AS start",
        "label",
        "held_out",
        *feature_exprs,
    )


def fit_call_quality(examples: DataFrame) -> LogisticModel:
    """Fit the model on labelled rows from `build_call_examples`, excluding the holdout set."""
    training = examples.filter("label IS NOT NULL AND NOT held_out")
    combinations = training.groupBy("label", *FEATURES).agg(
        F.count("*").alias("weight")
    )
    return LogisticModel.fit(
        combinations, levels={name: feature.count for name, feature in FEATURES.items()}
    )


def score_calls(examples: DataFrame, model: LogisticModel) -> DataFrame:
    """Return each call's predicted probability of failing the filters as `score`."""
    return examples.select(
        "file_id", "chromosome", "start", "label", "held_out", model.score()
    )
