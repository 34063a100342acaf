"""An ensemble pathogenicity score that combines individual predictors, trained on ClinVar classifications."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, bool_or, coalesce, col, lit, when

from genosieve.functions.annotations import (
    BENIGN_TERMS,
    damage_ratio,
    has_significance,
    is_pathogenic,
)
from genosieve.functions.statistics import finite
from genosieve.models.logistic import LogisticModel, is_held_out
from genosieve.schema import VARIANT_KEY

# Typical range of each predictor, which is scaled to [-1, 1]. Missing values are imputed with a neutral 0.
PREDICTOR_RANGES = {
    "vote_ratio": (0.0, 1.0),
    "sift_score": (0.0, 0.6),
    "polyphen_score": (0.0, 1.0),
    "cadd_phred": (0.0, 40.0),
    "gerp_score": (-4.0, 8.0),
}


def build_predictor_examples(dbnsfp: DataFrame, clinvar: DataFrame) -> DataFrame:
    """Return each variant's scaled predictor means, `held_out` and `label` (1 if only pathogenic, 0 if only benign)."""
    scaled = (
        coalesce(
            (2 * avg(finite(col(name))) - low - high) / (high - low), lit(0.0)
        ).alias(name)
        for name, (low, high) in PREDICTOR_RANGES.items()
    )
    predictors = (
        dbnsfp.withColumn("vote_ratio", damage_ratio("damage_pred_count"))
        .groupBy(*VARIANT_KEY)
        .agg(*scaled)
    )
    pathogenic = bool_or(is_pathogenic())
    benign = bool_or(has_significance(BENIGN_TERMS))
    labels = clinvar.groupBy(*VARIANT_KEY).agg(
        when(pathogenic != benign, pathogenic.cast("int")).alias("label")
    )
    return predictors.join(labels, list(VARIANT_KEY), "left").withColumn(
        "held_out", is_held_out()
    )


def fit_pathogenicity(examples: DataFrame) -> LogisticModel:
    """Fit the model on labelled rows from `build_predictor_examples`, excluding the holdout set."""
    training = examples.filter("label IS NOT NULL AND NOT held_out")
    return LogisticModel.fit(
        training.withColumn("weight", lit(1.0)), numeric=list(PREDICTOR_RANGES)
    )


def score_variants(examples: DataFrame, model: LogisticModel) -> DataFrame:
    """Return each variant's predicted probability of being pathogenic as `score`."""
    return examples.select(*VARIANT_KEY, "label", "held_out", model.score())
