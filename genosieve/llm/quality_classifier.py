"""Score document quality with gradient-boosted trees trained on text statistics.

`compute_document_statistics` reads each text once. Training and scoring use only its features, so no text is shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, avg, col

from genosieve.llm.arrays import slice_text_batches
from genosieve.llm.boosted_trees import BoostingParams, Forest
from genosieve.llm.frames import (
    bounded_sample,
    select_texts_with_id,
    materialize_and_free_shuffle,
)
from genosieve.llm.text_statistics import STATISTICS, compute_text_statistics

# Maximum number of labelled documents used for training (about 20 MB), sampled by a hash of their ids.
MAX_TRAINING_ROWS = 200_000


def score_quality(
    docs_df: DataFrame,
    labels_df: DataFrame,
    training_rows: int = MAX_TRAINING_ROWS,
    boosting_params: BoostingParams = BoostingParams(),
) -> DataFrame:
    """Train on `labels_df` (`doc_id`, `label`) and return `doc_id`, `score` and a `predicted` label for each row.

    The score is the probability of label 1 and depends only on the text. Null text is treated as empty. Rows with a
    null `doc_id` are dropped, duplicate rows are each scored, and other columns are ignored. Labels other than 0 and 1
    are ignored, and multiple labels for a document are averaged. With no labels, every score is 0.5, which predicts 1.
    Empty input returns an empty DataFrame.
    """
    features_df = materialize_and_free_shuffle(compute_document_statistics(docs_df))
    return apply_forest(
        features_df, fit_forest(features_df, labels_df, training_rows, boosting_params)
    )


def compute_document_statistics(docs_df: DataFrame) -> DataFrame:
    """Return `doc_id` and `statistics`, a feature array in the order of `STATISTICS`."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            features = pa.FixedSizeListArray.from_arrays(
                compute_text_statistics(batch["text"]).ravel(), len(STATISTICS)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "statistics": features.cast(pa.list_(pa.float32())),
                }
            )

    return select_texts_with_id(docs_df).mapInArrow(
        extract_features, "doc_id long, statistics array<float>"
    )


def fit_forest(
    features_df: DataFrame,
    labels_df: DataFrame,
    training_rows: int = MAX_TRAINING_ROWS,
    boosting_params: BoostingParams = BoostingParams(),
) -> Forest:
    """Fit gradient-boosted trees on up to `training_rows` labelled documents."""
    label = col("label").cast("double")
    valid_labels_df = (
        labels_df.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(avg(label).alias("label"))
    )
    labelled_df = materialize_and_free_shuffle(
        features_df.join(valid_labels_df, "doc_id")
    )
    sample = bounded_sample(
        labelled_df, "doc_id", training_rows, labelled_df.count()
    ).toArrow()
    return Forest.fit(
        _to_feature_matrix(sample["statistics"].combine_chunks()),
        sample["label"].to_numpy(),
        boosting_params,
    )


def apply_forest(features_df: DataFrame, forest: Forest) -> DataFrame:
    """Return `doc_id`, `score` and `predicted`, which is 1 when the score is at least 0.5."""

    @arrow_udf("double")
    def score(features: pa.Array) -> pa.Array:
        return pa.array(forest.predict(_to_feature_matrix(features)))

    scored_df = features_df.select("doc_id", score("statistics").alias("score"))
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _to_feature_matrix(features: pa.ListArray) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(STATISTICS))
