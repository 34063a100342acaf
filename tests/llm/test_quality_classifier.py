"""Tests for the quality classifier: nonlinear decision boundaries and accuracy on held-out documents."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from genosieve.llm import plans
from genosieve.llm.boosted_trees import Forest
from genosieve.llm.quality_classifier import score_quality
from genosieve.llm.text_statistics import STATISTICS, compute_text_statistics
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
)


def predict_probability(forest: Forest, row: np.ndarray) -> float:
    log_odds = forest.prior
    for features, thresholds, leaves in zip(
        forest.features, forest.thresholds, forest.leaves
    ):
        node = 0
        while node < len(features):
            node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
        log_odds += leaves[node - len(features)]
    return 1 / (1 + np.exp(-log_odds))


def test_forest_learns_nonlinear_boundary_and_matches_reference_traversal():
    samples = np.random.default_rng(0).normal(size=(9000, 4))
    labels = (np.abs(np.hypot(samples[:, 0], samples[:, 1]) - 1.2) < 0.45).astype(float)
    forest = Forest.fit(samples[:4000], labels[:4000])
    probabilities = forest.predict(samples[4000:])
    assert np.mean((probabilities >= 0.5) == labels[4000:]) > 0.95
    assert probabilities[-50:] == pytest.approx(
        [predict_probability(forest, row) for row in samples[-50:]]
    )


def test_text_statistics_match_expected_values_regardless_of_batch():
    text = b"Go go go.\nGo go go.\nend end"
    single_stats = compute_text_statistics(pa.array([text]))[0]
    batch_stats = compute_text_statistics(pa.array([b"Go", text, b"end", b""]))
    stats = dict(zip(STATISTICS, single_stats))
    assert (
        stats["words"],
        stats["repeated_line_share"],
        stats["unfinished_line_share"],
    ) == (8, 3 / 8, 2 / 8)
    assert (stats["doubled_word_share"], stats["repeated_1gram_share"]) == (
        1 / 8,
        4 / 8,
    )
    assert np.array_equal(batch_stats[1], single_stats)
    assert (
        not batch_stats[3].any() and not compute_text_statistics(pa.array([b""])).any()
    )


def test_edge_case_rows_are_scored_by_text_only(spark):
    # Corrupt every other training text to create negative examples.
    train_rows = [
        (
            n,
            (
                generate_prose(n, 40)
                if n % 2
                else generate_prose(n, 40).replace(" ", "## ")
            ),
        )
        for n in range(200)
    ]
    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS, 300),
        (400, generate_prose(1, 100_000)),
        *[(401, "x## " * 40)] * 2,
        (None, "no id"),
    ]
    labels = [
        *((n, n % 2) for n in range(200)),
        (1, 1),
        (300, None),
        (None, 1),
        (999, 0),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, train_rows + edge_case_rows),
        "score",
        "label",
        "statistics",
    )
    rows = score_quality(
        docs, spark.createDataFrame(labels, "doc_id long, label int"), training_rows=120
    ).collect()
    scores = {row.doc_id: row.score for row in rows}
    assert len(rows) == len(train_rows + edge_case_rows) - 1
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert all(round(scores[n]) == n % 2 for n in range(200))
    assert scores[300] == scores[301] and scores[400] > 0.5


def test_empty_labels_and_empty_input(spark):
    empty_labels_df = spark.createDataFrame([], "doc_id long, label int")
    assert list(
        map(
            tuple,
            score_quality(
                create_documents_df(spark, [(1, "text")]), empty_labels_df
            ).collect(),
        )
    ) == [(1, 0.5, 1)]
    assert score_quality(create_documents_df(spark, []), empty_labels_df).count() == 0


def test_plan_is_accurate_on_held_out_documents(spark, large_dir):
    scores_df = plans.quality_scores(spark, large_dir)
    rows = scores_df.join(
        plans.read_corpus_table(spark, large_dir, "labels"), "doc_id"
    ).collect()
    assert (
        scores_df.count()
        == plans.read_corpus_table(spark, large_dir, "documents").count()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == quality
                    for row in rows
                    if row.held_out and row.quality == quality
                ]
            )
            > 0.95
        )
