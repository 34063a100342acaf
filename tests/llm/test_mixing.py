"""Tests for source mixing: Poisson-distributed copy counts, target source proportions and global shuffling."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import DataFrame

from genosieve.errors import SettingsError
from genosieve.llm import mixing, plans
from genosieve.llm.mixing import mix_sources, compute_sampling_rates
from tests.llm.corpus import has_python_operator, with_conflicting_columns


def make_skewed_corpus(spark, partitions: int = 4) -> DataFrame:
    """Create equal-length documents: 16,000 from web, 3,000 from books and 1,000 with a null source."""
    return spark.range(0, 20_000, 1, partitions).selectExpr(
        "id AS doc_id",
        "'some text' AS text",
        "CASE WHEN id < 16000 THEN 'web' WHEN id < 19000 THEN 'books' END source",
    )


def test_source_proportions_match_weights_with_poisson_copy_counts(spark):
    mixed = (
        mix_sources(
            make_skewed_corpus(spark), {"web": 5, "books": 3, None: 2, "absent": 7}
        )
        .toArrow()
        .to_pydict()
    )
    assert dict(Counter(mixed["source"])) == pytest.approx(
        {"web": 10_000, "books": 6000, None: 4000}, rel=0.05
    )
    copies = Counter(mixed["doc_id"])
    frequencies = Counter(copies[doc_id] for doc_id in range(16_000, 19_000))
    for count in range(7):
        assert frequencies[count] / 3000 == pytest.approx(
            math.exp(-2) * 2**count / math.factorial(count), abs=0.025
        )
    assert set(zip(mixed["doc_id"], mixed["copy"])) == {
        (doc, n) for doc, count in copies.items() for n in range(count)
    }


def test_shuffle_order_depends_only_on_seed(spark, monkeypatch):
    baseline = mix_sources(make_skewed_corpus(spark)).toArrow()
    assert np.all(np.diff(baseline["shuffle_key"]) >= 0)
    assert abs(np.corrcoef(baseline["doc_id"], np.arange(len(baseline)))[0, 1]) < 0.03
    assert (
        baseline["doc_id"]
        != mix_sources(make_skewed_corpus(spark), seed=1).toArrow()["doc_id"]
    )
    monkeypatch.setattr(mixing, "BROADCAST_BYTES", 0)
    assert baseline == mix_sources(make_skewed_corpus(spark, 7)).toArrow()


def test_default_shares_scale_with_square_root_of_source_size(spark):
    shares = {
        row.source: row.share
        for row in compute_sampling_rates(make_skewed_corpus(spark)).collect()
    }
    assert shares["web"] == pytest.approx(4 * shares[None])
    assert sum(shares.values()) == pytest.approx(1)


def test_handles_high_sampling_rates_and_drops_unlisted_sources(spark):
    docs = make_skewed_corpus(spark).filter("doc_id < 16010")
    counts = dict(
        mix_sources(docs, {"books": 1}, epochs=3).groupBy("doc_id").count().collect()
    )
    assert sorted(counts) == list(range(16_000, 16_010))
    assert all(abs(count - 4803) < 5 * math.sqrt(4803) for count in counts.values())
    assert len(set(counts.values())) > 5


def test_edge_case_rows_conflicting_columns_and_empty_input(spark):
    rows = [
        (1, None, None),
        (None, "", "a"),
        (2, "x" * 500_000, "b"),
        (3, "twice", "a"),
        (3, "twice", "a"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(
        with_conflicting_columns(docs, "rate", "size", "_law", "_count"),
        exponent=1,
        epochs=20,
    ).collect()
    copies = Counter(row.doc_id for row in mixed)
    assert set(copies) == {1, None, 2, 3} and copies[3] % 2 == 0
    assert {
        (round(row.rate), row["size"], row["_law"], row["_count"]) for row in mixed
    } == {(20, *["mine"] * 3)}
    assert mix_sources(docs.limit(0)).count() == 0
    with pytest.raises(SettingsError):
        mix_sources(docs, {"a": -1})


def test_plan_roughly_preserves_row_count_without_python_operators(spark, supplied_dir):
    mixed_df = plans.mixed_documents(spark, supplied_dir)
    assert mixed_df.count() == pytest.approx(
        plans.read_corpus_table(spark, supplied_dir, "documents").count(), rel=0.1
    )
    assert not has_python_operator(mixed_df)
