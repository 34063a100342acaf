"""Tests for substring deduplication against a brute-force index of all word n-grams."""

import random

import pyarrow as pa
import pytest

from genosieve.llm import plans, statements
from genosieve.llm.substring_dedup import _hash_windows, remove_repeated_passages
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    split_words,
    run_duckdb_query,
    with_conflicting_columns,
)


def expected_removed_positions(
    texts: dict[int, str | None], width: int
) -> dict[int, set[int]]:
    first_doc_by_ngram: dict[tuple, int] = {}
    removed_by_doc: dict[int, set[int]] = {doc_id: set() for doc_id in texts}
    for doc_id in sorted(texts):
        words = split_words(texts[doc_id])
        for start in range(len(words) - width + 1):
            if (
                first_doc_by_ngram.setdefault(
                    tuple(words[start : start + width]), doc_id
                )
                < doc_id
            ):
                removed_by_doc[doc_id].update(range(start, start + width))
    return removed_by_doc


def assert_dedup_matches_brute_force(
    spark, texts: dict[int, str | None], width: int
) -> None:
    rows = remove_repeated_passages(
        create_documents_df(spark, texts.items()), width
    ).collect()
    removed_by_doc = expected_removed_positions(texts, width)
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        words, removed = split_words(texts[row.doc_id]), removed_by_doc[row.doc_id]
        assert (row.n_words, row.n_removed) == (len(words), len(removed))
        assert split_words(row.text) == [
            word for pos, word in enumerate(words) if pos not in removed
        ]
        assert {
            pos for start, end in row.removed_spans for pos in range(start, end)
        } == removed
        assert all(
            start - 1 not in removed and end not in removed
            for start, end in row.removed_spans
        )
        assert removed or row.text == texts[row.doc_id]


def test_removes_only_duplicate_passages_of_at_least_fifty_words(spark):
    threshold_passage = generate_prose(1, 50)
    short_passage = generate_prose(2, 49)
    long_text = generate_prose(3, 120_000)
    texts = {
        -7: f"{generate_prose(4, 30)} {threshold_passage} {short_passage}",
        3: f"{short_passage} {generate_prose(5, 20)}\t{threshold_passage}\n{generate_prose(6, 5)} {threshold_passage}",
        4: threshold_passage.upper(),
        5: f"{generate_prose(7, 60)} {generate_prose(7, 60)}",
        6: long_text,
        2**62: f"{long_text[400_000:]} {generate_prose(8, 10)}",
        8: "la " * 300,
        9: "la " * 70,
        **dict(enumerate(EDGE_CASE_TEXTS, 10)),
    }
    assert_dedup_matches_brute_force(spark, texts, 50)


@pytest.mark.parametrize("width", [1, 7])
def test_densely_overlapping_duplicates_across_batches(spark, configure, width):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    rng = random.Random(width)
    texts = {
        doc_id: " ".join(rng.choices("abc", k=rng.randrange(80)))
        for doc_id in range(120)
    }
    assert_dedup_matches_brute_force(spark, texts, width)


def test_preserves_whitespace_in_remaining_text(spark):
    docs = create_documents_df(
        spark, [(1, "a b c"), (2, " x\ty\na  b\nc \n z\n\nw a b c ")]
    )
    assert (
        remove_repeated_passages(docs, 3).filter("doc_id = 2").first().text
        == " x\ty\nz\n\nw "
    )


def test_duplicate_rows_null_ids_and_conflicting_columns(spark):
    docs = create_documents_df(
        spark,
        [(1, "a b c"), (1, "a b c"), (2, "a b c d"), (2, "a b c d"), (None, "a b c")],
    )
    rows = remove_repeated_passages(
        with_conflicting_columns(docs, "n_words", "_lost", "_record", "runs"), 3
    ).collect()
    assert sorted((row.doc_id or 0, row.text) for row in rows) == [
        (0, "a b c"),
        *[(1, "a b c")] * 2,
        *[(2, "d")] * 2,
    ]
    assert all(
        row["_lost"] == row["_record"] == row.runs == "mine" and row.n_words >= 3
        for row in rows
    )


def test_empty_input(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).count() == 0


def test_passage_shared_by_all_documents_is_shuffled_once_per_task():
    batches = (
        pa.record_batch(
            {
                "doc_id": range(n, n + 100),
                "text": [generate_prose(1, 60).encode()] * 100,
            }
        )
        for n in (0, 100)
    )
    rows = pa.Table.from_batches(_hash_windows(batches, width=50, buckets=16))
    assert sum(map(len, rows["entries"].drop_null().to_pylist())) == 11 * (8 + 1 + 1)


def test_plan_matches_sql(spark, supplied_dir):
    expected = run_duckdb_query(statements.DEDUPLICATED_PASSAGES, supplied_dir)
    assert_same_rows(
        plans.deduplicated_passages(spark, supplied_dir).toArrow(), expected
    )
