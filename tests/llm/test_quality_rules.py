"""Tests for quality rules: counts match a Python reference, failing lines are removed and clean text is unchanged."""

import random
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql.functions import col

from genosieve.llm import plans
from genosieve.llm.quality_rules import apply_quality_rules, failed_line_rule
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    has_python_operator,
    split_words,
    with_conflicting_columns,
)

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
# Synthetic web page lines mapped to the rule each should fail, or None if it passes.
LINE_CASES = {
    "The samples arrived on Monday.": None,
    'She asked: "Is that all?"\r': None,
    "Write to the laboratory if anything is unclear. lab@example.org": None,
    "样品星期一到达。": None,
    "   ": None,
    "Home | Products | About | Contact.": "navigation",
    "Start > Shop > Shoes": "navigation",
    "« Back to top": "navigation",
    "This site uses cookies.": "boilerplate",
    "© 2020 Example. All Rights Reserved.": "boilerplate",
    f"{generate_prose(1, 30)} {generate_prose(2, 20)} The privacy policy was debated.": None,
    "a heading without any end": "punctuation",
    "BUY!! NOW!! CHEAP!!": "punctuation",
    "win$$$ big*** today###.": "punctuation",
}


def base_counts(text: str | None) -> tuple:
    text, words = text or "", split_words(text)
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    lines = [line for line in text.split("\n") if split_words(line)]
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_counts_match_reference_for_edge_case_long_and_repetitive_texts(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *("a " * count for count in (4, 5, 6, 150_000)),
        *(
            f"{generate_prose(1, 5)} {generate_prose(2, count)} {generate_prose(1, 5)}"
            for count in (39, 40)
        ),
        generate_prose(3, 60_000) * 2,
        *(
            "".join(rng.choices(["a ", "b ", "#\n", "\n", "\r"], k=60))
            for _ in range(100)
        ),
    ]
    rows = (
        apply_quality_rules(create_documents_df(spark, enumerate(texts)))
        .select("doc_id", "kept", *BASE_COLUMNS)
        .collect()
    )
    assert {row.doc_id: row[2:] for row in rows} == dict(
        enumerate(map(base_counts, texts))
    )
    assert not any(row.kept and row.base_failed for row in rows)


def test_each_line_rule(spark):
    rows = (
        create_documents_df(spark, enumerate(LINE_CASES))
        .select("text", failed_line_rule(col("text")))
        .collect()
    )
    assert dict(rows) == LINE_CASES


def test_removes_lines_then_rejects_documents_by_removed_fraction(spark):
    body = generate_prose(1, 60)
    menu = " | ".join(generate_prose(2, 30).split())
    texts = [
        body,
        f"{menu}\n{body}\n\nAll rights reserved.",
        f"{menu}\n{generate_prose(3, 10)}",
    ]
    clean, trimmed, rejected = (
        apply_quality_rules(create_documents_df(spark, enumerate(texts)))
        .sort("doc_id")
        .collect()
    )
    assert (clean.kept, clean.clean_text, clean.lost_share) == (True, body, 0)
    assert (trimmed.kept, trimmed.clean_text) == (True, f"{body}\n")
    assert (
        trimmed.navigation_lines,
        trimmed.boilerplate_lines,
        trimmed.punctuation_lines,
    ) == (1, 1, 0)
    assert (rejected.kept, rejected.base_failed) == (False, False)


def test_duplicate_rows_null_ids_conflicting_columns_and_empty_input(spark):
    docs = with_conflicting_columns(
        create_documents_df(spark, [(None, generate_prose(1, 20))] * 2),
        "kept",
        "N_WORDS",
        "_record",
    )
    assert [
        (row.kept, row.n_words, row["_record"])
        for row in apply_quality_rules(docs).collect()
    ] == [(True, 20, "mine")] * 2
    assert apply_quality_rules(create_documents_df(spark, [])).count() == 0


def test_plan_matches_reference_counts_and_labels(spark, supplied_dir):
    results_df = plans.quality_verdicts(spark, supplied_dir)
    rows = {row.doc_id: row for row in results_df.collect()}
    for doc in pq.read_table(f"{supplied_dir}/documents.parquet").to_pylist():
        assert tuple(rows[doc["doc_id"]][name] for name in BASE_COLUMNS) == base_counts(
            doc["text"]
        )
    labels = pq.read_table(f"{supplied_dir}/labels.parquet").to_pylist()
    labelled_rows = [
        (rows[label["doc_id"]], label["quality"])
        for label in labels
        if not rows[label["doc_id"]].base_failed
    ]
    assert sum(row.kept == quality for row, quality in labelled_rows) > 0.98 * len(
        labelled_rows
    )
    assert not has_python_operator(results_df)
