"""End-to-end pipeline tests: each stage handles its injected cases and leaves clean documents unchanged."""

from collections import Counter

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from genosieve.llm.frames import materialize_and_free_shuffle
from genosieve.llm.tokens import resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose, with_conflicting_columns

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN_DOCS = {doc_id: generate_prose(doc_id, 90) for doc_id in range(100, 140)}
INJECTED_DOCS = {
    200: CLEAN_DOCS[100],
    201: f"{CLEAN_DOCS[101]} One more sentence.",
    202: f"{generate_prose(1, 120)}\n{CLEAN_DOCS[102]}",
    203: f"{CLEAN_DOCS[103]}\n{CLEAN_DOCS[104]}",
    204: f"Home | News | Contact\n{generate_prose(2, 60)}",
    205: "spam " * 80,
    206: generate_prose(3, 30_000),
    **dict(enumerate(EDGE_CASE_TEXTS, 300)),
}


def test_pipeline_handles_injected_cases_at_each_stage(spark):
    rows = [
        (doc_id, text, None, ("a", "b", None)[doc_id % 3], None)
        for doc_id, text in (CLEAN_DOCS | INJECTED_DOCS).items()
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame([*rows, rows[-7]], SCHEMA),
        "kept",
        "n_words",
        "copy",
        "carried_2",
    )
    results = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes = docs.dtypes
        docs = materialize_and_free_shuffle(stage(spark, docs, ""))
        results[name] = docs.collect()
        assert docs.dtypes == input_dtypes
        assert all(
            row.n_chars == len(row.text) and row[5:] == ("mine",) * 4
            for row in results[name]
        )
    cleaned, near_deduped, substring_deduped, mixed = (
        {row.doc_id: row.text for row in rows} for rows in results.values()
    )
    assert set(cleaned) - set(CLEAN_DOCS) == {200, 201, 202, 203, 204, 206}
    assert set(near_deduped) - set(CLEAN_DOCS) == {202, 203, 204, 206}
    assert substring_deduped == CLEAN_DOCS | {
        202: f"{generate_prose(1, 120)}\n",
        204: generate_prose(2, 60),
        206: INJECTED_DOCS[206],
    }
    assert mixed.items() < substring_deduped.items()

    pieces = corpus_pipeline.pack(spark, docs, "").collect()
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    copies = Counter(row.doc_id for row in results["source_mixing"])
    assert Counter(row.doc_id for row in pieces if row.piece == 0) == copies
    for row in (row for row in pieces if row.doc_id != 206):
        assert (
            tokenizer.decode(np.frombuffer(row.token_ids, "<u2")[:-1].tolist())
            == mixed[row.doc_id]
        )


def test_empty_corpus_produces_no_pieces(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
