"""Tests for tokenization: IDs match the reference tokenizer and round-trip through compressed blocks and files."""

import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from genosieve.llm import patched_blocks, plans
from genosieve.llm.span_cache import encode_with_cache, create_cache
from genosieve.llm.token_files import read_token_files, write_token_files
from genosieve.llm.tokens import DocumentEncoder, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
)

FRAGMENTS = (
    *" \n\t\r.,'!aZ9é中😀Σİ\u0301\u00a0\u0085\u2003\u2028\u3000\x00\x1c\x7f",
    *("  ", "\n\n", "'s", "'ll", "word", "<|endoftext|>", "<|startoftext|>"),
)


def assert_encoding_matches_tokenizer(
    encoder: DocumentEncoder, tokenizer: Tokenizer, texts: list[str]
) -> None:
    ids, offsets = encoder.encode(
        pa.array([text.encode() for text in texts], pa.binary())
    )
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, encoder.end_id]
        for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_span_encoding_matches_full_text_encoding(spark, name):
    encoder = DocumentEncoder.load(spark, resolve_tokenizer_path(name), 7)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    assert encoder.by_span

    @settings(max_examples=500, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=1)).map("".join),
            min_size=1,
        )
    )
    def check_encoding(texts: list[str]) -> None:
        assert_encoding_matches_tokenizer(encoder, tokenizer, texts)

    check_encoding()
    assert_encoding_matches_tokenizer(
        encoder,
        tokenizer,
        [a + b + c for a in FRAGMENTS for b in FRAGMENTS for c in FRAGMENTS],
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("cache_bytes", [0, 1000])
def test_cache_pressure_does_not_change_token_ids(spark, name, cache_bytes):
    encoder = replace(
        DocumentEncoder.load(spark, resolve_tokenizer_path(name), 7),
        cache_bytes=cache_bytes,
    )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    # Synthetic inputs that Unicode normalization composes, decomposes or reorders, which shifts token offsets.
    unnormalized = (
        "e\u0301",
        "\u0344",
        "\u0958",
        "\ufb2c",
        "\u1100\u1161\u11a8",
        "\u0301\u0323",
        "\u212b",
        "\U0001d160",
    )

    @settings(max_examples=500, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(
                st.sampled_from(FRAGMENTS + unnormalized) | st.text(max_size=2)
            ).map("".join),
            min_size=1,
        )
    )
    def check_encoding(texts: list[str]) -> None:
        assert_encoding_matches_tokenizer(encoder, tokenizer, texts)

    check_encoding()
    assert_encoding_matches_tokenizer(
        encoder,
        tokenizer,
        [
            f"{a}{b} {c}x{a} y"
            for a in unnormalized
            for b in FRAGMENTS
            for c in unnormalized
        ],
    )
    similar_texts = [
        "a" * length + suffix
        for length in range(28)
        for suffix in ("", "\x00", "\x19", "b")
    ]
    for text in similar_texts + similar_texts[::-1]:
        assert_encoding_matches_tokenizer(encoder, tokenizer, [text])


def test_cache_misses_only_on_new_and_oversized_spans():
    encode_calls = []

    def fake_encode(spans: pa.Array) -> pa.Array:
        encode_calls.append(spans.to_pylist())
        return pa.array(
            [
                np.full(span.count(b"a"), 70_000, np.uint32).tobytes()
                for span in encode_calls[-1]
            ],
            pa.binary(),
        )

    cache = create_cache(70_000)
    spans = [b"", b"a" * 11, b"b" * 23, b"a" * 12, b"b" * 24]
    first_result = encode_with_cache(cache, pa.array(spans), fake_encode)
    assert (
        encode_with_cache(cache, pa.array([*spans, b"c"]), fake_encode)[:-1]
        == first_result
    )
    assert encode_calls == [spans, [b"a" * 12, b"b" * 24, b"c"]]


def test_invalid_utf8_decodes_to_replacement_characters(spark):
    # Synthetic inputs with truncated or invalid UTF-8 sequences next to span boundaries.
    texts = [b"one \xff two\xe2\x82 three\xc3. four \xf0\x9f\x98", b"\x80 five"]
    ids, offsets = plans.load_packing_encoder(spark).encode(pa.array(texts))
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    expected = [
        [*tokenizer.encode(text.decode("utf-8", "replace")).ids, 0] for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_unsupported_pre_tokenizer_falls_back_to_full_text_encoding(spark, tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(f"{tmp_path}/prefixed.json")
    encoder = DocumentEncoder.load(spark, f"{tmp_path}/prefixed.json", 0)
    assert not encoder.by_span
    assert_encoding_matches_tokenizer(
        encoder, tokenizer, ["", generate_prose(1, 50), "", "", "a.b\nc", ""]
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 40) | st.integers(0, 2**32 - 1), max_size=60),
    st.integers(1, 12),
    st.integers(0, 100),
    st.tuples(st.integers(0, 400), st.integers(0, 800)),
)
def test_patched_blocks_round_trip_any_range(numbers, repeats, percentile, bounds):
    values = np.repeat(np.array(numbers, np.uint32), repeats)
    encoded = patched_blocks.encode(values, percentile)
    assert np.array_equal(patched_blocks.decode(encoded), values)
    assert np.array_equal(
        patched_blocks.decode(encoded, *bounds), values[slice(*bounds)]
    )


def test_outliers_and_large_minimum_do_not_increase_block_bit_width():
    values = (1_000_000 + np.arange(12_800) % 16).astype(np.uint32)
    values[::50] += 60_000
    assert len(patched_blocks.encode(values)) * 8 / len(values) < 5.5
    assert len(patched_blocks.encode(values, percentile=100)) * 8 / len(values) > 16
    with pytest.raises(ValueError):
        patched_blocks.decode(b"some other bytes")


def test_token_files_store_edge_case_rows_in_order_and_support_range_reads(
    spark, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    path = resolve_tokenizer_path("word_bpe_49k.json")
    rows = [
        *enumerate(EDGE_CASE_TEXTS, -9),
        (5, generate_prose(1, 80_000)),
        (7, "a"),
        (7, "a"),
        (7, "b"),
    ]
    rows += [(doc_id, generate_prose(doc_id, 900)) for doc_id in range(10, 300)]
    docs = with_conflicting_columns(
        create_documents_df(spark, [*rows, (None, "no id")]), "start", "part"
    )
    write_token_files(docs, DocumentEncoder.load(spark, path, 2), f"{tmp_path}/tokens")

    stored = read_token_files(spark, f"{tmp_path}/tokens").sort("start").collect()
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    assert [row.doc_id for row in stored] == [doc_id for doc_id, _ in rows]
    assert [np.frombuffer(row.token_ids, "<u4").tolist() for row in stored] == [
        [*enc.ids, 2] for enc in encodings
    ]
    assert [row.start for row in stored] == np.cumsum(
        [0, *(row.n_tokens for row in stored)]
    )[:-1].tolist()
    range_df = read_token_files(
        spark, f"{tmp_path}/tokens", stored[40].start - 1, stored[200].start
    )
    assert range_df.sort("start").collect() == stored[40:200]


def test_empty_input(spark, tmp_path):
    write_token_files(
        create_documents_df(spark, []),
        plans.load_packing_encoder(spark),
        f"{tmp_path}/tokens",
    )
    assert read_token_files(spark, f"{tmp_path}/tokens").count() == 0


def test_plan_matches_tokenizer(spark, supplied_dir):
    docs = (
        pq.read_table(f"{supplied_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    ids = [
        np.array([*enc.ids, 2], "<u4")
        for enc in tokenizer.encode_batch(docs["text"], add_special_tokens=False)
    ]
    expected = zip(
        docs["doc_id"],
        np.cumsum([0, *map(len, ids)]),
        map(len, ids),
        map(zlib.crc32, ids),
    )
    assert sorted(
        map(tuple, plans.stored_tokens(spark, supplied_dir).collect())
    ) == list(expected)
