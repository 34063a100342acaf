"""Tests for sequence packing: each token is packed once, no sequence exceeds capacity and padding stays low."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from genosieve.errors import InputError
from genosieve.llm import plans
from genosieve.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from genosieve.llm.packing_plan import fit_pattern_counts, plan_packing
from genosieve.llm.tokens import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
)


def validate_and_count_sequences(placements, capacity: int) -> int:
    """Assert that (sequence ID, offset, length) placements are contiguous and fit, and return the sequence count."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


def encode_documents(texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    return [
        [*enc.ids, 0]
        for enc in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def test_pattern_counts_satisfy_nnls_optimality_conditions():
    rng = np.random.default_rng(0)
    patterns = rng.integers(0, 30, (45, 3))
    demand = rng.integers(0, 1000, 30).astype(float)
    matrix = np.array([np.bincount(pattern, minlength=30)[1:] for pattern in patterns])
    counts = fit_pattern_counts(patterns, demand)
    neg_gradient = matrix @ (demand[1:] - counts @ matrix)
    assert (
        counts.min() >= 0
        and neg_gradient.max() < 1e-3
        and np.abs(neg_gradient[counts > 0]).max() < 1e-3
    )


@pytest.mark.parametrize(
    ("capacity", "lengths", "slack"),
    [
        (
            2048,
            np.random.default_rng(1).lognormal(6.5, 1, 60_000).astype(int) % 2048 + 1,
            1.003,
        ),
        (2048, np.random.default_rng(2).integers(1, 200, 30_000), 1.003),
        (1000, np.random.default_rng(3).integers(1, 1001, 30_000), 1.01),
        # Best-fit packing alone would pair the long pieces and need one-sixth more sequences.
        (2048, np.repeat([824, 612, 612], 3000), 1),
        (1, np.ones(5, int), 1),
        (7, np.empty(0, int), 1),
    ],
)
def test_packing_plan_places_all_pieces_with_near_optimal_sequence_count(
    capacity, lengths, slack
):
    plan = plan_packing(np.bincount(lengths, minlength=capacity + 1))
    pieces = [(entry, i) for entry in plan for i in range(entry.pieces)]
    ranks = sorted((entry.length, entry.first_rank + i) for entry, i in pieces)
    assert ranks == sorted(
        (length, rank)
        for length, count in Counter(lengths).items()
        for rank in range(count)
    )
    placements = [
        (
            entry.first_sequence + i // entry.per_sequence,
            entry.first_offset + i % entry.per_sequence * entry.length,
            entry.length,
        )
        for entry, i in pieces
    ]
    assert (
        validate_and_count_sequences(placements, capacity)
        <= np.ceil(lengths.sum() / capacity) * slack
    )


def test_sequences_contain_all_tokens_from_edge_case_and_duplicate_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (7, generate_prose(1, 40_000)),
        (8, "a" + " a" * 62),
        (9, "a" + " a" * 63),
    ]
    rows += [(10, generate_prose(2, 5))] * 40 + [
        (doc_id, generate_prose(doc_id, doc_id % 25)) for doc_id in range(11, 200)
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, [*rows, (None, "no id")]), "length", "piece"
    )
    pieces_df = with_conflicting_columns(
        split_into_pieces(docs, plans.load_packing_encoder(spark), 64, id_bytes=2),
        "offset",
        "_rank",
        "count",
    )
    packed_df = pack_pieces(pieces_df, 64)

    expected = Counter()
    for (doc_id, _), ids in zip(rows, encode_documents([text for _, text in rows])):
        expected.update(
            (doc_id, tuple(ids[max(end - 64, 0) : end]))
            for end in range(len(ids), 0, -64)
        )
    actual = Counter()
    for row in assemble_sequences(packed_df).collect():
        parts = np.split(
            np.frombuffer(row.token_ids, "<u2"), np.cumsum(row.lengths)[:-1]
        )
        actual.update(zip(row.doc_ids, map(tuple, parts)))
    assert actual == expected
    assert validate_and_count_sequences(
        packed_df.select("sequence_id", "offset", "length").collect(), 64
    )


def test_handles_empty_input_and_rejects_oversized_pieces(spark):
    assert (
        pack_pieces(
            split_into_pieces(
                create_documents_df(spark, []), plans.load_packing_encoder(spark)
            )
        ).count()
        == 0
    )
    with pytest.raises(InputError):
        pack_pieces(spark.sql("SELECT 1 AS doc_id, 0 AS piece, 2049 AS length"))


def test_plan_matches_tokenizer_with_low_padding(spark, supplied_dir):
    docs = pq.read_table(f"{supplied_dir}/documents.parquet").to_pydict()
    token_ids = dict(zip(docs["doc_id"], encode_documents(docs["text"])))
    rows = plans.packed_pieces(spark, supplied_dir).collect()
    for row in rows:
        assert row.ids_crc32 == zlib.crc32(
            np.array(token_ids[row.doc_id][row.start : row.start + row.length], "<u4")
        )
        assert row.piece == -(-row.start // 2048) and (
            row.piece == 0 or row.length == 2048
        )
    num_tokens = sum(map(len, token_ids.values()))
    assert sum(row.length for row in rows) == num_tokens
    assert (
        validate_and_count_sequences(
            [(row.sequence_id, row.offset, row.length) for row in rows], 2048
        )
        < 1.01 * num_tokens / 2048
    )
