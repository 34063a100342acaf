"""Pack documents into fixed-capacity training sequences, splitting only those that exceed the capacity.

`split_into_pieces` tokenizes, `pack_pieces` assigns each piece a sequence and offset, and `assemble_sequences`
concatenates the pieces. Only the length histogram is collected to the driver, for planning by `packing_plan`.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    from_json,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from genosieve.errors import InputError, SettingsError
from genosieve.llm.arrays import lengths_to_offsets, owners, pack, slice_text_batches
from genosieve.llm.frames import (
    select_texts_with_id,
    materialize_and_free_shuffle,
    unique_column_name,
)
from genosieve.llm.packing_plan import Placement, plan_packing
from genosieve.llm.tokens import DocumentEncoder

SEQUENCE_LENGTH = 2048
# Pieces are ranked in roughly this many equal-sized blocks, regardless of skew in their lengths. The block table is
# collected and broadcast, and has at most this many rows plus one per length.
RANK_BLOCKS = 1 << 15


def split_into_pieces(
    docs: DataFrame,
    encoder: DocumentEncoder,
    capacity: int = SEQUENCE_LENGTH,
    id_bytes: int = 4,
) -> DataFrame:
    """Tokenize documents into pieces with `doc_id`, `piece` index, `start` in the document, `length` and `token_ids`.

    Each document is encoded as its token ids plus the EOS token. Only documents longer than `capacity` are split; the
    first piece may be shorter and the rest are full. `token_ids` holds unsigned little-endian `id_bytes`-byte integers.

    Null text is treated as empty and yields only the EOS token. Rows with a null `doc_id` are dropped, and duplicate
    rows each produce their own pieces. Other columns are ignored. Empty input returns an empty result.
    """
    if capacity < 1 or id_bytes not in (2, 4) or encoder.largest_id >= 256**id_bytes:
        raise SettingsError(
            f"need a capacity from 1, and 2 or 4 bytes that hold the id {encoder.largest_id}"
        )
    return select_texts_with_id(docs).mapInArrow(
        partial(
            _tokenize_and_split,
            encoder=encoder,
            capacity=capacity,
            id_type=f"<u{id_bytes}",
        ),
        "doc_id long, piece int, start long, length long, token_ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece a zero-based `sequence_id` and `offset`, leaving no gaps within a sequence.

    `pieces` requires `doc_id`, `piece` and a `length` between 1 and `capacity`. Other columns are passed through, so
    drop unneeded ones first. Existing `sequence_id` and `offset` columns are replaced. Duplicate rows are placed
    separately.
    """
    pieces = materialize_and_free_shuffle(pieces)
    histogram = _compute_length_histogram(pieces, capacity)
    placements = np.array(plan_packing(histogram), np.int64).reshape(
        -1, len(Placement._fields)
    )
    rank_col = unique_column_name(pieces, "_rank")
    placement_col = unique_column_name(pieces, "_place")
    table = pa.table(list(placements.T), names=Placement._fields)
    plan = pieces.sparkSession.createDataFrame(table).select(
        struct("*").alias(placement_col)
    )

    placement = col(placement_col)
    local_rank = col(rank_col) - placement["first_rank"]
    join_condition = (
        (col("length") == placement["length"])
        & (local_rank >= 0)
        & (local_rank < placement["pieces"])
    )
    outputs = {
        "sequence_id": placement["first_sequence"]
        + call_function("div", local_rank, placement["per_sequence"]),
        "offset": placement["first_offset"]
        + local_rank % placement["per_sequence"] * col("length"),
    }
    return (
        _with_rank(pieces, histogram, rank_col)
        .join(broadcast(plan), join_condition)
        .withColumns(outputs)
        .drop(rank_col, placement_col)
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate the `token_ids` of each `sequence_id`, and list its pieces' `doc_ids` and `lengths` in order."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "token_ids")))
    token_ids = aggregate(
        "parts.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(parts.alias("parts"))
    return sequences.select(
        "sequence_id",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.length").alias("lengths"),
        token_ids.alias("token_ids"),
    )


def _tokenize_and_split(
    batches: Iterator[pa.RecordBatch],
    encoder: DocumentEncoder,
    capacity: int,
    id_type: str,
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        token_ids, offsets = encoder.encode(batch["text"])
        doc_lengths = np.diff(offsets)
        piece_counts = -(-doc_lengths // capacity)
        piece_offsets = lengths_to_offsets(piece_counts)
        doc_indices = owners(piece_offsets)
        piece_indices = np.arange(len(doc_indices)) - piece_offsets[doc_indices]
        ends = (
            doc_lengths[doc_indices]
            - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
        )
        starts = np.maximum(ends - capacity, 0)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": starts,
                "length": ends - starts,
                "token_ids": pack(
                    token_ids.astype(id_type), lengths_to_offsets(ends - starts)
                ),
            }
        )


def _compute_length_histogram(pieces: DataFrame, capacity: int) -> np.ndarray:
    histogram = np.zeros(capacity + 1, np.int64)
    valid_length = when(col("length").between(1, capacity), col("length")).otherwise(0)
    for length, count in pieces.groupBy(valid_length).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise InputError(f"{histogram[0]} pieces have no length from 1 to {capacity}")
    return histogram


def _with_rank(pieces: DataFrame, histogram: np.ndarray, rank_col: str) -> DataFrame:
    """Add a zero-based, pseudorandom rank per length. Each length is salted into blocks in proportion to its count."""
    blocks_per_length = np.ceil(
        histogram / max(histogram.sum(), 1) * RANK_BLOCKS
    ).astype(np.int64)
    num_blocks = from_json(lit(str(blocks_per_length.tolist())), "array<long>")[
        col("length").cast("int")
    ]
    piece_hash = xxhash64("doc_id", "piece")
    block_col = unique_column_name(pieces, "_block")
    start_col = unique_column_name(pieces, "_first")
    salted = pieces.withColumn(
        block_col,
        col("length").cast("long") * RANK_BLOCKS + pmod(piece_hash, num_blocks),
    )

    counts = salted.groupBy(block_col).count().toArrow().sort_by(block_col)
    lengths = counts[block_col].to_numpy() // RANK_BLOCKS
    offsets = lengths_to_offsets(counts["count"].to_numpy())
    starts = pa.table(
        {
            "block": counts[block_col],
            "rank": offsets[:-1] - offsets[np.searchsorted(lengths, lengths)],
        }
    )
    start_ranks = pieces.sparkSession.createDataFrame(starts).select(
        struct("*").alias(start_col)
    )
    rank = (
        col(start_col)["rank"]
        + row_number().over(Window.partitionBy(block_col).orderBy(piece_hash))
        - 1
    )
    joined = salted.join(
        broadcast(start_ranks), col(block_col) == col(start_col)["block"]
    )
    return joined.withColumn(rank_col, rank).drop(block_col, start_col)
