"""Convert between Arrow columns and flat NumPy arrays inside Spark tasks.

Numeric lists are serialized as binary values, which Spark copies in bulk instead of element by element. In NumPy they
are represented as one flat array with `offsets`: list `i` is `values[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike

# Bytes of text a task processes at a time. This bounds array sizes regardless of Spark's batch size.
SLICE_BYTES = 2 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the values into a binary column with one list per row."""
    byte_offsets = pa.array(np.asarray(offsets, np.int64) * values.itemsize).cast(
        pa.int32()
    )
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets.buffers()[1], data]
    )


def unpack(
    column: pa.Array | pa.ChunkedArray, dtype: DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into values and offsets, treating nulls as empty lists."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offset_buffer, data = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def encode_narrow_records(*columns: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Encode integer columns as one record per row, dropping all-zero high bytes. Return records and byte widths."""
    unsigned = [column.astype("<u8") for column in columns]
    widths = bytes(
        -(-int(column.max(initial=1)).bit_length() // 8) for column in unsigned
    )
    parts = [
        column.view(np.uint8).reshape(-1, 8)[:, :width]
        for column, width in zip(unsigned, widths)
    ]
    return np.hstack(parts).view(f"V{sum(widths)}").ravel(), widths


def decode_narrow_records(records: np.ndarray, widths: bytes) -> list[np.ndarray]:
    """Decode the output of `encode_narrow_records` into signed 64-bit integer columns."""
    parts = np.split(
        records.view(np.uint8).reshape(-1, sum(widths)),
        np.cumsum(list(widths))[:-1],
        axis=1,
    )
    return [
        np.pad(part, ((0, 0), (0, 8 - part.shape[1]))).view("<i8").ravel()
        for part in parts
    ]


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into consecutive index ranges, each totalling less than `limit` plus the size of its last item."""
    return pairwise(run_offsets(lengths_to_offsets(sizes)[:-1] // limit).tolist())


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about `SLICE_BYTES` of `text`. Individual texts are never split."""
    for batch in batches:
        for start, end in chunk_by_size(
            pc.binary_length(batch["text"]).to_numpy(), SLICE_BYTES
        ):
            yield batch.slice(start, end - start)
        # Python workers are reused across tasks, and Arrow's pool would otherwise retain memory from earlier batches.
        pa.default_memory_pool().release_unused()
