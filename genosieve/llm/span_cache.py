"""A fixed-size, per-worker cache of token ids for short text spans.

The cache is direct-mapped: each span hashes to one slot and evicts the previous entry. Slots store the span's bytes
as the key, so a collision only causes re-encoding and never returns incorrect ids.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from genosieve.llm.arrays import lengths_to_offsets, pack, unpack
from genosieve.llm.words import mix64

CACHE_BYTES = 64 << 20
# Only spans shorter than this are cached. A key is the zero-padded span, with its length plus one in the last byte.
KEY_BYTES = 24
IDS_PER_SLOT = 11


def create_cache(max_token_id: int, size_bytes: int = CACHE_BYTES) -> np.ndarray:
    """Allocate an empty cache with as many slots as fit in `size_bytes`, and at least one."""
    id_dtype = np.min_scalar_type(max_token_id)
    slot_dtype = np.dtype(
        [
            ("key", np.uint64, KEY_BYTES // 8),
            ("count", id_dtype),
            ("ids", id_dtype, IDS_PER_SLOT),
        ]
    )
    return np.zeros(max(size_bytes // slot_dtype.itemsize, 1), slot_dtype)


def encode_with_cache(
    cache: np.ndarray, spans: pa.Array, encode: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Return `encode(spans)`, a binary array of 32-bit ids. Only cache misses are encoded, then cached if they fit."""
    data, offsets = unpack(spans, np.uint8)
    lengths = np.diff(offsets)
    key_bytes = _pad_rows(data, offsets, KEY_BYTES)
    key_bytes[:, -1] = np.minimum(lengths, KEY_BYTES) + 1
    keys = key_bytes.view(np.uint64)
    slots = (
        mix64(keys[:, 0] + mix64(keys[:, 1] + mix64(keys[:, 2]))) % len(cache)
    ).astype(np.int64)

    entries = cache.take(slots)
    misses = np.flatnonzero((entries["key"] != keys).any(axis=1))
    encoded = encode(spans.take(misses))
    ids, id_offsets = unpack(encoded, np.uint32)
    token_counts = np.diff(id_offsets)
    new_entries = np.empty(len(misses), cache.dtype)
    new_entries["key"], new_entries["count"], new_entries["ids"] = (
        keys[misses],
        token_counts,
        _pad_rows(ids, id_offsets, IDS_PER_SLOT),
    )
    is_cacheable = (lengths[misses] < KEY_BYTES) & (token_counts <= IDS_PER_SLOT)
    cache.put(slots[misses[is_cacheable]], new_entries[is_cacheable])

    cached_ids = entries["ids"][
        np.arange(IDS_PER_SLOT) < entries["count"][:, None]
    ].astype(np.uint32)
    source_indices = np.arange(len(spans))
    source_indices[misses] = len(spans) + np.arange(len(misses))
    return pa.concat_arrays(
        [pack(cached_ids, lengths_to_offsets(entries["count"])), encoded]
    ).take(source_indices)


def _pad_rows(values: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Truncate or zero-pad each list to a row of `width` values."""
    rows = sliding_window_view(np.pad(values, (0, width)), width)[offsets[:-1]]
    return rows * (np.arange(width) < np.diff(offsets)[:, None])
