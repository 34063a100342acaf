"""Word splitting and rolling hashes over word windows. Words are delimited by ASCII whitespace."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract_all

from genosieve.llm.arrays import lengths_to_offsets, pack, concat_ranges, unpack

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Base of the rolling hash. Any odd number with well-distributed bits works.
HASH_BASE = 0x9E3779B97F4A7C13


def extract_words(text: Column) -> Column:
    """Split a text into an array of words."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on every input bit."""
    values = values.astype(np.uint64)
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


@dataclass
class Words:
    """A batch of texts split into words.

    Word `i` is `data[starts[i]:ends[i]]`. `text_offsets` holds the text boundaries in bytes, and `offsets` in words.
    """

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> "Words":
        """Split a binary column of UTF-8 texts into words. If `lower` is set, lowercase ASCII letters first."""
        data, text_offsets = unpack(texts, np.uint8)
        if lower:
            data = np.frombuffer(data.tobytes().lower(), np.uint8)
        in_word = _is_word_byte(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        encoded = pack(
            self.data[_is_word_byte(self.data)],
            lengths_to_offsets(self.ends - self.starts),
        ).dictionary_encode()
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words),
            np.uint64,
            len(distinct_words),
        )[encoded.indices.to_numpy()]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of every sliding window of `width` words within a text, and the per-text offsets."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), lengths_to_offsets(counts)

    def rolling_hash(
        self, window_starts: np.ndarray, widths: int | np.ndarray, base: int = HASH_BASE
    ) -> np.ndarray:
        """Compute each window's Rabin-Karp hash: the polynomial of its word hashes evaluated at `base`, modulo 2**64.

        All windows are hashed at once by taking differences of prefix sums and rescaling them to start at power zero.
        """
        prefix_sums = np.zeros(len(self.hashes) + 1, np.uint64)
        np.cumsum(self.hashes * _powers(base, len(self.hashes)), out=prefix_sums[1:])
        return (
            prefix_sums[window_starts + widths] - prefix_sums[window_starts]
        ) * _powers(pow(base, -1, 1 << 64), len(self.hashes))[window_starts]


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
