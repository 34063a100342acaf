"""Shingling, b-bit MinHash signatures, and matching by estimated or exact Jaccard similarity."""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from genosieve.errors import SettingsError
from genosieve.llm.arrays import lengths_to_offsets, owners, concat_ranges
from genosieve.llm.words import Words, mix64

# Takes a group member's index and an array of candidate indices, and returns a mask of the similar candidates.
Matcher = Callable[[int, np.ndarray], np.ndarray]

# Pairs estimated more than this many standard deviations below the threshold are pruned without an exact check.
ESTIMATE_MARGIN = 5.5
# Shingles are permuted in batches of this size so that the matrix fits in the CPU cache.
SHINGLES_PER_BATCH = 512


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH settings and operations for near-duplicate detection.

    Two texts match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least `percent`.
    The `permutations` MinHash values are split into bands of `band_rows`, and the signature keeps the low `bits` of
    each value. With the defaults, the false negative rate is about 1e-6 at the threshold and 1e-9 at similarity 0.8.
    """

    shingle_words: int = 5
    percent: int = 75
    permutations: int = 256
    band_rows: int = 5
    bits: int = 2

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or not 1 <= self.bits <= 32
        ):
            raise SettingsError(
                f"need shingle_words from 1, percent from 1 to 100 and bits from 1 to 32: {self}"
            )
        if self.permutations % 64 or not 1 <= self.band_rows <= self.permutations:
            raise SettingsError(
                f"permutations must be a multiple of 64 that holds at least one band: {self}"
            )

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's sorted, distinct 64-bit shingle hashes. A text with too few words forms one shingle."""
        words = Words.of(texts, lower=True)
        widths = np.clip(words.counts, 1, self.shingle_words)
        counts = words.counts - widths + 1
        hashes = mix64(
            words.rolling_hash(
                concat_ranges(words.offsets[:-1], counts), np.repeat(widths, counts)
            )
        )
        for start, end in pairwise(lengths_to_offsets(counts).tolist()):
            sorted_hashes = np.sort(hashes[start:end])
            yield np.concatenate(
                [
                    sorted_hashes[:1],
                    sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                ]
            )

    def minima(self, shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Compute a row of MinHash values per set, one per permutation, rehashed so the low bits are independent."""
        seeds = mix64(np.arange(1, self.permutations + 1))
        multipliers = (seeds >> 32).astype(np.uint32) | 1
        increments = seeds.astype(np.uint32)
        min_hashes = np.full(
            (len(shingle_sets), self.permutations), 0xFFFFFFFF, np.uint32
        )
        for row, shingles in zip(min_hashes, shingle_sets):
            column = shingles.astype(np.uint32)[:, None]
            for start in range(0, len(column), SHINGLES_PER_BATCH):
                permuted = column[start : start + SHINGLES_PER_BATCH] * multipliers
                permuted += increments
                np.minimum(row, permuted.min(axis=0), out=row)
        return mix64(min_hashes + seeds)

    def band_keys(self, min_hashes: np.ndarray) -> np.ndarray:
        """Compute a row of LSH keys per set, one per band. Sets share a key if all values in that band match."""
        bands = self.permutations // self.band_rows
        return (
            min_hashes[:, : bands * self.band_rows]
            .reshape(-1, bands, self.band_rows)
            .sum(axis=2)
            .view(np.int64)
        )

    def signatures(self, min_hashes: np.ndarray) -> np.ndarray:
        """Pack each set's MinHash values into a b-bit signature, stored as bit planes from the lowest bit up."""
        return np.hstack(
            [
                np.packbits((min_hashes >> bit).astype(np.uint8) & 1, axis=1)
                for bit in range(self.bits)
            ]
        )

    def estimate(self, signature: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity to each candidate as the match rate, corrected for random collisions."""
        planes = (candidates.view(np.uint64) ^ signature.view(np.uint64)).reshape(
            len(candidates), self.bits, -1
        )
        mismatches = np.bitwise_count(np.bitwise_or.reduce(planes, axis=1)).sum(axis=1)
        collision_prob = 0.5**self.bits
        return (1 - mismatches / self.permutations - collision_prob) / (
            1 - collision_prob
        )

    def estimate_matcher(self, signatures: Sequence[bytes]) -> Matcher:
        """Build a matcher that accepts pairs whose estimated similarity reaches the threshold minus an error margin."""
        matrix = np.frombuffer(b"".join(signatures), np.uint8).reshape(
            len(signatures), -1
        )
        collision_prob = 0.5**self.bits
        match_prob = collision_prob + (1 - collision_prob) * self.percent / 100
        std_dev = math.sqrt(match_prob * (1 - match_prob) / self.permutations) / (
            1 - collision_prob
        )
        min_similarity = self.percent / 100 - ESTIMATE_MARGIN * std_dev
        return (
            lambda member, candidates: self.estimate(matrix[member], matrix[candidates])
            >= min_similarity
        )

    def exact_matcher(self, sets: Sequence[bytes]) -> Matcher:
        """Build a matcher that accepts only pairs whose exact Jaccard similarity reaches the threshold.

        Shingles unique to one set are skipped when intersecting, and their count alone prunes most dissimilar pairs.
        """
        sizes = np.array([len(shingles) // 8 for shingles in sets])
        _, codes, doc_freqs = np.unique(
            np.frombuffer(b"".join(sets), np.uint64),
            return_inverse=True,
            return_counts=True,
        )
        is_shared = doc_freqs[codes] > 1
        shared_counts = np.bincount(
            owners(lengths_to_offsets(sizes))[is_shared], minlength=len(sets)
        )
        codes, offsets = codes[is_shared], lengths_to_offsets(shared_counts)

        def meets_threshold(
            overlap: np.ndarray, member: int, candidates: np.ndarray
        ) -> np.ndarray:
            return 100 * overlap >= self.percent * (
                sizes[member] + sizes[candidates] - overlap
            )

        def match_candidates(member: int, candidates: np.ndarray) -> np.ndarray:
            is_match = meets_threshold(
                np.minimum(shared_counts[member], shared_counts[candidates]),
                member,
                candidates,
            )
            if len(remaining := candidates[is_match]):
                member_mask = np.zeros(len(doc_freqs), bool)
                member_mask[codes[offsets[member] : offsets[member + 1]]] = True
                hits = member_mask[
                    codes[concat_ranges(offsets[remaining], shared_counts[remaining])]
                ]
                overlap = np.add.reduceat(
                    hits,
                    lengths_to_offsets(shared_counts[remaining])[:-1],
                    dtype=np.int64,
                )
                is_match[np.flatnonzero(is_match)] = meets_threshold(
                    overlap, member, remaining
                )
            return is_match

        return match_candidates
