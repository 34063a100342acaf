"""Build a sequence packing plan from a histogram of piece lengths.

Follows Krell et al., "Efficient Sequence Packing without Cross-contamination", 2021. All patterns of a few lengths that
fill a sequence are enumerated, and non-negative least squares (NNLS) finds the pattern counts that best match the
histogram. The counts are rounded, and the remaining pieces are packed with best-fit decreasing.
Runtime and plan size depend on the sequence capacity, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np

# Maximum number of length buckets, and maximum number of pieces per pattern.
LENGTH_CLASSES = 512
PATTERN_DEPTH = 3


class Placement(NamedTuple):
    """The placement of `pieces` pieces of one `length`, starting at `first_rank` among the pieces of that length.

    Starting at `first_sequence`, each sequence holds `per_sequence` contiguous pieces beginning at `first_offset`.
    """

    length: int
    first_rank: int
    pieces: int
    per_sequence: int
    first_sequence: int
    first_offset: int


def plan_packing(histogram: np.ndarray, depth: int = PATTERN_DEPTH) -> list[Placement]:
    """Plan placements for `histogram[n]` pieces of each length `n`. The last index is the sequence capacity."""
    state = _PackingState(histogram)
    capacity = state.capacity
    state.repeat([capacity], state.left[capacity])

    num_buckets = capacity // -(-capacity // LENGTH_CLASSES)
    # Round each length to the nearest bucket. The shortest fall into bucket 0 and are reserved for filling gaps.
    length_to_bucket = (
        np.arange(capacity + 1) * num_buckets + capacity // 2
    ) // capacity
    patterns = np.array(
        [
            pattern + (0,) * (depth - len(pattern))
            for pattern in _iter_integer_partitions(num_buckets, depth, num_buckets)
        ]
    )
    pattern_counts = fit_pattern_counts(
        patterns, np.bincount(length_to_bucket, state.left, num_buckets + 1)
    )
    for index in np.argsort(-pattern_counts, kind="stable")[
        : np.count_nonzero(pattern_counts >= 0.5)
    ]:
        candidate_lengths = [
            np.flatnonzero(length_to_bucket == bucket).tolist()
            for bucket in patterns[index]
            if bucket
        ]
        state.repeat_classes(candidate_lengths, int(pattern_counts[index] + 0.5))
    state.fit_rest()
    return state.placements


def fit_pattern_counts(patterns: np.ndarray, demand: np.ndarray) -> np.ndarray:
    """Return the non-negative pattern counts that best match `demand` in the least-squares sense.

    Each row of `patterns` lists length buckets, padded with 0. Uses the Lawson-Hanson active set method, which
    selects no more patterns than there are buckets, so rounding error stays small.
    """
    scale = max(demand.max(), 1)
    target = np.append(0, demand[1:] / scale)
    selected = np.empty(0, np.int64)
    weights = np.empty(0)
    # Update the inverse Gram matrix of the selected patterns incrementally to avoid a full solve at each step.
    gram_inv = np.empty((0, 0))

    def count_pieces(rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
        piece_counts = np.bincount(
            patterns[rows].ravel(), np.repeat(counts, patterns.shape[1]), len(target)
        )
        return np.append(0, piece_counts[1:])

    for _ in range(10 * len(target)):
        residual = target - count_pieces(selected, weights)
        gains = sum(residual[column] for column in patterns.T)
        gains[selected] = 0
        entering = gains.argmax()
        piece_counts = count_pieces(np.array([entering]), np.ones(1))
        overlap = piece_counts[patterns[selected]].sum(axis=1)
        direction = np.append(-gram_inv @ overlap, 1)
        schur_complement = piece_counts @ piece_counts + overlap @ direction[:-1]
        if gains[entering] < 1e-7 or schur_complement < 1e-9:
            break
        gram_inv = np.pad(gram_inv, (0, 1)) + np.outer(
            direction, direction / schur_complement
        )
        selected = np.append(selected, entering)
        weights = np.append(weights, 0)
        while (unconstrained := gram_inv @ target[patterns[selected]].sum(axis=1)).min(
            initial=0
        ) < 0:
            negative = np.flatnonzero(unconstrained < 0)
            step_sizes = weights[negative] / (
                weights[negative] - unconstrained[negative]
            )
            leaving = negative[step_sizes.argmin()]
            keep_mask = np.arange(len(selected)) != leaving
            gram_inv -= np.outer(
                gram_inv[leaving], gram_inv[leaving] / gram_inv[leaving, leaving]
            )
            gram_inv = gram_inv[keep_mask][:, keep_mask]
            selected = selected[keep_mask]
            weights = np.maximum(
                weights + step_sizes.min() * (unconstrained - weights), 0
            )[keep_mask]
        weights = unconstrained
    pattern_counts = np.zeros(len(patterns))
    pattern_counts[selected] = weights * scale
    return pattern_counts


def _iter_integer_partitions(
    total: int, max_parts: int, max_value: int
) -> Iterator[tuple[int, ...]]:
    """Yield the partitions of `total` into at most `max_parts` non-increasing integers no larger than `max_value`."""
    if total == 0:
        yield ()
        return
    for first in range(min(total, max_value), (total - 1) // max_parts, -1):
        for rest in _iter_integer_partitions(total - first, max_parts - 1, first):
            yield first, *rest


class _PackingState:
    """Tracks placements, unplaced pieces per length (`left`) and runs of sequences with equal free space (`gaps`)."""

    def __init__(self, histogram: np.ndarray):
        self.capacity = len(histogram) - 1
        self.histogram = histogram.tolist()
        self.left = histogram.tolist()
        self.sequences = 0
        self.placements: list[Placement] = []
        self.gaps: list[tuple[int, int, int]] = []

    def repeat(self, lengths: Sequence[int], count: int) -> None:
        """Add `count` sequences, each with one piece per entry in `lengths`."""
        if not count:
            return
        free_space = self.capacity
        for length, copies in Counter(lengths).items():
            self._place(length, copies, free_space, self.sequences, count)
            free_space -= length * copies
        self._keep_gap(free_space, self.sequences, count)
        self.sequences += count

    def repeat_classes(self, candidate_lengths: list[list[int]], count: int) -> None:
        """Add up to `count` sequences with one piece from each list of lengths, trying the tightest fit first."""
        feasible = (
            lengths
            for lengths in product(*candidate_lengths)
            if sum(lengths) <= self.capacity
        )
        for lengths in sorted(
            feasible, key=lambda lengths: (sum(lengths), lengths), reverse=True
        ):
            num_sequences = min(
                count,
                *(
                    self.left[length] // copies
                    for length, copies in Counter(lengths).items()
                ),
            )
            self.repeat(lengths, num_sequences)
            count -= num_sequences

    def fit_rest(self) -> None:
        """Pack the remaining pieces with best-fit decreasing."""
        for length in range(self.capacity, 0, -1):
            while remaining := self.left[length]:
                best_fit_index = bisect_left(self.gaps, (length,))
                if best_fit_index == len(self.gaps):
                    copies = min(self.capacity // length, remaining)
                    self.repeat([length] * copies, remaining // copies)
                    continue
                free_space, first, count = self.gaps.pop(best_fit_index)
                copies = min(free_space // length, remaining)
                num_filled = min(count, remaining // copies)
                self._place(length, copies, free_space, first, num_filled)
                self._keep_gap(free_space - length * copies, first, num_filled)
                self._keep_gap(free_space, first + num_filled, count - num_filled)

    def _place(
        self, length: int, copies: int, free_space: int, first: int, count: int
    ) -> None:
        rank = self.histogram[length] - self.left[length]
        self.placements.append(
            Placement(
                length, rank, copies * count, copies, first, self.capacity - free_space
            )
        )
        self.left[length] -= copies * count

    def _keep_gap(self, free_space: int, first: int, count: int) -> None:
        if free_space and count:
            insort(self.gaps, (free_space, first, count))
