"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np

NUM_BINS = 64
# Number of rows scored against all trees at a time.
ROWS_PER_BATCH = 4096


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. `l2` regularizes leaf values; each side of a split needs at least `min_rows` rows."""

    trees: int = 80
    depth: int = 4
    learning_rate: float = 0.15
    l2: float = 1.0
    min_rows: int = 3


@dataclass(frozen=True)
class Forest:
    """Ensemble of complete binary trees, one per array row. Node `n` has children `2n + 1` and `2n + 2`.

    A sample goes right if its value for `features[tree, n]` exceeds `thresholds[tree, n]`, which is infinite for
    nodes that do not split. Its log odds are the `prior` plus the sum of the `leaves` it reaches.
    """

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        params: BoostingParams = BoostingParams(),
    ) -> "Forest":
        """Minimize logistic loss on 0/1 labels with one Newton step per tree. With no samples, the model predicts 0.5."""
        prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        bin_edges = np.array([_compute_bin_edges(column) for column in samples.T])
        bins = np.array(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(bin_edges, samples.T)
            ],
            np.uint8,
        )
        log_odds = np.full(len(labels), prior)
        trees = []
        for _ in range(params.trees):
            probs = _sigmoid(log_odds)
            features, split_bins, leaf_values, leaf_indices = _grow_tree(
                bins, labels - probs, probs * (1 - probs), params
            )
            log_odds += leaf_values[leaf_indices]
            trees.append((features, bin_edges[features, split_bins], leaf_values))
        return cls(prior, *map(np.array, zip(*trees)))

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's probability of label 1. Traversal is level-wise, vectorized over samples and trees."""
        tree_ids = np.arange(len(self.leaves))
        num_splits = self.features.shape[1]
        log_odds = np.empty(len(samples))
        for start in range(0, len(samples), ROWS_PER_BATCH):
            batch = samples[start : start + ROWS_PER_BATCH]
            nodes = np.zeros((len(batch), len(tree_ids)), np.int64)
            for _ in range(num_splits.bit_length()):
                values = np.take_along_axis(
                    batch, self.features[tree_ids, nodes], axis=1
                )
                nodes = 2 * nodes + 1 + (values > self.thresholds[tree_ids, nodes])
            log_odds[start : start + ROWS_PER_BATCH] = self.prior + self.leaves[
                tree_ids, nodes - num_splits
            ].sum(axis=1)
        return _sigmoid(log_odds)


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return the upper edges of `NUM_BINS` quantile bins, at midpoints between values. Unused edges are infinite."""
    distinct, counts = np.unique(values.astype(np.float64), return_counts=True)
    bin_ends = np.unique(
        np.searchsorted(
            np.cumsum(counts), np.arange(1, NUM_BINS) * len(values) / NUM_BINS
        )
    )
    bin_ends = (
        np.arange(len(distinct) - 1)
        if len(distinct) <= NUM_BINS
        else bin_ends[bin_ends < len(distinct) - 1]
    )
    return np.pad(
        (distinct[bin_ends] + distinct[bin_ends + 1]) / 2,
        (0, NUM_BINS - len(bin_ends)),
        constant_values=np.inf,
    )


def _grow_tree(
    bins: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, ...]:
    """Grow one tree level by level.

    Returns each node's split feature and split bin (the last bin sent left), the leaf values, and each sample's leaf.
    """
    sample_indices = np.arange(len(residuals))
    nodes = np.zeros(len(sample_indices), np.int64)
    features, split_bins = [], []
    for level in range(params.depth):
        num_nodes = 1 << level
        histograms = [
            [
                np.bincount(flat_bins, weights, num_nodes * NUM_BINS)
                for weights in (residuals, hessians, None)
            ]
            for flat_bins in bins + nodes * NUM_BINS
        ]
        # Axes: statistic (residual sum, hessian sum, count), node, feature, bin.
        left = (
            np.reshape(histograms, (len(bins), 3, num_nodes, NUM_BINS))
            .transpose(1, 2, 0, 3)
            .cumsum(axis=3)
        )
        parent = left[..., -1:]
        right = parent - left
        gains = (
            _leaf_gain(left, params)
            + _leaf_gain(right, params)
            - _leaf_gain(parent, params)
        )
        gains = np.where(
            np.minimum(left[2], right[2]) >= params.min_rows, gains, 0
        ).reshape(num_nodes, -1)
        feature, split_bin = np.divmod(
            np.where(gains.max(axis=1) > 0, gains.argmax(axis=1), NUM_BINS - 1),
            NUM_BINS,
        )
        features.append(feature)
        split_bins.append(split_bin)
        nodes = 2 * nodes + (bins[feature[nodes], sample_indices] > split_bin[nodes])
    sums = [
        np.bincount(nodes, weights, 1 << params.depth)
        for weights in (residuals, hessians)
    ]
    leaf_values = params.learning_rate * sums[0] / (sums[1] + params.l2)
    return np.concatenate(features), np.concatenate(split_bins), leaf_values, nodes


def _leaf_gain(sums: np.ndarray, params: BoostingParams) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + params.l2)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
