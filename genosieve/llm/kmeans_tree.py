"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2009) for maximum inner product search."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

BRANCHING_FACTOR = 16
LLOYD_ITERATIONS = 10
# A node's search priority is the query's inner product with its centroid plus this many standard deviations.
OPTIMISM = 2.0


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree stored breadth-first, root first. Node `n` has children `range(children[n], children[n + 1])`.

    `spreads` holds the standard deviation of each node's vectors around its centroid, pooled across dimensions.
    """

    centres: np.ndarray
    spreads: np.ndarray
    children: np.ndarray

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        leaf_size: int,
        branching: int = BRANCHING_FACTOR,
        seed: int = 0,
    ) -> "KMeansTree":
        """Recursively cluster the sample until each leaf has at most `leaf_size` vectors or only identical ones."""
        rng = np.random.default_rng(seed)
        node_rows = [np.arange(len(sample))]
        centroids = [np.zeros(sample.shape[1])]
        spreads = [0.0]
        children = [1]
        for rows in node_rows:
            if len(rows) > leaf_size:
                vectors = sample[rows]
                means, labels = _fit_kmeans(
                    vectors, min(branching, -(-len(rows) // leaf_size)), rng
                )
                clusters = np.unique(labels)
                for cluster in clusters if len(clusters) > 1 else ():
                    node_rows.append(rows[labels == cluster])
                    centroids.append(means[cluster])
                    spreads.append(
                        np.sqrt(
                            np.mean((vectors[labels == cluster] - means[cluster]) ** 2)
                        )
                    )
            children.append(len(node_rows))
        return cls(np.array(centroids), np.array(spreads), np.array(children))

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by descending to the nearest child at every level."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            start, end = self.children[node : node + 2]
            if start < end:
                leaves[rows] = nearest = start + _find_nearest_centroids(
                    vectors[rows], self.centres[start:end]
                )
                stack.extend(
                    (child, rows[nearest == child]) for child in np.unique(nearest)
                )
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order, always expanding the highest-priority node next."""
        spread_weight = OPTIMISM * np.linalg.norm(query)
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            start, end = self.children[node : node + 2].tolist()
            if start == end:
                yield node
                continue
            priorities = (
                self.centres[start:end] @ query
                + spread_weight * self.spreads[start:end]
            )
            for entry in zip((-priorities).tolist(), range(start, end)):
                heapq.heappush(queue, entry)


def _fit_kmeans(
    vectors: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return centroids and cluster labels. With k-means++ initialization, duplicate vectors get at most one seed."""
    seeds = [vectors[rng.integers(len(vectors))]]
    distances = ((vectors - seeds[0]) ** 2).sum(axis=1)
    while len(seeds) < num_clusters and 0 < distances.sum() < np.inf:
        seeds.append(vectors[rng.choice(len(vectors), p=distances / distances.sum())])
        distances = np.minimum(distances, ((vectors - seeds[-1]) ** 2).sum(axis=1))
    centroids = np.array(seeds)
    for _ in range(LLOYD_ITERATIONS):
        membership = (
            _find_nearest_centroids(vectors, centroids)
            == np.arange(len(centroids))[:, None]
        )
        membership = membership[membership.any(axis=1)]
        centroids = membership @ vectors / membership.sum(axis=1, keepdims=True)
    return centroids, _find_nearest_centroids(vectors, centroids)


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (vectors @ centroids.T - (centroids**2).sum(axis=1) / 2).argmax(axis=1)
