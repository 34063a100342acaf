"""Approximate maximum inner product search using a k-means tree with leaves distributed across the cluster.

The tree is fitted on a bounded sample, and every vector is assigned to a leaf. Leaves are stored in cells of bounded
size: small leaves share a cell, and large ones are split across several. Queries traverse the tree best-bin-first.
Query blocks are joined only with the cells that hold their leaves, and each pair yields a local top-k per query.

The number of leaves to probe is calibrated. A brute-force search over all cells gives the ground truth for a sample of
queries, and the probe count is increased until it reaches the target recall on that sample.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    row_number,
    size,
)

from genosieve.errors import SettingsError
from genosieve.llm.arrays import lengths_to_offsets, owners, concat_ranges, run_offsets
from genosieve.llm.frames import bounded_sample, materialize_and_free_shuffle
from genosieve.llm.kmeans_tree import KMeansTree
from genosieve.operators.joins import skew_join
from genosieve.session import get_shuffle_partitions

NEIGHBOURS = 20
TARGET_RECALL = 0.95
CALIBRATION_QUERIES = 256
# Each calibration step multiplies the probe count by this factor.
PROBE_GROWTH_FACTOR = 1.1
# Maximum number of values in the tree's training sample (32 MB). Since leaves hold several sampled vectors, this also
# bounds the size of the broadcast tree.
SAMPLE_VALUES = 1 << 22
LEAF_ROWS = 128
MIN_SAMPLED_LEAF_ROWS = 16
# A cell holds one task's share of the vectors, clamped to these row limits and to at most `CELL_VALUES` values.
MIN_CELL_ROWS = 512
CELL_ROWS = 8192
CELL_VALUES = 1 << 19
QUERY_BLOCK = 256
PROBE_SCHEMA = "first_cell long, cells long, query_ids binary, queries binary, visitors binary, visited binary"
MATCH_SCHEMA = "query_id long, vec_id long, score double, leaf int"


@dataclass(frozen=True)
class Layout:
    """A k-means `tree` with the row count (`rows`) and cell range assigned to each node."""

    tree: KMeansTree
    rows: np.ndarray
    first_cell: np.ndarray
    cells: np.ndarray

    @classmethod
    def of(cls, tree: KMeansTree, row_counts: np.ndarray, cell_rows: int) -> "Layout":
        """Pack adjacent leaves into cells. A leaf that exceeds `cell_rows` gets several dedicated cells."""
        cell_counts = -(-row_counts // cell_rows)
        first_cell = np.zeros_like(row_counts)
        num_cells, remaining_capacity = 0, 0
        for leaf in np.flatnonzero(row_counts):
            if row_counts[leaf] > remaining_capacity:
                num_cells = num_cells + cell_counts[leaf]
                remaining_capacity = cell_rows
            first_cell[leaf] = num_cells - cell_counts[leaf]
            remaining_capacity -= row_counts[leaf]
        return cls(tree, row_counts, first_cell, cell_counts)

    def visit(self, query: np.ndarray, visits: int, least_rows: int = 0) -> list[int]:
        """Return the first `visits` non-empty leaves to probe, plus any more needed to cover `least_rows` rows."""
        leaves: list[int] = []
        for leaf in self.tree.best_bins(query):
            if len(leaves) >= visits and least_rows <= 0:
                break
            if self.rows[leaf]:
                leaves.append(leaf)
                least_rows -= self.rows[leaf]
        return leaves


@dataclass(frozen=True)
class VectorIndex:
    """A broadcast `Layout` and the indexed vectors (`filed`), with columns `vec_id`, `embedding`, `leaf` and `cell`."""

    layout: Broadcast
    filed: DataFrame

    @classmethod
    def build(
        cls,
        df: DataFrame,
        sample_values: int = SAMPLE_VALUES,
        cell_rows: int = CELL_ROWS,
    ) -> "VectorIndex":
        """Index all valid rows (see `find_nearest_neighbours`), fitting the tree on at most `sample_values` values."""
        spark = df.sparkSession
        vectors = _filter_valid_vectors(df)
        num_rows, dimensions = vectors.agg(
            F.count("*"), coalesce(F.max(size("embedding")), lit(1))
        ).first()
        sample = bounded_sample(
            vectors, "vec_id", max(sample_values // dimensions, 1), num_rows
        ).toArrow()
        leaf_size = (
            min(LEAF_ROWS, math.isqrt(num_rows)) * len(sample) // max(num_rows, 1)
        )
        tree = KMeansTree.fit(
            _to_matrix(sample["embedding"].combine_chunks(), dimensions),
            max(leaf_size, MIN_SAMPLED_LEAF_ROWS),
        )
        broadcast_tree = spark.sparkContext.broadcast(vars(tree))

        @arrow_udf("int")
        def assign_leaf(embeddings: pa.Array) -> pa.Array:
            return pa.array(
                KMeansTree(**broadcast_tree.value).leaves_of(
                    _to_matrix(embeddings, dimensions)
                )
            )

        assigned = materialize_and_free_shuffle(
            vectors.withColumn("leaf", assign_leaf("embedding"))
        )
        counts = np.zeros(len(tree.centres), np.int64)
        for leaf, count in assigned.groupBy("leaf").count().collect():
            counts[leaf] = count
        rows_per_task = max(num_rows // get_shuffle_partitions(spark), MIN_CELL_ROWS)
        layout = Layout.of(
            tree,
            counts,
            max(min(rows_per_task, cell_rows, CELL_VALUES // dimensions), 1),
        )
        cell_ranges = spark.createDataFrame(
            pa.table(
                {
                    "leaf": np.arange(len(counts)),
                    "first_cell": layout.first_cell,
                    "cells": layout.cells,
                }
            )
        )
        indexed = assigned.join(broadcast(cell_ranges), "leaf").selectExpr(
            "vec_id",
            "embedding",
            "leaf",
            "first_cell + pmod(xxhash64(vec_id), cells) AS cell",
        )
        return cls(
            spark.sparkContext.broadcast(vars(layout) | {"tree": vars(tree)}), indexed
        )

    def search(
        self, queries: DataFrame, visits: int | None, neighbours: int = NEIGHBOURS
    ) -> DataFrame:
        """Find each query's top matches by probing `visits` leaves, or all leaves if None.

        Returns `query_id`, `rank`, `vec_id`, `score` and `leaf`.
        """
        route = partial(
            _route_queries,
            shared=self.layout,
            visits=visits or math.inf,
            least_rows=neighbours + 1,
        )
        blocks = _filter_valid_vectors(queries).mapInArrow(route, PROBE_SCHEMA)
        probes = blocks.withColumn(
            "cell", explode(expr("sequence(first_cell, first_cell + cells - 1)"))
        )
        dimensions = _layout_from_broadcast(self.layout).tree.centres.shape[1]
        cells = self.filed.groupBy("cell").applyInArrow(
            lambda table: _pack_cell(table, dimensions),
            "cell long, vec_ids binary, leaves binary, vectors binary",
        )
        matches = skew_join(probes, cells, ["cell"]).mapInArrow(
            partial(_search_cells, neighbours=neighbours), MATCH_SCHEMA
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        ranked = matches.select(
            "query_id", rank.alias("rank"), "vec_id", "score", "leaf"
        )
        return ranked.filter(col("rank") <= neighbours)

    def calibrate(
        self,
        queries: DataFrame,
        recall: float = TARGET_RECALL,
        neighbours: int = NEIGHBOURS,
    ) -> int:
        """Return the number of leaves to probe to reach `recall` on a sample of up to `CALIBRATION_QUERIES` queries."""
        valid_queries = _filter_valid_vectors(queries)
        sample = bounded_sample(
            valid_queries, "vec_id", CALIBRATION_QUERIES, valid_queries.count()
        ).toArrow()
        ground_truth = self.search(
            queries.sparkSession.createDataFrame(sample), None, neighbours
        ).toArrow()
        query_ids = ground_truth["query_id"].to_numpy()
        true_leaves = ground_truth["leaf"].to_numpy()
        layout = _layout_from_broadcast(self.layout)
        vectors = _to_matrix(
            sample["embedding"].combine_chunks(), layout.tree.centres.shape[1]
        )
        required_visits = np.zeros(len(ground_truth), np.int64)
        leaf_ranks = np.zeros(len(layout.rows), np.int64)
        for query_id, query in zip(sample["vec_id"].to_numpy(), vectors):
            probe_order = layout.visit(query, len(leaf_ranks))
            leaf_ranks[probe_order] = np.arange(1, len(probe_order) + 1)
            required_visits[query_ids == query_id] = leaf_ranks[
                true_leaves[query_ids == query_id]
            ]
        visits = 1
        while np.count_nonzero(required_visits <= visits) < recall * len(
            required_visits
        ):
            visits = math.ceil(visits * PROBE_GROWTH_FACTOR)
        return visits


def find_nearest_neighbours(
    df: DataFrame,
    queries: DataFrame,
    neighbours: int = NEIGHBOURS,
    recall: float = TARGET_RECALL,
) -> DataFrame:
    """Return each query's nearest neighbours as `query_id`, `rank` (one-based), `vec_id` and `score` (inner product).

    Both inputs require `vec_id` and `embedding`; other columns are ignored. Scores are exact in double precision, ties
    are broken by ascending `vec_id`, and a query never matches its own id. If there are fewer than `neighbours`
    candidates, all are returned. `recall` is the approximate fraction of true neighbours found.

    Rows are skipped if the id is null, or if the vector is null, all zeros, or contains a null or non-finite value.
    Shorter vectors are zero-padded. Duplicate rows are separate candidates, while queries are deduplicated by id.
    The result is empty if either input is empty.
    """
    if neighbours < 1 or not 0 < recall <= 1:
        raise SettingsError(
            f"need neighbours from 1 and a recall above 0 and up to 1, not {neighbours} and {recall}"
        )
    index = VectorIndex.build(df)
    unique_queries = materialize_and_free_shuffle(
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
    )
    # Queries are small but compute-heavy, so Spark would create too few partitions by default.
    num_partitions = min(
        get_shuffle_partitions(df.sparkSession),
        unique_queries.count() // QUERY_BLOCK + 1,
    )
    visits = index.calibrate(unique_queries, recall, neighbours)
    return index.search(
        unique_queries.repartition(num_partitions), visits, neighbours
    ).drop("leaf")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vectors = df.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    min_val = array_min("embedding")
    max_val = array_max("embedding")
    # Spark orders NaN above infinity.
    is_finite = (
        (min_val > -math.inf)
        & (max_val < math.inf)
        & (array_compact("embedding") == col("embedding"))
    )
    return vectors.filter(
        col("vec_id").isNotNull() & is_finite & ((min_val < 0) | (max_val > 0))
    )


def _layout_from_broadcast(shared: Broadcast) -> Layout:
    """Rebuild the `Layout`, which is broadcast as plain arrays so executors can deserialize it without this package."""
    return Layout(**shared.value | {"tree": KMeansTree(**shared.value["tree"])})


def _to_matrix(embeddings: pa.ListArray, dimensions: int) -> np.ndarray:
    """Convert embeddings to a matrix, zero-padding or truncating each row to `dimensions` values.

    Truncation is safe because the extra values would only be multiplied by zeros.
    """
    lengths = embeddings.value_lengths().to_numpy()
    values = embeddings.flatten().to_numpy()
    if np.all(lengths == dimensions):
        return values.reshape(-1, dimensions)
    matrix = np.zeros((len(embeddings), dimensions))
    value_indices = concat_ranges(
        lengths_to_offsets(lengths)[:-1], np.minimum(lengths, dimensions)
    )
    matrix[np.arange(dimensions) < lengths[:, None]] = values[value_indices]
    return matrix


def _pack_cell(table: pa.Table, dimensions: int) -> pa.Table:
    table = table.sort_by([("leaf", "ascending"), ("vec_id", "ascending")])
    arrays = {
        "vec_ids": table["vec_id"].to_numpy(),
        "leaves": table["leaf"].to_numpy(),
        "vectors": _to_matrix(table["embedding"].combine_chunks(), dimensions),
    }
    return pa.table(
        {"cell": table["cell"][:1]}
        | {name: [values.tobytes()] for name, values in arrays.items()}
    )


def _route_queries(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, visits: int, least_rows: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per query block and cell range, with the queries routed there and the leaves each one probes."""
    layout = _layout_from_broadcast(shared)
    for block in (
        batch.slice(start, QUERY_BLOCK)
        for batch in batches
        for start in range(0, len(batch), QUERY_BLOCK)
    ):
        queries = _to_matrix(block["embedding"], layout.tree.centres.shape[1])
        probe_lists = [layout.visit(query, visits, least_rows) for query in queries]
        leaves = np.concatenate(probe_lists).astype(np.int32)
        query_indices = owners(
            lengths_to_offsets([len(probe_list) for probe_list in probe_lists])
        )
        order = np.argsort(leaves, kind="stable")
        for start, end in pairwise(run_offsets(layout.first_cell[leaves[order]])):
            probed_leaves = leaves[order[start:end]]
            unique_indices, local_indices = np.unique(
                query_indices[order[start:end]], return_inverse=True
            )
            yield pa.record_batch(
                {
                    "first_cell": layout.first_cell[probed_leaves[:1]],
                    "cells": layout.cells[probed_leaves[:1]],
                    "query_ids": [block["vec_id"].to_numpy()[unique_indices].tobytes()],
                    "queries": [queries[unique_indices].tobytes()],
                    "visitors": [local_indices.astype(np.int32).tobytes()],
                    "visited": [probed_leaves.tobytes()],
                }
            )


def _search_cells(
    batches: Iterator[pa.RecordBatch], neighbours: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            yield _find_top_k_in_cell(batch.slice(row, 1).to_pylist()[0], neighbours)


def _find_top_k_in_cell(probe: dict[str, bytes], neighbours: int) -> pa.RecordBatch:
    query_ids, vec_ids = (
        np.frombuffer(probe[name], np.int64) for name in ("query_ids", "vec_ids")
    )
    query_indices, probed_leaves, leaves = (
        np.frombuffer(probe[name], np.int32)
        for name in ("visitors", "visited", "leaves")
    )
    queries = np.frombuffer(probe["queries"]).reshape(len(query_ids), -1)
    vectors = np.frombuffer(probe["vectors"]).reshape(len(vec_ids), -1)

    approx_scores = np.full((len(queries), len(vectors)), -np.inf)
    for start, end in pairwise(run_offsets(probed_leaves)):
        leaf_slice = slice(
            *np.searchsorted(leaves, [probed_leaves[start], probed_leaves[start] + 1])
        )
        approx_scores[query_indices[start:end], leaf_slice] = (
            queries[query_indices[start:end]] @ vectors[leaf_slice].T
        )
    approx_scores[query_ids[:, None] == vec_ids] = -np.inf

    # Rounding in a matrix product varies by position. Rescore every candidate that could be in the top-k using a fixed
    # summation order, so that identical vectors tie exactly.
    k = min(neighbours, len(vectors))
    tolerance = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(vectors).max()
    cutoff = np.partition(approx_scores, -k, axis=1)[:, -k] - tolerance
    query_rows, vector_rows = np.nonzero(
        (approx_scores >= cutoff[:, None]) & (approx_scores > -np.inf)
    )
    scores = np.zeros(len(query_rows))
    for query_column, vector_column in zip(queries.T, vectors.T):
        scores += query_column[query_rows] * vector_column[vector_rows]

    order = np.lexsort((vec_ids[vector_rows], -scores, query_rows))
    offsets = run_offsets(query_rows)
    top_k = order[concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), neighbours))]
    return pa.record_batch(
        {
            "query_id": query_ids[query_rows[top_k]],
            "vec_id": vec_ids[vector_rows[top_k]],
            "score": scores[top_k],
            "leaf": leaves[vector_rows[top_k]],
        }
    )
