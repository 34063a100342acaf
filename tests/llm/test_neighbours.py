"""Tests for nearest-neighbour search: recall against brute force, exact scores and tie-breaking by lowest ID."""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from genosieve.llm import plans
from genosieve.llm.neighbours import VectorIndex, find_nearest_neighbours
from tests.llm.corpus import with_conflicting_columns


def table(spark, vectors: np.ndarray) -> DataFrame:
    return spark.createDataFrame(
        pa.table({"vec_id": range(len(vectors)), "embedding": vectors.tolist()})
    )


def exact_neighbours(vectors: np.ndarray, query_id: int) -> list[int]:
    ranked_ids = np.argsort(-(vectors * vectors[query_id]).sum(axis=1), kind="stable")
    return ranked_ids[ranked_ids != query_id][:20].tolist()


def collect_neighbours(
    results_df: DataFrame, vectors: np.ndarray
) -> dict[int, list[int]]:
    neighbours = defaultdict(list)
    for row in results_df.sort("query_id", "rank").collect():
        neighbours[row.query_id].append(row.vec_id)
        assert row.rank == len(neighbours[row.query_id])
        assert row.score == pytest.approx(
            vectors[row.query_id] @ vectors[row.vec_id], rel=1e-12
        )
    return neighbours


def mean_recall(neighbours: dict[int, list[int]], vectors: np.ndarray) -> float:
    assert {
        query_id: len(ids) for query_id, ids in neighbours.items()
    } == dict.fromkeys(range(0, len(vectors), 20), 20)
    return np.mean(
        [
            len(set(ids) & set(exact_neighbours(vectors, query_id))) / 20
            for query_id, ids in neighbours.items()
        ]
    )


def test_clustered_vectors_with_varying_norms_need_few_probes(spark):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(60, 24))
    vectors = (
        centroids[rng.integers(60, size=9000)] + rng.normal(0, 0.3, (9000, 24))
    ) * rng.uniform(0.5, 2, (9000, 1))
    vectors_df = table(spark, vectors)
    index = VectorIndex.build(vectors_df, sample_values=24 * 3000)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    num_probes = index.calibrate(queries_df)
    assert index.filed.count() == len(vectors)
    assert num_probes < index.filed.select("leaf").distinct().count() / 10
    assert (
        mean_recall(
            collect_neighbours(index.search(queries_df, num_probes), vectors), vectors
        )
        >= 0.9
    )


def test_duplicate_vectors_are_split_across_cells_and_ties_break_by_id(spark):
    vectors = np.random.default_rng(1).normal(size=(1500, 13))
    vectors[::3] = vectors[0]
    vectors_df = table(spark, vectors)
    index = VectorIndex.build(vectors_df, cell_rows=100)
    assert (
        max(row["count"] for row in index.filed.groupBy("cell").count().collect()) < 130
    )
    neighbours = collect_neighbours(
        index.search(vectors_df.filter("vec_id % 20 = 0"), visits=None), vectors
    )
    assert neighbours == {
        query_id: exact_neighbours(vectors, query_id) for query_id in range(0, 1500, 20)
    }


def test_edge_case_vectors_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (1, [-1.0, -1.0]),
        (2, [3.0]),
        (3, [1.0, 1.0]),
    ]
    vectors_df = spark.createDataFrame(
        [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 20)],
        "vec_id long, embedding array<float>",
    )
    vectors_df = with_conflicting_columns(vectors_df, "leaf", "score", "cell")
    actual = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0")
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (0, 1, 2, 3.0),
        (0, 2, 3, 3.0),
        (0, 3, 1, -3.0),
    ]


def test_empty_input_empty_queries_and_single_row(spark):
    single_df = table(spark, np.ones((1, 3)))
    for vectors_df, queries_df in [
        (single_df.limit(0), single_df),
        (single_df, single_df.limit(0)),
        (single_df, single_df),
    ]:
        assert find_nearest_neighbours(vectors_df, queries_df).count() == 0


def test_plan_meets_recall_target(spark, large_dir):
    embeddings = pq.read_table(f"{large_dir}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(embeddings["embedding"].to_pylist())
    assert (
        mean_recall(
            collect_neighbours(plans.similar_embeddings(spark, large_dir), vectors),
            vectors,
        )
        >= 0.9
    )
