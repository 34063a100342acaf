"""Tests for sharding: balanced sizes, contiguous positions and limited data movement between slot map versions."""

import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from genosieve.errors import InputError
from genosieve.llm import plans
from genosieve.llm.sharding import SlotMap, assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)


def make_corpus(spark, num_docs: int) -> DataFrame:
    """Create a corpus where a third of the texts are identical and the rest vary in length."""
    return spark.range(num_docs).selectExpr(
        "id AS doc_id", "repeat('é', if(id % 3 = 0, 700, int(id % 400))) AS text"
    )


def get_shard_sizes(rows, position_col: str = "position") -> list[int]:
    """Return the size of each shard, asserting that its positions are contiguous from 0."""
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row.shard].append(row)
    assert all(
        sorted(row[position_col] for row in shard) == list(range(len(shard)))
        for shard in rows_by_shard.values()
    )
    return [
        sum(row["size"] for row in rows_by_shard[shard])
        for shard in range(len(rows_by_shard))
    ]


def test_rebalancing_increments_map_version_and_limits_data_movement(spark, tmp_path):
    def assign_and_validate(num_docs: int, num_shards: int) -> dict:
        rows = assign_shards(
            make_corpus(spark, num_docs), num_shards, str(tmp_path), 2048
        ).collect()
        sizes = get_shard_sizes(rows)
        assert len(sizes) == num_shards and max(sizes) <= 1.02 * min(sizes)
        return {row.doc_id: row for row in rows}

    def moved_fraction(before: dict, after: dict) -> float:
        return np.mean(
            [row.shard != after[doc_id].shard for doc_id, row in before.items()]
        )

    initial = assign_and_validate(9000, 8)
    rerun = assign_and_validate(9000, 8)
    more_shards = assign_and_validate(9000, 9)
    more_docs = assign_and_validate(12_000, 9)
    fewer_shards = assign_and_validate(12_000, 7)
    assert rerun == initial
    assert [
        rows[0].map_version for rows in (initial, more_shards, more_docs, fewer_shards)
    ] == [1, 2, 3, 4]
    assert (
        moved_fraction(initial, more_shards) < 1.2 / 9
        and moved_fraction(more_shards, more_docs) < 0.05
        and moved_fraction(more_docs, fewer_shards) < 2.3 / 9
    )
    initial_map = SlotMap.read(spark, str(tmp_path), version=1)
    assert all(
        initial_map.shard_of[row.virtual_slot] == row.shard for row in initial.values()
    )
    with pytest.raises(InputError):
        assign_shards(make_corpus(spark, 10), 7, str(tmp_path), 4096)


def test_edge_case_rows_round_trip(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (9, "x" * 2_000_000),
        (10, "twice"),
        (10, "twice"),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "size", "shard", "_place"
    )
    write_shards(assign_shards(docs, 3, f"{tmp_path}/map"), f"{tmp_path}/shards")
    stored = spark.read.parquet(f"{tmp_path}/shards").collect()
    assert sum(get_shard_sizes(stored)) == sum(
        len((text or "").encode()) + 8 for _, text in rows
    )
    assert [row["_place"] for row in stored] == ["mine"] * len(rows)


def test_empty_input(spark, tmp_path):
    assert assign_shards(create_documents_df(spark, []), 3, str(tmp_path)).count() == 0


def test_plan_produces_balanced_shards(spark, supplied_dir):
    rows = plans.document_shards(spark, supplied_dir).collect()
    sizes = get_shard_sizes(rows, "slot")
    assert len(sizes) == 24 and max(sizes) < 1.01 * min(sizes)
    docs = pq.read_table(f"{supplied_dir}/documents.parquet").to_pylist()
    expected = {
        (doc["doc_id"], len(doc["text"].encode()) + 8, zlib.crc32(doc["text"].encode()))
        for doc in docs
    }
    assert {row[:3] for row in rows} == expected
