"""Size-balanced sharding using a fixed number of virtual slots.

Each record is permanently assigned to a virtual slot by hashing its id, and a small map assigns slots to shards.
Rebalancing writes a new version of that map, so only records in reassigned slots change shards.
"""

import heapq
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    octet_length,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from genosieve.errors import InputError, SettingsError
from genosieve.llm.arrays import lengths_to_offsets
from genosieve.llm.frames import text_or_empty, unique_column_name
from genosieve.storage.locations import Location, escape_glob

VIRTUAL_SLOTS = 8192
# Capped because the map is collected to the driver and broadcast, with one small row per slot.
MAX_VIRTUAL_SLOTS = 1 << 20
# Rebalancing stops once the largest and smallest shards differ by at most this fraction of the mean size.
TOLERANCE = 0.01
VERSION_PREFIX = "version="


@dataclass(frozen=True)
class SlotMap:
    """A versioned slot-to-shard mapping, where `shard_of[slot]` is a shard id in `range(shards)`."""

    version: int
    shards: int
    shard_of: np.ndarray

    @classmethod
    def balanced(cls, slot_bytes: np.ndarray, num_shards: int) -> "SlotMap":
        """Build the initial map by greedily assigning each slot, largest first, to the least loaded shard."""
        slot_to_shard = np.arange(len(slot_bytes)) % num_shards
        loads = [(0, shard) for shard in range(num_shards)]
        for slot in np.argsort(-slot_bytes, kind="stable")[
            : np.count_nonzero(slot_bytes)
        ]:
            load, slot_to_shard[slot] = loads[0]
            heapq.heapreplace(loads, (load + slot_bytes[slot], slot_to_shard[slot]))
        return cls(1, num_shards, slot_to_shard)

    def rebalanced(
        self, slot_bytes: np.ndarray, num_shards: int, tolerance: float = TOLERANCE
    ) -> "SlotMap":
        """Return the next version for these slot sizes and shard count, moving few slots, or `self` if unchanged."""
        slot_to_shard = self.shard_of.copy()
        loads = np.bincount(slot_to_shard, slot_bytes, num_shards)[:num_shards]
        for slot in sorted(
            np.flatnonzero(slot_to_shard >= num_shards),
            key=lambda slot: -slot_bytes[slot],
        ):
            slot_to_shard[slot] = (
                loads.argmin() if slot_bytes[slot] else slot % num_shards
            )
            loads[slot_to_shard[slot]] += slot_bytes[slot]
        while move := _find_rebalancing_move(
            slot_to_shard, slot_bytes, loads, tolerance * loads.mean()
        ):
            slot, target_shard = move
            loads[slot_to_shard[slot]] -= slot_bytes[slot]
            loads[target_shard] += slot_bytes[slot]
            slot_to_shard[slot] = target_shard
        unchanged = num_shards == self.shards and np.array_equal(
            slot_to_shard, self.shard_of
        )
        return (
            self if unchanged else SlotMap(self.version + 1, num_shards, slot_to_shard)
        )

    @classmethod
    def read(
        cls, spark: SparkSession, map_dir: str, version: int | None = None
    ) -> "SlotMap | None":
        """Read a stored version, defaulting to the latest. Return None if `map_dir` contains no map."""
        names = Location(spark, map_dir).names()
        versions = [
            int(name.removeprefix(VERSION_PREFIX))
            for name in names
            if name.startswith(VERSION_PREFIX)
        ]
        if not versions:
            return None
        version = version or max(versions)
        table = (
            spark.read.parquet(escape_glob(f"{map_dir}/{VERSION_PREFIX}{version}"))
            .toArrow()
            .sort_by("virtual_slot")
        )
        return cls(
            version,
            table["shards"][0].as_py(),
            table["shard"].to_numpy().astype(np.int64),
        )

    def write(self, spark: SparkSession, map_dir: str) -> None:
        """Atomically write this version as a Parquet table. Fails if the version already exists."""
        rows = [
            (slot, shard, self.shards)
            for slot, shard in enumerate(self.shard_of.tolist())
        ]
        staging_dir = Location(spark, map_dir).new_folder("_pending")
        map_df = spark.createDataFrame(rows, "virtual_slot int, shard int, shards int")
        map_df.coalesce(1).write.mode("append").parquet(staging_dir.path)
        staging_dir.move_to(
            Location(spark, f"{map_dir}/{VERSION_PREFIX}{self.version}")
        )


def assign_shards(
    docs_df: DataFrame, num_shards: int, map_dir: str, num_slots: int = VIRTUAL_SLOTS
) -> DataFrame:
    """Add `size`, `virtual_slot`, `shard`, `position` (zero-based and contiguous per shard) and `map_version`.

    `size` is the UTF-8 byte length of `text` plus 8 for the id. Uses the latest map in `map_dir`, first writing a new
    version if none exists, the shard count has changed or the shards have become skewed. Allow a few hundred virtual
    slots per shard; the slot count is fixed for the lifetime of the map.

    Null text is treated as empty. Rows with duplicate or null ids share a slot but get distinct positions. Duplicate
    texts are distributed like any others. New columns replace any with the same names. Empty input returns no rows.
    """
    if not 1 <= num_shards <= num_slots <= MAX_VIRTUAL_SLOTS:
        raise SettingsError(
            f"need 1 <= shards <= virtual_slots <= {MAX_VIRTUAL_SLOTS}, not {num_shards}, {num_slots}"
        )
    spark = docs_df.sparkSession
    slotted_df = docs_df.withColumns(
        {"size": _record_bytes(), "virtual_slot": _virtual_slot(num_slots)}
    )
    slot_bytes, slot_row_counts = np.zeros((2, num_slots), np.int64)
    for slot, size, row_count in (
        slotted_df.groupBy("virtual_slot").agg(F.sum("size"), count("*")).collect()
    ):
        slot_bytes[slot], slot_row_counts[slot] = size, row_count
    slot_map = _resolve_slot_map(spark, map_dir, slot_bytes, num_shards)

    lookup_col = unique_column_name(slotted_df, "_place")
    lookup_df = spark.createDataFrame(
        list(
            zip(
                range(num_slots),
                slot_map.shard_of.tolist(),
                _compute_slot_offsets(slot_map, slot_row_counts).tolist(),
            )
        ),
        "slot int, shard int, first_position long",
    ).select(struct("*").alias(lookup_col))
    rank = row_number().over(
        Window.partitionBy("virtual_slot").orderBy("doc_id", "size")
    )
    output_cols = {
        "shard": col(lookup_col)["shard"],
        "position": col(lookup_col)["first_position"] + rank - 1,
        "map_version": lit(slot_map.version),
    }
    joined_df = slotted_df.join(
        broadcast(lookup_df), col("virtual_slot") == col(lookup_col)["slot"]
    )
    return joined_df.withColumns(output_cols).drop(lookup_col)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` as Parquet, partitioned by shard. Large shards are split across tasks."""
    sorted_df = sharded_df.hint("rebalance", "shard").sortWithinPartitions(
        "shard", "position"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _record_bytes() -> Column:
    return octet_length(text_or_empty()).cast("long") + 8


def _virtual_slot(num_slots: int) -> Column:
    return pmod(xxhash64(col("doc_id").cast("long")), lit(num_slots)).cast("int")


def _resolve_slot_map(
    spark: SparkSession, map_dir: str, slot_bytes: np.ndarray, num_shards: int
) -> SlotMap:
    stored_map = SlotMap.read(spark, map_dir)
    if stored_map and len(stored_map.shard_of) != len(slot_bytes):
        raise InputError(
            f"the map in {map_dir} has {len(stored_map.shard_of)} virtual slots, not {len(slot_bytes)}"
        )
    current_map = (
        stored_map.rebalanced(slot_bytes, num_shards)
        if stored_map
        else SlotMap.balanced(slot_bytes, num_shards)
    )
    if current_map is not stored_map:
        current_map.write(spark, map_dir)
    return current_map


def _compute_slot_offsets(slot_map: SlotMap, slot_row_counts: np.ndarray) -> np.ndarray:
    """Return each slot's starting row offset within its shard."""
    order = np.argsort(slot_map.shard_of, kind="stable")
    global_offsets = lengths_to_offsets(slot_row_counts[order])
    slot_offsets = np.empty_like(slot_row_counts)
    slot_offsets[order] = (
        global_offsets[:-1]
        - global_offsets[
            np.searchsorted(slot_map.shard_of[order], slot_map.shard_of[order])
        ]
    )
    return slot_offsets


def _find_rebalancing_move(
    slot_to_shard: np.ndarray,
    slot_bytes: np.ndarray,
    loads: np.ndarray,
    max_imbalance: float,
) -> tuple[int, int] | None:
    """Return the best (slot, target shard) move from the largest shard with a movable slot to the smallest, or None."""
    target_shard = loads.argmin()
    for source_shard in np.argsort(-loads, kind="stable"):
        imbalance = loads[source_shard] - loads[target_shard]
        if imbalance <= max_imbalance:
            return None
        movable_slots = np.flatnonzero(
            (slot_to_shard == source_shard)
            & (slot_bytes > 0)
            & (slot_bytes < imbalance)
        )
        if len(movable_slots):
            return (
                movable_slots[
                    np.abs(slot_bytes[movable_slots] - imbalance / 2).argmin()
                ],
                target_shard,
            )
    return None
