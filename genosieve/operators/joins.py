"""Equi-joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, spark_partition_id
from pyspark.sql.types import IntegralType

NUM_SALTS = 16


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like `left.join(right, keys, how)`, while ensuring Spark can split skewed partitions.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle and no
    downstream operator relies on the join's partitioning. Neither holds next to another join or an aggregation on
    the same keys, so a single task processes the hot key. Adding a hash of the keys to the join condition forces
    dedicated shuffles and lets the join sort by one integer instead of by strings. Spark still auto-broadcasts a
    side that is small enough.
    """
    key_hash = (
        f"xxhash64({', '.join(_select_hash_keys(left, right, keys))}) AS _key_hash"
    )
    joined = left.selectExpr("*", key_hash).join(
        right.selectExpr("*", key_hash), ["_key_hash", *keys], how
    )
    return joined.drop("_key_hash")


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], salts: int = NUM_SALTS
) -> DataFrame:
    """Inner join with salting, spreading each key of `left` across tasks and replicating `right` once per salt.

    Intended for stateful streaming queries, which run without AQE. The salt is derived from the input partition
    ID, so it can separate even identical rows and is stable across task retries.
    """
    salted = left.withColumn("_salt", spark_partition_id() % salts)
    replicated = right.selectExpr("*", f"explode(sequence(0, {salts - 1})) AS _salt")
    # Force a sort-merge join: Spark's size estimate ignores the replication, so it would otherwise collect every
    # copy on the driver for a broadcast.
    return salted.join(replicated.hint("merge"), [*keys, "_salt"]).drop("_salt")


def broadcast_join(left: DataFrame, small: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join by broadcasting `small` to avoid a shuffle. The caller must check its size first."""
    return left.join(broadcast(small), list(keys))


def _select_hash_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> list[str]:
    """Return key expressions that hash identically on both sides, preferring integer keys as the cheapest to hash."""
    key_types = {
        key: (left.schema[key].dataType, right.schema[key].dataType) for key in keys
    }
    integer_keys = [
        f"bigint({key})"
        for key, dtypes in key_types.items()
        if all(isinstance(dtype, IntegralType) for dtype in dtypes)
    ]
    return (
        integer_keys
        or [
            key
            for key, (left_type, right_type) in key_types.items()
            if left_type == right_type
        ]
        or ["0"]
    )
