"""Many-to-many joins whose output is much larger than their input.

Adaptive query execution detects skew from a task's input size, so it does not split keys with high output fan-out.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id, xxhash64

from genosieve.operators.joins import skew_join
from genosieve.session import get_shuffle_partitions
from genosieve.storage.working import materialize

BLOCK_ROWS = 500


def block_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Inner join, splitting each key's output into chunks of at most roughly `block_rows` squared rows.

    Both sides of a hot key are split into blocks, and each pair of blocks is hash-partitioned independently.
    Both inputs must be materialized: they are read twice, and a row's block depends on its position in the table.
    """
    tagged_keys = left.selectExpr(*keys, "true AS _is_left").union(
        right.selectExpr(*keys, "false")
    )
    block_counts = tagged_keys.groupBy(*keys).agg(
        expr(f"ceil(count_if(_is_left) / {block_rows}) AS _left_blocks"),
        expr(f"ceil(count_if(NOT _is_left) / {block_rows}) AS _right_blocks"),
    )
    hot_keys = materialize(block_counts.filter("_left_blocks * _right_blocks > 1"))
    if hot_keys.isEmpty():
        return left.join(right, list(keys))

    block_keys = [*keys, "_left", "_right"]
    # An explicit partition count prevents AQE from coalescing these small partitions.
    num_partitions = get_shuffle_partitions(left.sparkSession)

    def partition_by_block(df: DataFrame, side: str, other_side: str) -> DataFrame:
        hashed = df.withColumn("_place", xxhash64(monotonically_increasing_id()))
        replicated = skew_join(hashed, hot_keys, keys, "left").select(
            *df.columns,
            expr(f"pmod(_place, coalesce({side}_blocks, 1)) AS {side}"),
            expr(
                f"explode(sequence(0, coalesce({other_side}_blocks, 1) - 1)) AS {other_side}"
            ),
        )
        return replicated.repartition(num_partitions, *block_keys)

    joined = partition_by_block(left, "_left", "_right").join(
        partition_by_block(right, "_right", "_left"), block_keys
    )
    return joined.drop("_left", "_right")
