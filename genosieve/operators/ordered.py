"""Compute running aggregates, lag/lead values and exact medians without sending a whole group to one task.

A standard window sorts all rows for a key in a single task. These operators split the ordered rows into blocks:
one window runs within each block, a second runs over one summary row per block, and a join combines the results.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    floor,
    greatest,
    least,
    log1p,
    shiftright,
    signum,
    unix_seconds,
    zeroifnull,
)

from genosieve.operators.joins import skew_join


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of `value` over preceding rows (following rows if `ahead`), excluding the current row."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    ahead: bool = False

    def over(
        self, value: Column, keys: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        """Return the aggregate of `value` as a window expression."""
        direction = desc if self.ahead else asc
        window = (
            Window.partitionBy(*keys)
            .orderBy(*map(direction, order_by))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return self.aggregate(value).over(window)


def sum_before(value: Column) -> RunningAggregate:
    """Define a running sum over preceding rows, which is 0 if there are none."""
    return RunningAggregate(
        value,
        F.sum,
        lambda in_block, cross_block: zeroifnull(in_block) + zeroifnull(cross_block),
    )


def max_before(value: Column) -> RunningAggregate:
    """Define a running maximum over preceding rows. Acts as `lag` if `value` increases with the sort order."""
    return RunningAggregate(value, F.max, greatest)


def min_after(value: Column) -> RunningAggregate:
    """Define a running minimum over following rows. Acts as `lead` if `value` increases with the sort order."""
    return RunningAggregate(value, F.min, least, ahead=True)


def position_block(position_column: str) -> Column:
    """Bucket positions into blocks of about 260,000 bases, roughly 1,000 blocks for the longest chromosome."""
    return shiftright(position_column, 18)


def time_block(timestamp_column: str) -> Column:
    """Bucket timestamps into ten-minute blocks."""
    return floor(unix_seconds(timestamp_column) / 600)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates partitioned by `keys` and ordered by `order_by`.

    `block` must be non-decreasing in the sort order, and neither it nor any key may be null. `df` is read twice,
    so materialize it first if it is expensive.
    """
    with_blocks = df.withColumn("_block", block)
    block_keys = [*keys, "_block"]
    block_totals = with_blocks.groupBy(*block_keys).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
    )
    cross_block = block_totals.select(
        *block_keys,
        *(
            agg.over(col(name), keys, ["_block"]).alias(f"_far_{name}")
            for name, agg in aggregates.items()
        ),
    )
    in_block = with_blocks.withColumns(
        {
            name: agg.over(agg.value, block_keys, order_by)
            for name, agg in aggregates.items()
        }
    )
    merged = in_block.join(cross_block, block_keys).withColumns(
        {
            name: agg.merge(col(name), col(f"_far_{name}"))
            for name, agg in aggregates.items()
        }
    )
    return merged.selectExpr(*df.columns, *aggregates)


def exact_median(
    df: DataFrame, keys: Sequence[str], column: str, output_column: str
) -> DataFrame:
    """Compute the median of a finite, non-null column per group, averaging the middle two values for even counts."""
    counts = df.groupBy(*keys, column).agg(count("*").alias("copies"))
    log_block = floor(signum(column) * log1p(F.abs(column)) * 4096)
    ranked = with_running_aggregates(
        counts, keys, [column], log_block, below=sum_before(col("copies"))
    )
    totals = counts.groupBy(*keys).agg(F.sum("copies").alias("total"))
    middle_values = skew_join(ranked, totals, keys).filter(
        "below <= total DIV 2 AND below + copies > (total - 1) DIV 2"
    )
    return middle_values.groupBy(*keys).agg(
        ((F.min(column) + F.max(column)) / 2).alias(output_column)
    )
