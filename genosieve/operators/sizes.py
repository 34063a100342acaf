"""Estimate DataFrame sizes to choose between equivalent query plans."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

BROADCAST_BYTES = 64 << 20
# Per-column overhead in Spark's row format, excluding the string data itself.
FIELD_BYTES = 16


def estimated_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate without running a job. For a scan, this is the file size after column pruning."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcast_by_spark(rows: DataFrame) -> bool:
    """Return whether the estimated size is within Spark's auto-broadcast join threshold."""
    return (
        estimated_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def fits_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> bool:
    """Return whether a materialized table fits in `max_bytes` uncompressed, scanning it only if it is small on disk."""
    if estimated_bytes(df) > max_bytes:
        return False
    row_bytes = expr(
        f"octet_length(string(struct(*))) + {FIELD_BYTES * len(df.columns)}L"
    )
    return (df.coalesce(1).agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes
