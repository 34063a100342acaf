"""Shared streaming utilities: exactly-once table writes, stream-static joins and deduplication."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr
from pyspark.sql.streaming import StreamingQuery

from genosieve.operators.joins import broadcast_join, salted_join
from genosieve.operators.sizes import fits_broadcast
from genosieve.storage.batches import BatchFolder
from genosieve.storage.working import materialize

# The driver rebuilds the broadcast for each micro-batch, using several times the data size in memory, and may still
# hold broadcasts from earlier micro-batches.
STREAM_BROADCAST_BYTES = 8 << 20


class MicroBatch(NamedTuple):
    """A micro-batch's zero-based ID and the output path for its tables."""

    number: int
    path: str


class StreamJob:
    """Base class for streaming jobs that publish each micro-batch's output tables exactly once.

    Args:
        path: Directory for the checkpoint and output tables. A job using the same directory resumes the previous run.
        interval: Processing-time trigger interval, such as "1 minute". If omitted, the job processes all available
            data and stops.
    """

    # Tables to compact because each micro-batch appends only a few rows; see `BatchFolder`.
    packed_tables: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, path: str, interval: str | None = None):
        self.spark = spark
        self.path = path
        self.batches = BatchFolder(spark, f"{path}/tables", self.packed_tables)
        self.trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )

    def _start(
        self,
        stream_df: DataFrame,
        mode: str,
        write_batch: Callable[[DataFrame, MicroBatch], None],
    ) -> StreamingQuery:
        """Start the streaming query, calling `write_batch(batch_df, batch)` to write each micro-batch's tables."""

        def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
            if self.batches.has(batch_id):
                # The job stopped after publishing but before checkpointing. Replay the batch to rebuild the state.
                batch_df.write.format("noop").mode("append").save()
                return
            with self.batches.publish(batch_id) as path:
                write_batch(batch_df, MicroBatch(batch_id, path))

        writer = stream_df.writeStream.outputMode(mode).option(
            "checkpointLocation", f"{self.path}/checkpoint"
        )
        return writer.trigger(**self.trigger).foreachBatch(publish_batch).start()


class QueryChain:
    """Manages a chain of streaming queries as a single query. Each reads the output of the previous one."""

    def __init__(self, *queries: StreamingQuery):
        self.queries = queries

    def processAllAvailable(self) -> None:
        """Block until all available data has been processed by every query in the chain."""
        for query in self.queries:
            query.processAllAvailable()

    def awaitTermination(self) -> None:
        """Block until all queries terminate. If one fails, stop the others and propagate its exception."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                continue
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop all queries."""
        for query in self.queries:
            query.stop()


def join_static(
    stream_df: DataFrame,
    static_df: DataFrame,
    join_keys: Sequence[str],
    broadcast_bytes: int = STREAM_BROADCAST_BYTES,
) -> DataFrame:
    """Inner join a stream with a static table, materialized once to avoid recomputing it in every micro-batch."""
    materialized_df = materialize(static_df)
    join_fn = (
        broadcast_join
        if fits_broadcast(materialized_df, broadcast_bytes)
        else salted_join
    )
    return join_fn(stream_df, materialized_df, join_keys)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update output mode.

    Uses an aggregation instead of `dropDuplicates` because partial aggregation removes duplicates before the
    shuffle. A row is new if its earliest and latest micro-batch timestamps are equal.
    """
    return (
        stream_df.withColumn("batch_time", current_timestamp())
        .groupBy(*stream_df.columns)
        .agg(expr("min(batch_time) = max(batch_time) AS is_new"))
        .filter("is_new")
        .drop("is_new")
    )
