"""Track the current state of each ClinVar assertion from the streaming change feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from genosieve.analyses.clinvar_feed import is_valid_change
from genosieve.functions.annotations import is_pathogenic
from genosieve.streaming.base import MicroBatch, StreamJob, deduplicate_stream


class ClinvarStateStream(StreamJob):
    """Tracks the latest change per assertion name, so late or duplicate changes never overwrite newer ones.

    There is no watermark because late changes must not be dropped. The state table is append-only and merged on
    read: each micro-batch appends one row per affected name.
    """

    packed_tables = ("states",)

    def start(self, changes: DataFrame) -> StreamingQuery:
        """Start consuming the change feed."""
        is_deleted = col("change_type") == "delete"
        flag_cols = (
            is_deleted.alias("deleted"),
            (~is_deleted & is_pathogenic()).alias("pathogenic"),
        )
        valid_df = changes.filter(is_valid_change()).select(
            "name", "changed_at", "change_id", *flag_cols
        )
        return self._start(deduplicate_stream(valid_df), "update", _write_states)

    def states(self) -> DataFrame:
        """Return the latest change per name, with its `deleted` and `pathogenic` flags and the total `change_count`."""
        return _merge_states(self.batches.read("states"))


def _write_states(changes: DataFrame, batch: MicroBatch) -> None:
    _merge_states(changes.withColumn("change_count", lit(1))).write.parquet(
        f"{batch.path}/states"
    )


def _merge_states(states_df: DataFrame) -> DataFrame:
    latest_df = states_df.groupBy("name").agg(
        expr("max(struct(changed_at, change_id, deleted, pathogenic)) AS deciding"),
        F.sum("change_count").alias("change_count"),
    )
    fields = (
        f"deciding.{field}"
        for field in ("change_id", "changed_at", "deleted", "pathogenic")
    )
    return latest_df.select("name", *fields, "change_count")
