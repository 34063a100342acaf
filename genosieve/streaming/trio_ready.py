"""Emit an announcement once files have arrived for a child and both parents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from genosieve.analyses.families import get_trios
from genosieve.operators.joins import skew_join
from genosieve.storage.working import write_table
from genosieve.streaming.base import MicroBatch, StreamJob


class TrioReadyStream(StreamJob):
    """Emits one announcement per child, in the first micro-batch by which all three trio members have a file.

    The only state is the first arrival of each biospecimen, regardless of how many files it has or trios it belongs
    to. This state is stored in the `arrivals` table, which is published together with the announcements.
    """

    packed_tables = ("arrivals", "announcements")

    def start(
        self, deliveries_df: DataFrame, biospecimens_df: DataFrame
    ) -> StreamingQuery:
        """Start consuming the delivery log stream, which must be ordered by `received_at`."""
        members_df = get_trios(biospecimens_df).selectExpr(
            "biospecimen_id",
            "family_id",
            "explode(array(biospecimen_id, father_id, mother_id)) AS member",
        )
        files_df = deliveries_df.filter("biospecimen_id IS NOT NULL").selectExpr(
            "biospecimen_id AS member", "received_at"
        )
        return self._start(
            files_df,
            "append",
            lambda batch_df, batch: self._write(batch_df, members_df, batch),
        )

    def announcements(self) -> DataFrame:
        """Return each complete trio's child, `family_id`, and first (`first_at`) and last (`ready_at`) arrival times."""
        return self.batches.read("announcements")

    def _write(
        self, files_df: DataFrame, members_df: DataFrame, batch: MicroBatch
    ) -> None:
        first_arrivals_df = files_df.groupBy("member").agg(
            F.min("received_at").alias("arrived_at")
        )
        existing_df = (
            self.batches.read("arrivals")
            if batch.number > 0
            else first_arrivals_df.limit(0)
        )
        new_df = write_table(
            first_arrivals_df.join(existing_df, "member", "left_anti"),
            f"{batch.path}/arrivals",
        )
        arrivals_df = new_df.selectExpr("*", "true AS is_new").union(
            existing_df.selectExpr("*", "false AS is_new")
        )
        trios_df = (
            skew_join(members_df, arrivals_df, ["member"])
            .groupBy("biospecimen_id", "family_id")
            .agg(
                F.min("arrived_at").alias("first_at"),
                F.max("arrived_at").alias("ready_at"),
                expr("count(*) = 3 AND bool_or(is_new) AS just_completed"),
            )
        )
        trios_df.filter("just_completed").drop("just_completed").write.parquet(
            f"{batch.path}/announcements"
        )
