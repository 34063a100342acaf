"""Count incoming records by variant call date and assay."""

import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if
from pyspark.sql.streaming import StreamingQuery

from genosieve.operators.calls import first_sample_calls, is_carried_call
from genosieve.settings import DEFAULT_SETTINGS, FilterSettings
from genosieve.streaming.base import MicroBatch, StreamJob


class DailyIntakeStream(StreamJob):
    """Counts total, carried and late records per UTC day and assay.

    Each micro-batch is pre-aggregated by file before joining the delivery log, so raw records are never shuffled. The
    result is added to the running totals, so a late record counts toward its call date however late it arrives.
    """

    def start(
        self,
        records_df: DataFrame,
        deliveries_df: DataFrame,
        settings: FilterSettings = DEFAULT_SETTINGS,
        late_after: datetime.timedelta = datetime.timedelta(hours=48),
    ) -> StreamingQuery:
        """Start counting the `records_df` stream, ignoring records from files not listed in `deliveries_df`."""
        late_after_micros = late_after // datetime.timedelta(microseconds=1)
        file_metadata_df = deliveries_df.selectExpr(
            "file_id",
            "date_from_unix_date(int(floor(unix_seconds(called_at) / 86400))) AS call_date",
            "coalesce(assay, 'unknown') AS assay",
            f"unix_micros(received_at) - unix_micros(called_at) > {late_after_micros} AS late",
        )
        calls_df = first_sample_calls(records_df, settings).select(
            "file_id", is_carried_call().alias("carried")
        )
        return self._start(
            calls_df, "append", partial(self._write_counts, file_metadata_df)
        )

    def counts(self) -> DataFrame:
        """Return the running totals as of the latest micro-batch."""
        return self.batches.read_latest("counts")

    def _write_counts(
        self, file_metadata_df: DataFrame, calls_df: DataFrame, batch: MicroBatch
    ) -> None:
        per_file_df = calls_df.groupBy("file_id").agg(
            count("*").alias("records"), count_if("carried").alias("carried")
        )
        counts_df = per_file_df.join(file_metadata_df, "file_id").selectExpr(
            "call_date",
            "assay",
            "records",
            "carried",
            "if(late, records, 0) AS late_records",
        )
        if batch.number > 0:
            counts_df = counts_df.unionByName(
                self.batches.read_batch("counts", batch.number - 1)
            )
        agg_exprs = (
            F.sum(name).alias(name) for name in ("records", "carried", "late_records")
        )
        counts_df.groupBy("call_date", "assay").agg(*agg_exprs).write.parquet(
            f"{batch.path}/counts"
        )
