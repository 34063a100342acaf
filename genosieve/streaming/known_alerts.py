"""Alerts for carriers of known pathogenic variants."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from genosieve.operators.calls import carried_calls
from genosieve.schema import VARIANT_KEY
from genosieve.settings import DEFAULT_SETTINGS, FilterSettings
from genosieve.streaming.base import StreamJob, deduplicate_stream, join_static


class KnownAlertStream(StreamJob):
    """Emits one alert per biospecimen and known variant, in the micro-batch where the pair first appears.

    There is no watermark because an alert must never repeat, however late a duplicate record arrives. The state
    store holds one row per alert, not per record.
    """

    packed_tables = ("alerts",)

    def start(
        self,
        records_df: DataFrame,
        catalogue_df: DataFrame,
        settings: FilterSettings = DEFAULT_SETTINGS,
    ) -> StreamingQuery:
        """Match the `records_df` stream against the variants from `analyses.known_variants.build_known_catalogue`."""
        calls_df = carried_calls(records_df, settings).filter("copies > 0")
        matches_df = join_static(
            calls_df.select("biospecimen_id", *VARIANT_KEY).dropna(),
            catalogue_df,
            VARIANT_KEY,
        )
        alerts_df = deduplicate_stream(
            matches_df.select("biospecimen_id", *catalogue_df.columns)
        )
        return self._start(
            alerts_df,
            "update",
            lambda batch_df, batch: batch_df.write.parquet(f"{batch.path}/alerts"),
        )

    def alerts(self) -> DataFrame:
        """Return all alerts emitted so far."""
        return self.batches.read("alerts")
