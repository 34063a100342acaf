"""Persistent copy of ClinVar, updated from its change feed."""

from pyspark.sql import DataFrame, SparkSession

from genosieve.analyses.clinvar_feed import (
    apply_changes,
    get_latest_changes,
    is_valid_change,
)
from genosieve.storage.batches import BatchFolder
from genosieve.storage.working import write_table


class ClinvarStore:
    """Store of ClinVar assertions, built from an initial snapshot and subsequent change feeds.

    Each feed adds a batch containing a full snapshot, the latest change so far for each `name`, and the quarantined
    invalid changes. Deletes are retained as tombstones, so feeds may overlap, be replayed or arrive out of order.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.batches = BatchFolder(spark, path)

    def exists(self) -> bool:
        """Check whether the initial snapshot has been written."""
        return not self.batches.is_empty()

    def create(self, clinvar: DataFrame) -> None:
        """Write the initial snapshot. Fails if the store already exists."""
        with self.batches.publish(0) as batch_dir:
            clinvar.selectExpr(
                "*", "CAST(NULL AS TIMESTAMP) AS changed_at"
            ).write.parquet(f"{batch_dir}/assertions")

    def assertions(self) -> DataFrame:
        """Return the current snapshot. `changed_at` is the time of a row's latest change, or null if never changed."""
        return self.batches.read_latest("assertions")

    def quarantined(self) -> DataFrame:
        """Return the distinct changes quarantined for a missing name or an unknown change type."""
        return self.batches.read_latest("quarantine")

    def apply(self, changes: DataFrame) -> None:
        """Merge a change feed into the store."""
        invalid_changes = changes.filter(~is_valid_change())
        if self.batches.count() > 1:
            changes = changes.unionByName(
                self.batches.read_latest("deciding"), allowMissingColumns=True
            )
            invalid_changes = invalid_changes.unionByName(self.quarantined())
        with self.batches.publish() as batch_dir:
            latest_changes = write_table(
                get_latest_changes(changes), f"{batch_dir}/deciding"
            )
            apply_changes(self.assertions(), latest_changes).write.parquet(
                f"{batch_dir}/assertions"
            )
            invalid_changes.distinct().write.parquet(f"{batch_dir}/quarantine")
