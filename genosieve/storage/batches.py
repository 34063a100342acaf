"""Append-only tables written in numbered batches, for jobs that must recover from interruption at any point."""

from bisect import bisect_left
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from genosieve.errors import InputError
from genosieve.storage.locations import Location, escape_glob

BATCHES_PER_PACK = 100


class BatchFolder:
    """A directory laid out as `batch-<number>/<table>/*.parquet`, with sequential batch numbers starting at 0.

    Each batch is written to a hidden staging directory and then renamed, so its tables are published atomically.
    Published batches are immutable. Like a streaming checkpoint, this requires a single writer and a file
    system with atomic directory renames.

    Args:
        packed: tables with few rows per batch. Every `per_pack` batches, a compacted copy of those batches is written,
            so that reading the output of a long-running stream does not require opening a directory per batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        packed: Collection[str] = (),
        per_pack: int = BATCHES_PER_PACK,
    ):
        self.spark = spark
        self.folder = Location(spark, path)
        self.packed = packed
        self.per_pack = per_pack

    def location(self, batch_id: int) -> Location:
        """Return the directory of a batch."""
        return self.folder.child(_batch_name(batch_id))

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been published."""
        return self.location(batch_id).exists()

    def is_empty(self) -> bool:
        """Return True if no batches have been published."""
        return not self.has(0)

    def count(self) -> int:
        """Count published batches, using exponential search to avoid a full directory listing."""
        upper_bound = 1
        while self.has(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound), True, key=lambda batch_id: not self.has(batch_id)
        )

    @contextmanager
    def publish(self, batch_id: int | None = None) -> Iterator[str]:
        """Yield a staging path for a batch's tables, and publish them if the block exits without an error."""
        batch_id = self.count() if batch_id is None else batch_id
        staging_dir = self.folder.new_folder(".attempt")
        try:
            yield staging_dir.path
            if batch_id > 0 and batch_id % self.per_pack == 0:
                for table in self.packed:
                    previous_df = self.spark.read.parquet(
                        *self._paths(table, range(batch_id - self.per_pack, batch_id))
                    )
                    previous_df.hint("rebalance").write.parquet(
                        f"{staging_dir.path}/packed/{table}"
                    )
            staging_dir.move_to(self.location(batch_id))
        except BaseException:
            staging_dir.remove()
            raise

    def read(self, table: str) -> DataFrame:
        """Read a table from all currently published batches."""
        latest_id = self._latest()
        first_uncompacted = (
            latest_id - latest_id % self.per_pack if table in self.packed else 0
        )
        compacted_paths = self._paths(
            f"packed/{table}",
            range(self.per_pack, first_uncompacted + 1, self.per_pack),
        )
        return self.spark.read.parquet(
            *compacted_paths,
            *self._paths(table, range(first_uncompacted, latest_id + 1)),
        )

    def read_batch(self, table: str, batch_id: int) -> DataFrame:
        """Read a table from a single batch."""
        return self.spark.read.parquet(*self._paths(table, [batch_id]))

    def read_latest(self, table: str) -> DataFrame:
        """Read a table from the latest batch. Intended for tables written as a full snapshot in every batch."""
        return self.read_batch(table, self._latest())

    def _latest(self) -> int:
        if self.is_empty():
            raise InputError(f"nothing has been written to {self.folder.path} yet")
        return self.count() - 1

    def _paths(self, table: str, batch_ids: Iterable[int]) -> list[str]:
        return [
            f"{escape_glob(self.folder.path)}/{_batch_name(batch_id)}/{table}"
            for batch_id in batch_ids
        ]


def _batch_name(batch_id: int) -> str:
    return f"batch-{batch_id:06d}"
