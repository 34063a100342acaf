"""Running counts of deleterious variants and their carriers per gene.

The job chains two streaming queries. The first filters records and is stateless, so adaptive query execution can split
skewed variant keys in its join. The second deduplicates each gene's members (biospecimens and variants) using Spark's
state store, where each micro-batch looks up only the keys it contains.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from genosieve.operators.annotation import Annotation
from genosieve.operators.calls import carried_calls
from genosieve.operators.filtering import (
    filter_candidates,
    filter_deleterious_calls,
    prefilter_calls,
)
from genosieve.schema import VARIANT_KEY
from genosieve.settings import DEFAULT_SETTINGS, FilterSettings
from genosieve.storage.locations import escape_glob
from genosieve.storage.working import materialize, working_folder
from genosieve.streaming.base import MicroBatch, QueryChain, StreamJob

# Maps each per-gene counter to the SQL expression whose distinct values it counts. NULL means count every row.
_MEMBER_EXPRESSIONS = {
    "report_rows": "NULL",
    "samples": "biospecimen_id",
    "variants": f"to_json(struct({', '.join(VARIANT_KEY)}))",
}
_MEMBER_KEY = ["symbol", "counter", "member"]
_MEMBER_SCHEMA = "symbol string, counter string, member string, amount long"


class GeneMemberStream(StreamJob):
    """Publishes the filtered row count and the distinct biospecimens and variants per micro-batch and gene."""

    def start(
        self, records_df: DataFrame, annotation: Annotation, settings: FilterSettings
    ) -> StreamingQuery:
        """Start filtering the `records_df` stream."""
        if not annotation.is_small:
            annotation = annotation.with_stored_screens()

        def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
            with working_folder(self.spark) as work_dir:
                if annotation.is_small:
                    deleterious_df = filter_deleterious_calls(
                        batch_df, annotation, settings
                    )
                else:
                    # Materialize so Spark can broadcast a small candidate set and avoid shuffling the annotation.
                    candidates_df = materialize(
                        prefilter_calls(batch_df, annotation, settings), work_dir
                    )
                    deleterious_df = filter_candidates(
                        candidates_df, annotation.rows, settings
                    )
                _unpivot_members(deleterious_df).write.parquet(f"{batch.path}/members")

        calls_df = carried_calls(records_df, settings).select(
            "biospecimen_id", *VARIANT_KEY, "max_gnomad_topmed"
        )
        return self._start(calls_df, "append", write_batch)

    def members(self) -> DataFrame:
        """Read the published `members` tables as a stream."""
        members_glob = f"{escape_glob(self.batches.folder.path)}/batch-*/members"
        return self.spark.readStream.schema(_MEMBER_SCHEMA).parquet(members_glob)


class GeneCarrierStream(StreamJob):
    """Maintains exact row, biospecimen and variant counts per gene and publishes them after each micro-batch."""

    def __init__(self, spark: SparkSession, path: str, interval: str | None = None):
        super().__init__(spark, path, interval)
        self.runs_on = interval is not None
        self.upstream = GeneMemberStream(spark, f"{path}/filter", interval)

    def start(
        self,
        records_df: DataFrame,
        annotation: Annotation,
        settings: FilterSettings = DEFAULT_SETTINGS,
    ) -> QueryChain:
        """Filter and count the `records_df` stream. Materialize `annotation` first, as every micro-batch reads it.

        Without a trigger interval, this blocks until all available records have been filtered.
        """
        filter_query = self.upstream.start(records_df, annotation, settings)
        if not self.runs_on:
            filter_query.awaitTermination()
        members_df = self.upstream.members()
        new_df = (
            members_df.filter("member IS NOT NULL")
            .dropDuplicates(_MEMBER_KEY)
            .union(members_df.filter("member IS NULL"))
        )
        return QueryChain(
            filter_query, self._start(new_df, "append", self._write_counts)
        )

    def counts(self) -> DataFrame:
        """Return the running totals of `report_rows`, `samples` and `variants` per `symbol`."""
        return self.batches.read_latest("counts")

    def _write_counts(self, new_df: DataFrame, batch: MicroBatch) -> None:
        counts_df = new_df.selectExpr(
            "symbol",
            *(
                f"if(counter = '{name}', amount, 0) AS {name}"
                for name in _MEMBER_EXPRESSIONS
            ),
        )
        if batch.number > 0:
            counts_df = counts_df.unionByName(
                self.batches.read_batch("counts", batch.number - 1)
            )
        totals_df = counts_df.groupBy("symbol").agg(
            *(F.sum(name).alias(name) for name in _MEMBER_EXPRESSIONS)
        )
        totals_df.write.parquet(f"{batch.path}/counts")


def _unpivot_members(df: DataFrame) -> DataFrame:
    stack_args = ", ".join(
        f"'{counter}', {expr}" for counter, expr in _MEMBER_EXPRESSIONS.items()
    )
    return (
        df.selectExpr(
            "symbol",
            f"stack({len(_MEMBER_EXPRESSIONS)}, {stack_args}) AS (counter, member)",
        )
        .filter(
            "symbol IS NOT NULL AND (member IS NOT NULL OR counter = 'report_rows')"
        )
        .groupBy(*_MEMBER_KEY)
        .agg(F.expr("if(member IS NULL, count(*), 1) AS amount"))
    )
