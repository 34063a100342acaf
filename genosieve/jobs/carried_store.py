"""Persistent table of the variants carried by each biospecimen, based on its latest file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from genosieve.jobs.text_scan import scan_text
from genosieve.operators.calls import carried_calls
from genosieve.operators.joins import skew_join
from genosieve.schema import VARIANT_KEY
from genosieve.settings import DEFAULT_SETTINGS, FilterSettings
from genosieve.sources.vcf_headers import accepted_headers
from genosieve.storage.batches import BatchFolder
from genosieve.storage.working import materialize


class CarriedStore:
    """Merge-on-read store with one row per biospecimen and variant, taken from the biospecimen's latest file.

    Files are ranked by `called_at`, with ties broken by the highest `file_id`. A merge appends the rows and a
    manifest of the newer files without rewriting existing data, so its cost depends on the size of the delivery
    rather than the store. Superseded files are filtered out on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        settings: FilterSettings = DEFAULT_SETTINGS,
    ):
        self.batches = BatchFolder(spark, path)
        self.settings = settings

    def current_files(self) -> DataFrame:
        """Return the latest file for each biospecimen, including files with no variant rows."""
        return _get_latest_files(self.batches.read("files"))

    def rows(self) -> DataFrame:
        """Return the current rows, excluding those from superseded files."""
        stored_rows = self.batches.read("rows")
        return skew_join(
            stored_rows, self.current_files(), ["file_id"], "left_semi"
        ).selectExpr(*stored_rows.columns)

    def merge_records(self, records: DataFrame, deliveries: DataFrame) -> None:
        """Merge loaded records, skipping files that the delivery log does not map to a biospecimen."""
        loaded_deliveries = deliveries.join(
            records.select("file_id").distinct(), "file_id", "left_semi"
        )
        self._merge(carried_calls(records, self.settings), loaded_deliveries)

    def merge_vcf_lines(self, lines: DataFrame, deliveries: DataFrame) -> None:
        """Merge accepted VCF files whose first sample matches the biospecimen in the delivery log."""
        scan = scan_text(lines, self.settings)
        first_samples = accepted_headers(scan.headers).selectExpr(
            "file_id", "get(samples, 0) AS biospecimen_id"
        )
        matched_deliveries = deliveries.join(
            first_samples, ["file_id", "biospecimen_id"], "left_semi"
        )
        self._merge(scan.confirmed(scan.calls), matched_deliveries)

    def _merge(self, calls: DataFrame, deliveries: DataFrame) -> None:
        files_to_merge = _get_latest_files(
            deliveries.filter("biospecimen_id IS NOT NULL")
        )
        is_initial_load = self.batches.is_empty()
        if not is_initial_load:
            current_versions = self.current_files().selectExpr(
                "biospecimen_id", "struct(called_at, file_id) AS held"
            )
            joined = files_to_merge.join(current_versions, "biospecimen_id", "left")
            files_to_merge = joined.filter(
                "held IS NULL OR struct(called_at, file_id) > held"
            ).drop("held")
        files_to_merge = materialize(files_to_merge)
        if not is_initial_load and files_to_merge.isEmpty():
            return

        new_calls = skew_join(calls.drop("biospecimen_id"), files_to_merge, ["file_id"])
        best_call_sql = "max(struct(dp, variant_allele_fraction, CAST(adjusted_calls AS STRING) AS adjusted_calls)) AS best"
        deduplicated = new_calls.groupBy("biospecimen_id", *VARIANT_KEY, "file_id").agg(
            expr(best_call_sql)
        )
        with self.batches.publish() as batch_dir:
            deduplicated.selectExpr("* EXCEPT (best)", "best.*").write.parquet(
                f"{batch_dir}/rows"
            )
            files_to_merge.write.parquet(f"{batch_dir}/files")


def _get_latest_files(files: DataFrame) -> DataFrame:
    latest_files = files.groupBy("biospecimen_id").agg(
        F.max(struct("called_at", "file_id")).alias("newest")
    )
    return latest_files.select("biospecimen_id", "newest.*")
