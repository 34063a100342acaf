"""Resumable variant filtering job for a whole cohort."""

import json
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, percentile_approx

from genosieve.errors import SettingsError
from genosieve.operators.annotation import Annotation, join_annotation_sources
from genosieve.operators.calls import first_sample_calls, is_carried_call
from genosieve.operators.filtering import (
    filter_deleterious_calls,
    report_layout,
    resolve_sample_names,
)
from genosieve.operators.joins import skew_join
from genosieve.session import run_concurrently
from genosieve.settings import DEFAULT_SETTINGS, FilterSettings
from genosieve.sources.annotations import AnnotationSources
from genosieve.storage.batches import BatchFolder
from genosieve.storage.locations import Location
from genosieve.storage.working import write_table


class CohortRun:
    """Filters a cohort's files and tracks the completed files in a ledger.

    Files are processed in batches. A batch's rows and ledger entries are committed atomically, so a file appears
    in both or in neither, and an interrupted attempt leaves no partial output in the table.

    The first run persists the annotation and settings. This keeps filtering consistent across files, even if a
    database is updated before the run is resumed. Resuming with different settings raises an error.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        settings: FilterSettings = DEFAULT_SETTINGS,
    ):
        self.spark = spark
        self.settings = settings
        self.setup = BatchFolder(spark, f"{path}/setup")
        self.results = BatchFolder(spark, f"{path}/results")

    def rows(self) -> DataFrame:
        """Return the report rows of all completed files."""
        return self.results.read("rows")

    def ledger(self) -> DataFrame:
        """Return `sample_name`, `records` and `report_rows` for each completed file."""
        return self.results.read("ledger")

    def run(
        self,
        records: DataFrame,
        sources: AnnotationSources,
        batches: int = 8,
        stop_after: int | None = None,
    ) -> None:
        """Process files not yet in the ledger in up to `batches` batches, stopping after `stop_after` if set."""
        if batches < 1:
            raise SettingsError(f"a run needs at least one batch, got {batches}")
        pending = records
        if not self.results.is_empty():
            pending = skew_join(
                records, self.ledger().select("file_id"), ["file_id"], "left_anti"
            )
        (annotation, chromosomes), batch_filters = run_concurrently(
            self.spark,
            lambda: self._stored_setup(sources),
            lambda: _compute_file_ranges(pending, batches),
        )
        if not batch_filters and self.results.is_empty():
            batch_filters = [lit(False)]
        for batch_filter in batch_filters[:stop_after]:
            self._publish(
                first_sample_calls(pending.filter(batch_filter), self.settings),
                annotation,
                chromosomes,
            )

    def _stored_setup(self, sources: AnnotationSources) -> tuple[Annotation, DataFrame]:
        settings_json = json.dumps(asdict(self.settings))
        if self.setup.is_empty():
            sources = sources.with_known_sources(self.settings.known_sources)
            chromosomes = sources.usable().consequences.select("chromosome").distinct()
            with self.setup.publish() as batch_path:
                Location(self.spark, f"{batch_path}/settings.json").write_text(
                    settings_json
                )
                run_concurrently(
                    self.spark,
                    lambda: join_annotation_sources(sources).write.parquet(
                        f"{batch_path}/annotation"
                    ),
                    lambda: chromosomes.write.parquet(f"{batch_path}/chromosomes"),
                )
        stored_settings_json = self.setup.location(0).child("settings.json").read_text()
        if json.loads(stored_settings_json) != json.loads(settings_json):
            raise SettingsError(
                f"this run began with other settings: {stored_settings_json}"
            )
        return Annotation.stored(
            self.setup.read("annotation")
        ).with_stored_screens(), self.setup.read("chromosomes")

    def _publish(
        self, calls: DataFrame, annotation: Annotation, chromosomes: DataFrame
    ) -> None:
        rows = report_layout(
            filter_deleterious_calls(
                calls.filter(is_carried_call()), annotation, self.settings
            )
        )
        with self.results.publish() as batch_path:
            counts = (
                write_table(rows, f"{batch_path}/rows")
                .groupBy("file_id")
                .agg(count("*").alias("report_rows"))
            )
            ledger = (
                resolve_sample_names(calls, chromosomes)
                .join(counts, "file_id", "left")
                .fillna(0, ["report_rows"])
            )
            ledger.write.parquet(f"{batch_path}/ledger")


def _compute_file_ranges(records: DataFrame, num_ranges: int) -> list[Column]:
    """Return up to `num_ranges` range predicates on `file_id` with similar record counts, or none for empty input.

    If the records are clustered by file, each predicate scans only its own part of the table.
    """
    quantiles = records.agg(
        percentile_approx("file_id", [i / num_ranges for i in range(1, num_ranges + 1)])
    ).first()[0]
    if quantiles is None:
        return []
    # The first and last ranges are unbounded so that approximate quantiles cannot exclude a file.
    boundaries = sorted(set(quantiles))[:-1]
    lower_bounds = [lit(True), *(col("file_id") > boundary for boundary in boundaries)]
    upper_bounds = [*(col("file_id") <= boundary for boundary in boundaries), lit(True)]
    return [lower & upper for lower, upper in zip(lower_bounds, upper_bounds)]
