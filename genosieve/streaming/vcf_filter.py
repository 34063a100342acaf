"""Filter VCF files as they arrive in an input directory."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from genosieve.jobs.text_scan import scan_text
from genosieve.jobs.vcf_reports import log_rejected_files
from genosieve.operators.annotation import Annotation
from genosieve.operators.filtering import filter_candidates, report_layout
from genosieve.session import run_concurrently
from genosieve.settings import DEFAULT_SETTINGS, FilterSettings
from genosieve.sources.vcf_files import VcfFiles
from genosieve.sources.vcf_headers import validate_files
from genosieve.storage.locations import escape_glob
from genosieve.storage.working import working_folder, write_table
from genosieve.streaming.base import MicroBatch, StreamJob

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
# Moved files keep their modification time, and by default Spark skips files over a week older than the newest one.
_MAX_FILE_AGE = "36500d"


class VcfFilterStream(StreamJob):
    """Appends the deleterious variants of each new file to a table and records rejected files.

    Files must appear atomically, for example by being moved into the input directory.
    """

    packed_tables = ("files",)

    def start(
        self,
        input_path: str,
        annotation: Annotation,
        settings: FilterSettings = DEFAULT_SETTINGS,
        files_per_batch: int = 1000,
    ) -> StreamingQuery:
        """Monitor `input_path`, a directory or glob. Materialize `annotation` first, as every micro-batch reads it.

        The stream contains only the paths of new files, at most `files_per_batch` per micro-batch. The batch reader
        then reads the files in splits, using each file's own header.
        """
        annotation = annotation.with_stored_screens()

        def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
            new_files = VcfFiles.visible(
                self.spark, [escape_glob(row.path) for row in batch_df.collect()]
            )
            with working_folder(self.spark) as work_dir:
                files, scan = new_files.read_through(
                    lambda lines: scan_text(lines, settings, annotation, work_dir)
                )
                report_df = report_layout(
                    scan.confirmed(
                        filter_candidates(scan.calls, annotation.rows, settings)
                    )
                )
                validation_df = validate_files(files.listed, scan.headers)
                run_concurrently(
                    self.spark,
                    lambda: report_df.write.parquet(f"{batch.path}/rows"),
                    lambda: log_rejected_files(
                        write_table(validation_df, f"{batch.path}/files")
                    ),
                )

        reader = self.spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
        files_df = reader.load(
            input_path,
            maxFilesPerTrigger=files_per_batch,
            maxFileAge=_MAX_FILE_AGE,
            recursiveFileLookup=True,
        )
        return self._start(files_df.select("path"), "append", write_batch)

    def rows(self) -> DataFrame:
        """Return the report rows for all files processed so far; `file_id` is the file's URI."""
        return self.batches.read("rows")

    def refused(self, input_path: str | None = None) -> DataFrame:
        """Return each rejected file with its rejection `reason`.

        The streaming source skips empty files and hidden files, which may be uploads in progress. Pass `input_path`
        to also include any such files currently at that path.
        """
        processed_df = self.batches.read("files")
        if input_path is None:
            return processed_df.filter("reason IS NOT NULL")
        files_df = self.spark.read.format("binaryFile").load(
            input_path, recursiveFileLookup=True
        )
        visible_df = files_df.selectExpr("_metadata.file_path AS file_id")
        skipped_df = VcfFiles.open(self.spark, input_path).listed.join(
            visible_df, "file_id", "left_anti"
        )
        return processed_df.filter("reason IS NOT NULL").union(
            skipped_df.fillna("no_header", ["reason"])
        )
