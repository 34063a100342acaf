"""Read VCF files from storage as lines for `genosieve.sources.vcf` to parse.

All files are read with Spark's text reader, using the session's file systems and codecs. Files that the reader treats
as hidden or cannot decompress are rejected and reported by name.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from os import PathLike
from typing import TypeVar

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from genosieve.errors import InputError
from genosieve.functions.vcf import GNOMAD_KEY
from genosieve.operators.joins import skew_join
from genosieve.operators.literals import is_one_of
from genosieve.operators.sizes import estimated_bytes
from genosieve.session import run_concurrently
from genosieve.sources.vcf import parse_records
from genosieve.sources.vcf_headers import infer_info_types, validate_files, read_headers
from genosieve.storage.listing import (
    find_corrupt_file,
    has_codec,
    list_hidden_entries,
    list_input_files,
)
from genosieve.storage.working import materialize

# A gzip file is decompressed by a single task. Above this size, its lines are repartitioned before parsing.
REPARTITION_BYTES = 16 << 20
# Index, checksum and marker files that accompany VCF files are skipped.
SIDECAR_SUFFIXES = (".tbi", ".csi", ".idx", ".md5", ".crc", "/_SUCCESS", "/.DS_Store")
# Number of hash buckets used to search for corrupt files, so each one triggers a rescan of its own bucket only.
SEARCH_GROUPS = 16
REJECTION_MESSAGES = {
    "no_header": "has no #CHROM line",
    "no_frequency_field": f"does not declare the INFO field {GNOMAD_KEY}",
    "hidden_name": "has a name that Spark hides; rename it",
    "no_codec": "ends in .bgz, for which the session has no codec; rename it to .gz",
    "unreadable": "is damaged and cannot be unpacked",
}

_IS_COMPRESSED = "_metadata.file_name LIKE ANY ('%.gz', '%.bgz')"
Result = TypeVar("Result")


@dataclass(frozen=True)
class VcfFiles:
    """A set of VCF files, each identified by its URI (`file_id`).

    Attributes:
        listed: the `file_id` of every file, including empty ones, and its rejection `reason` (null if it is read).
        text: Spark's text scan of the files that are read.
    """

    listed: DataFrame
    text: DataFrame
    spread_bytes: int = REPARTITION_BYTES

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        paths: str | Sequence[str],
        spread_bytes: int = REPARTITION_BYTES,
    ) -> "VcfFiles":
        """Open files, directories (recursively) or glob patterns. Raise `InputError` if no files are found."""
        paths = (
            [str(paths)]
            if isinstance(paths, str | PathLike)
            else sorted({str(path) for path in paths or ()})
        )
        if not paths or not all(paths):
            raise InputError("the VCF input is needed, but no path was given for it")
        files = replace(cls.visible(spark, paths), spread_bytes=spread_bytes)
        hidden = {
            uri
            for path in paths
            for uri in list_hidden_entries(spark, path)
            if not uri.endswith(SIDECAR_SUFFIXES)
        }
        if hidden:
            rejected = pa.table(
                {"file_id": sorted(hidden), "reason": ["hidden_name"] * len(hidden)}
            )
            files = replace(
                files, listed=files.listed.union(spark.createDataFrame(rejected))
            )
        if files.listed.isEmpty():
            raise InputError(f"the VCF input holds no file: {', '.join(paths)}")
        return files

    @classmethod
    def visible(cls, spark: SparkSession, paths: Sequence[str]) -> "VcfFiles":
        """Open only the files that Spark discovers under `paths`. The result may be empty."""
        try:
            text_df = spark.read.text(
                list(paths), lineSep="\n", recursiveFileLookup=True
            )
        except AnalysisException as error:
            raise InputError(
                f"cannot read the VCF input: {error.getMessage()}"
            ) from error
        is_sidecar = f"{{0}} LIKE ANY {tuple(f'%{suffix}' for suffix in SIDECAR_SUFFIXES)}".format
        lacks_codec = (
            "false" if has_codec(spark, ".bgz") else "{0} LIKE '%.bgz'"
        ).format
        listing_df = list_input_files(text_df).filter(f"NOT {is_sidecar('uri')}")
        # Spark applies filters on this column during file listing, so excluded files are never opened.
        path_column = "_metadata.file_path"
        return cls(
            listing_df.selectExpr(
                "uri AS file_id",
                f"if({lacks_codec('uri')}, 'no_codec', NULL) AS reason",
            ),
            text_df.filter(
                f"NOT ({is_sidecar(path_column)} OR {lacks_codec(path_column)})"
            ),
        )

    @property
    def lines(self) -> DataFrame:
        """Rows of `file_id`, `line_no` and `line`. `line_no` is a sort key within a file, not a sequential number."""
        columns = (
            "_metadata.file_path AS file_id",
            "struct(_metadata.file_block_start AS block, monotonically_increasing_id() AS row) AS line_no",
            "value AS line",
        )
        if estimated_bytes(self.text) <= self.spread_bytes:
            return self.text.selectExpr(*columns)
        is_large = expr(
            f"{_IS_COMPRESSED} AND _metadata.file_size > {self.spread_bytes}"
        )
        large_df = (
            self.text.filter(is_large)
            .selectExpr(*columns)
            .repartition("file_id", expr("line_no.row DIV 64"))
        )
        return self.text.filter(~is_large).selectExpr(*columns).union(large_df)

    def read_through(
        self, read: Callable[[DataFrame], Result]
    ) -> tuple["VcfFiles", Result]:
        """Return the file set with corrupt files marked "unreadable", and the result of `read(lines)` excluding them.

        `read` must eagerly consume all lines. The search for corrupt files runs only after `read` fails on one.
        """
        try:
            return self, read(self.lines)
        except Py4JJavaError as error:
            if find_corrupt_file(error) is None:
                raise
        searches = (
            partial(self._damaged_files, bucket) for bucket in range(SEARCH_GROUPS)
        )
        corrupt_uris = [
            uri
            for uris in run_concurrently(self.text.sparkSession, *searches)
            for uri in uris
        ]
        reason = when(is_one_of("file_id", corrupt_uris), "unreadable").otherwise(
            col("reason")
        )
        text_df = self.text.filter(~is_one_of("_metadata.file_path", corrupt_uris))
        checked_files = replace(
            self, listed=self.listed.withColumn("reason", reason), text=text_df
        )
        return checked_files, read(checked_files.lines)

    def numbered_lines(self) -> DataFrame:
        """Return lines with sequential 1-based line numbers, computed from the line counts of each file's splits."""
        lines = materialize(
            self.lines.selectExpr("file_id", "line_no.block", "line_no.row", "line")
        )
        splits = lines.groupBy("file_id", "block").agg(
            F.max("row").alias("last_row"), count("*").alias("lines")
        )
        last_line_no = F.sum("lines").over(
            Window.partitionBy("file_id").orderBy("block")
        )
        offsets = splits.select(
            "file_id", "block", (last_line_no - col("last_row")).alias("offset")
        )
        with_offsets = skew_join(lines, materialize(offsets), ["file_id", "block"])
        return with_offsets.selectExpr("file_id", "row + offset AS line_no", "line")

    def _damaged_files(self, bucket: int) -> list[str]:
        bucket_df = self.text.filter(
            f"pmod(xxhash64(_metadata.file_path), {SEARCH_GROUPS}) = {bucket}"
        )
        corrupt_uris: list[str] = []
        while True:
            try:
                bucket_df.filter(
                    ~is_one_of("_metadata.file_path", corrupt_uris)
                ).count()
                return corrupt_uris
            except Py4JJavaError as error:
                uri = find_corrupt_file(error)
                if uri is None or uri in corrupt_uris:
                    raise
                corrupt_uris.append(uri)


def read_vcf(
    spark: SparkSession,
    paths: str | Sequence[str],
    all_info: bool = False,
    needs_frequency: bool = True,
    info_keys: Sequence[str] = (),
) -> DataFrame:
    """Read VCF records using each file's own samples. Malformed lines are skipped; invalid files raise `InputError`.

    Args:
        all_info: add an `info_<key>` column of the declared type for every INFO field declared in a header.
        needs_frequency: raise if a file lacks the frequency field, since all its variants would pass as rare.
        info_keys: like `all_info`, but for these fields only.
    """
    files, headers = VcfFiles.open(spark, paths).read_through(read_headers)
    fatal_reasons = [
        reason
        for reason in REJECTION_MESSAGES
        if needs_frequency or reason != "no_frequency_field"
    ]
    if (
        rejected := validate_files(files.listed, headers)
        .filter(col("reason").isin(fatal_reasons))
        .first()
    ):
        raise InputError(f"{rejected.file_id} {REJECTION_MESSAGES[rejected.reason]}")
    info_types = (
        infer_info_types(files.lines, None if all_info else info_keys)
        if all_info or info_keys
        else {}
    )
    return parse_records(files.lines, headers, info_types).drop("line_no")
