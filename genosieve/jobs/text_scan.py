"""Extract headers and calls from VCF text in a single pass.

A line can only be validated against its file's header, which may appear anywhere in the file. To avoid reading and
decompressing the text twice, each line is parsed independently and only the required fields are materialized. The
headers are then read from that intermediate table and used to filter out lines that do not match them.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, struct, when

from genosieve.operators.annotation import Annotation
from genosieve.operators.calls import prepare_variants, with_adjusted_calls
from genosieve.operators.filtering import mark_candidates
from genosieve.operators.joins import skew_join
from genosieve.schema import CALL_COLUMNS, VARIANT_KEY
from genosieve.settings import DEFAULT_SETTINGS, FilterSettings
from genosieve.sources.vcf import parse_without_header
from genosieve.sources.vcf_headers import (
    accepted_headers,
    is_needed_header_line,
    read_headers,
)
from genosieve.storage.working import materialize


@dataclass(frozen=True)
class TextScanResult:
    """Scan output for the first sample of each file.

    Attributes:
        headers: the result of `read_headers`, for both accepted and rejected files.
        calls: the candidate variants the sample appears to carry, with the report's call columns.
        chromosomes: the `chromosome` of every unsplit call the sample appears to carry, including non-candidates.

    `calls` and `chromosomes` are unvalidated until passed through `confirmed`. They are exposed as plain
    materialized tables so that Spark has their size statistics when planning joins.
    """

    headers: DataFrame
    calls: DataFrame
    chromosomes: DataFrame

    def confirmed(self, df: DataFrame) -> DataFrame:
        """Keep rows of accepted files whose field count matches the header, and add the header's `biospecimen_id`."""
        header_info = accepted_headers(self.headers).selectExpr(
            "file_id",
            "header_fields AS field_count",
            "get(samples, 0) AS biospecimen_id",
        )
        return skew_join(df, header_info, ["file_id", "field_count"])


def scan_text(
    lines: DataFrame,
    settings: FilterSettings = DEFAULT_SETTINGS,
    screened_for: Annotation | None = None,
    work_dir: str | None = None,
) -> TextScanResult:
    """Extract headers, calls and chromosomes in a single pass over the lines.

    Args:
        screened_for: if set, keep only calls that can pass the filter with this annotation; by default keep all.
        work_dir: directory for intermediate tables that are not needed for the lifetime of the application.
    """
    extracted = materialize(
        extract_line_fields(lines, settings, screened_for), work_dir
    )
    return TextScanResult(
        headers=read_headers(extracted.selectExpr("file_id", "header.*"), work_dir),
        calls=extracted.filter("call.start IS NOT NULL").selectExpr(
            "file_id", "field_count", "call.*"
        ),
        chromosomes=extracted.filter("chromosome IS NOT NULL").selectExpr(
            "file_id", "field_count", "chromosome"
        ),
    )


def extract_line_fields(
    lines: DataFrame,
    settings: FilterSettings = DEFAULT_SETTINGS,
    screened_for: Annotation | None = None,
) -> DataFrame:
    """Extract the required fields from each line. Most values are null or repeated, so Parquet compresses them well."""
    parsed = with_adjusted_calls(
        prepare_variants(parse_without_header(lines, settings), settings), settings
    )
    if screened_for:
        marked = mark_candidates(parsed, screened_for, settings)
    else:
        marked = parsed.withColumn("candidate", lit(True))
    call_fields = ", ".join(
        name for name in VARIANT_KEY + CALL_COLUMNS if name != "biospecimen_id"
    )
    return marked.selectExpr(
        "*", "well_formed AND carried AND NOT split_from_multi_allelic AS counts"
    ).select(
        "file_id",
        "field_count",
        when(is_needed_header_line(), struct("line_no", "line")).alias("header"),
        expr("CASE WHEN counts THEN chromosome END AS chromosome"),
        expr(
            f"CASE WHEN counts AND candidate AND alternate IS NOT NULL THEN struct({call_fields}) END AS call"
        ),
    )
