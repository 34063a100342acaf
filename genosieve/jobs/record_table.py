"""Load VCF text into the record table used by the cohort analyses."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, expr

from genosieve.functions.vcf import is_data_line
from genosieve.sources.vcf import parse_records
from genosieve.sources.vcf_headers import (
    accepted_headers,
    read_headers,
    rejection_reason,
)
from genosieve.storage.working import write_table


@dataclass(frozen=True)
class RecordLoadResult:
    """Loaded records and per-file load statistics.

    Attributes:
        records: the stored record table.
        files: one row per file with its rejection `reason` (null if accepted) and counts of `records`,
            `genotypes`, `variant_genotypes` and `skipped` data lines.
    """

    records: DataFrame
    files: DataFrame


def write_record_table(lines: DataFrame, path: str) -> RecordLoadResult:
    """Write the valid lines of accepted files as records, including the genotypes of all samples.

    The text is parsed once, so later runs read only the columns they need. Files without the allele frequency
    field are rejected, since all their variants would pass as rare.
    """
    headers = read_headers(lines)
    records = write_table(
        parse_records(lines, accepted_headers(headers)).drop("line_no"), path
    )
    stats = records.groupBy("file_id").agg(
        count("*").alias("records"),
        expr("sum(size(genotypes)) AS genotypes"),
        expr(
            "sum(size(filter(genotypes.calls, calls -> array_max(calls) > 0))) AS variant_genotypes"
        ),
    )
    line_counts = lines.groupBy("file_id").agg(
        count_if(is_data_line()).alias("data_lines")
    )
    files = (
        line_counts.join(headers, "file_id", "left")
        .join(stats, "file_id", "left")
        .fillna(0, stats.columns[1:])
    )
    skipped = expr("data_lines - records AS skipped")
    return RecordLoadResult(
        records,
        files.select(
            "file_id", rejection_reason().alias("reason"), *stats.columns[1:], skipped
        ),
    )
