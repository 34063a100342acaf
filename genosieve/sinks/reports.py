"""Write reports as gzipped TSV in chromosome order, with a header and "-" for nulls."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    struct,
    to_csv,
    when,
)

from genosieve.errors import SettingsError
from genosieve.functions.variants import karyotype_key
from genosieve.operators.joins import skew_join
from genosieve.operators.ordered import (
    position_block,
    sum_before,
    with_running_aggregates,
)
from genosieve.sinks.text_files import write_text_files

SUFFIX = ".tsv.gz"

# CSV writer options for reports. Values with tabs, quotes or line breaks are quoted, with inner quotes doubled.
TSV_OPTIONS = {
    "sep": "\t",
    "nullValue": "-",
    "emptyValue": "",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def report_stem(
    spark: SparkSession, basename: str, run_date: datetime.date | None = None
) -> str:
    """Return the report file name prefix, YYYY-MM-DD_basename, using today's date by default."""
    if not basename or "/" in basename:
        raise SettingsError(
            f"the base name must be a plain file name, got {basename!r}"
        )
    return f"{run_date or spark.sql('SELECT current_date()').first()[0]:%Y-%m-%d}_{basename}"


def report_order() -> list[Column]:
    """Return the report sort columns: chromosome in karyotype order, then position."""
    return [karyotype_key(col("chromosome")).alias("sort_key"), col("start")]


def sort_for_report(df: DataFrame) -> DataFrame:
    """Sort a materialized DataFrame, using a unique tiebreaker so that a hot variant can span multiple partitions."""
    return (
        df.withColumn("_tie", monotonically_increasing_id())
        .orderBy(*report_order(), "_tie")
        .drop("_tie")
    )


def write_report(df: DataFrame, output_dir: str, stem: str) -> str:
    """Write `df` as a single report, a directory of part files ordered by name, and return its path.

    Sorting scans the input twice, so `df` should already be materialized.
    """
    path = f"{output_dir}/{stem}{SUFFIX}"
    sort_for_report(df).write.options(
        header=True, compression="gzip", **TSV_OPTIONS
    ).csv(path)
    return path


def write_file_reports(
    df: DataFrame, reports: DataFrame, columns: Sequence[str], output_dir: str
) -> None:
    """Write one file per (`file_id`, `report`) row in `reports`, with only a header if `df` has no matching rows."""
    file_names = reports.selectExpr("file_id", "report AS name")
    rows = df.select("*", report_order()[0], monotonically_increasing_id().alias("tie"))
    with_headers = skew_join(rows, file_names, ["file_id"]).unionByName(
        file_names, allowMissingColumns=True
    )
    data_line = to_csv(expr(f"struct({', '.join(columns)})"), TSV_OPTIONS)
    line = when(col("tie").isNull(), "\t".join(columns)).otherwise(data_line)
    write_text_files(
        with_headers, file_names, ["sort_key", "start", "tie"], output_dir, line=line
    )


def with_sort_rank(df: DataFrame) -> DataFrame:
    """Prepend `sort_rank` (1 plus the number of rows that sort strictly earlier) and `sort_key` to a materialized `df`.

    Row counts are pre-aggregated by position, so the only single-partition step sums one total per genomic block.
    """
    position_columns = ["sort_key", "start"]
    keyed_rows = df.select(report_order()[0], "*")
    counts = keyed_rows.groupBy(*position_columns).agg(count("*").alias("rows"))
    block = struct("sort_key", position_block("start").alias("block"))
    ranks = with_running_aggregates(
        counts, [], position_columns, block, earlier=sum_before(col("rows"))
    )
    return skew_join(keyed_rows, ranks, position_columns).selectExpr(
        "earlier + 1 AS sort_rank", "sort_key", *df.columns
    )
