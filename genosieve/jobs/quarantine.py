"""Validate VCF lines and quarantine the malformed ones."""

from pyspark.sql import DataFrame

from genosieve.functions.vcf import is_data_line
from genosieve.sources.vcf import validate_lines
from genosieve.sources.vcf_headers import read_headers


def quarantine_lines(lines: DataFrame, path: str) -> DataFrame:
    """Write invalid data lines with a `reason` to `<path>/status=quarantined` and the rest to `<path>/status=good`.

    Both partitions are written in a single pass, with the text unmodified. Returns the stored quarantined lines.
    """
    validated = validate_lines(
        lines.filter(is_data_line()), read_headers(lines)
    ).selectExpr(
        "file_id",
        "line_no",
        "reason",
        "line",
        "if(reason IS NULL, 'good', 'quarantined') AS status",
    )
    validated.write.partitionBy("status").parquet(path)
    return (
        lines.sparkSession.read.schema(validated.schema)
        .parquet(path)
        .filter("status = 'quarantined'")
        .drop("status")
    )
