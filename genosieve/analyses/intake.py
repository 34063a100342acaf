"""Validation of input VCF files and gene lists before a pipeline run."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    count,
    count_if,
    expr,
    get,
    lag,
    lit,
    max_by,
    min_by,
    when,
)

from genosieve.functions import vcf
from genosieve.functions.annotations import is_canonical
from genosieve.functions.text import ascii_lower
from genosieve.operators.joins import skew_join
from genosieve.sources.gene_lists import clean_gene_symbol
from genosieve.sources.vcf import validate_lines
from genosieve.sources.vcf_headers import read_headers, rejection_reason

LINES_PER_BLOCK = 100_000


def validate_files(
    lines: DataFrame, deliveries: DataFrame, lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Report each file's data and invalid line counts, samples, acceptance status and out-of-order position count.

    Sort order is checked within blocks of lines and then across block boundaries, so no task sorts a whole file.
    """
    headers = read_headers(lines)
    is_valid = vcf.is_data_line() & col("reason").isNull()
    validated_lines = validate_lines(lines, headers).select(
        "file_id",
        "line_no",
        expr(f"line_no DIV {lines_per_block} AS block"),
        vcf.is_data_line().alias("is_data"),
        when(is_valid, get("fields", vcf.CHROM)).alias("contig"),
        when(is_valid, get("fields", vcf.POS).try_cast("int")).alias("position"),
    )
    block_window = Window.partitionBy("file_id", "contig", "block").orderBy("line_no")
    block_stats = (
        validated_lines.withColumn(
            "falls", col("position") < lag("position").over(block_window)
        )
        .groupBy("file_id", "contig", "block")
        .agg(
            count_if("is_data").alias("data_lines"),
            count("position").alias("good_lines"),
            count_if("falls").alias("falls"),
            min_by("position", "line_no").alias("first_position"),
            max_by("position", "line_no").alias("last_position"),
        )
    )
    contig_window = Window.partitionBy("file_id", "contig").orderBy("block")
    file_stats = (
        block_stats.withColumn(
            "falls_at_border",
            col("first_position") < lag("last_position").over(contig_window),
        )
        .groupBy("file_id")
        .agg(
            expr("sum(data_lines) AS data_lines"),
            expr("sum(data_lines - good_lines) AS bad_lines"),
            expr("sum(falls) + count_if(falls_at_border) AS out_of_order"),
        )
    )
    expected_samples = deliveries.select("file_id", "biospecimen_id")
    enriched_stats = file_stats.join(headers, "file_id", "left").join(
        expected_samples, "file_id", "left"
    )
    return enriched_stats.withColumn(
        "accepted", rejection_reason().isNull()
    ).selectExpr(
        "file_id",
        "data_lines",
        "bad_lines",
        "coalesce(array_size(samples), 0) AS sample_count",
        "get(samples, 0) AS first_sample",
        "coalesce(get(samples, 0) = biospecimen_id, false) AS sample_matches",
        "coalesce(af_declared, false) AS af_declared",
        "accepted",
        "out_of_order",
    )


def audit_gene_lists(lines: DataFrame, consequences: DataFrame) -> DataFrame:
    """Classify each gene list line as blank, a duplicate, a known symbol, a case or whitespace mismatch, or unknown."""
    known_symbols = (
        consequences.filter(is_canonical() & col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(count("*").alias("consequence_rows"))
    )
    suggestions = known_symbols.groupBy(ascii_lower("symbol").alias("folded")).agg(
        F.min("symbol").alias("nearest")
    )
    entries = lines.select(
        "list_name", "line_no", clean_gene_symbol("value").alias("symbol")
    ).withColumn("folded", ascii_lower(btrim("symbol", lit(" \t"))))
    first_occurrences = entries.groupBy("list_name", "symbol").agg(
        F.min("line_no").alias("first_line_no")
    )
    matched = skew_join(entries, first_occurrences, ["list_name", "symbol"])
    matched = skew_join(
        skew_join(matched, known_symbols, ["symbol"], "left"),
        suggestions,
        ["folded"],
        "left",
    )
    status_expr = """
        CASE WHEN folded = '' THEN 'blank'
             WHEN line_no > first_line_no THEN 'repeat'
             WHEN consequence_rows IS NOT NULL THEN 'ok'
             WHEN nearest IS NOT NULL THEN 'near_miss'
             ELSE 'unknown'
        END"""
    return matched.withColumn("status", expr(status_expr)).selectExpr(
        "list_name",
        "line_no",
        "symbol",
        "status",
        "if(status = 'near_miss', nearest, NULL) AS suggestion",
        "coalesce(consequence_rows, 0) AS consequence_rows",
    )
