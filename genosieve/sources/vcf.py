"""Parse VCF text.

The input is a `lines` DataFrame with `file_id`, `line_no` and `line` columns, read from a table or from `VcfFiles`.
Each line is joined to its file's header row. Headers totaling up to 64 MB (a few hundred thousand files) are broadcast.
Above that, lines are shuffled and large files are split. Either way, files of any size are distributed across tasks.
"""

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from genosieve.functions import vcf
from genosieve.functions.text import to_number
from genosieve.operators.joins import skew_join
from genosieve.operators.sizes import fits_broadcast, is_broadcast_by_spark
from genosieve.schema import (
    GENOTYPE_FIELDS,
    GNOMAD_FREQUENCY,
    SITE_COLUMNS,
    TOPMED_FREQUENCY,
    require_columns,
)
from genosieve.settings import DEFAULT_SETTINGS, FilterSettings

# Data line validation checks that do not depend on the file's header.
_LINE_ERROR_SQL = rf"""
    CASE WHEN field_count <= {vcf.INFO} THEN 'field_count'
         WHEN NOT fields[{vcf.POS}] RLIKE r'\A[0-9]+\z' OR coalesce(try_cast(fields[{vcf.POS}] AS INT), 0) < 1
             THEN 'bad_position'
         WHEN NOT fields[{vcf.REF}] RLIKE r'\A[ACGTNacgtn]+\z' THEN 'bad_reference'
    END"""
_REJECTION_REASON_SQL = f"""
    CASE WHEN header_fields IS NULL THEN 'no_header'
         WHEN field_count != header_fields THEN 'field_count'
         ELSE {_LINE_ERROR_SQL}
    END"""


def validate_lines(
    lines: DataFrame, headers: DataFrame, all_samples: bool = False
) -> DataFrame:
    """Add each line's `fields`, its file's header columns, and a rejection `reason` (null for valid records).

    Unless `all_samples` is set, samples after the first are left unsplit, which is much cheaper for wide files.
    """
    if not is_broadcast_by_spark(headers) and fits_broadcast(headers):
        headers = broadcast(headers)
    with_header = skew_join(
        _split_fields(lines, all_samples), headers, ["file_id"], "left"
    )
    return with_header.withColumn("reason", F.expr(_REJECTION_REASON_SQL))


def parse_records(
    lines: DataFrame, headers: DataFrame, info_types: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse each valid line of the files in `headers` into a typed record with genotypes for all samples.

    The gnomAD and TOPMed frequencies are always included. Other keys in `info_types` add typed `info_<key>` columns.
    """
    fields_sql = ", ".join(
        f"{expr} AS {name}" for name, expr in vcf.genotype_fields().items()
    )
    genotypes_sql = f"""
        zip_with(samples, transform(sample_fields, sample -> split(sample, ':')),
                 (name, sample_values) -> struct(name AS sample_id, {fields_sql}))"""
    columns = _site_columns("array<double>")
    for key, column_type in (info_types or {}).items():
        name = "info_" + re.sub(r"\W", "_", key).lower()
        columns.setdefault(name, vcf.info_value(_field(vcf.INFO), key, column_type))
    parsed_df = _filter_valid_lines(lines, headers).withColumns(columns)
    return parsed_df.selectExpr(
        "file_id",
        "line_no",
        *columns,
        f"{_pushdown_barrier(genotypes_sql)} AS genotypes",
    )


def parse_samples(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return one row per valid line and sample. `sample_no` is 1-based, or 0 for files without samples."""
    site_columns = _site_columns("double")
    exploded_df = (
        _filter_valid_lines(lines, headers)
        .withColumns(site_columns)
        .selectExpr("*", "posexplode_outer(sample_fields) AS (place, sample)")
        .selectExpr(
            "*",
            "coalesce(place + 1, 0) AS sample_no",
            "split(sample, ':') AS sample_values",
        )
    )
    genotype_exprs = (
        f"{expr} AS {name}" for name, expr in vcf.genotype_fields().items()
    )
    return exploded_df.selectExpr(
        "file_id",
        "line_no",
        "sample_no",
        *site_columns,
        "get(samples, place) AS sample_id",
        *genotype_exprs,
    )


def parse_without_header(
    lines: DataFrame, settings: FilterSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Speculatively parse every line, adding its site columns and the first sample's `ad`, `dp` and `calls`.

    The values are valid only if the line is `well_formed` and its `field_count` matches its file's header.
    """
    split_df = _split_fields(lines, all_samples=False).selectExpr(
        "*",
        f"split(get(fields, {vcf.FORMAT}), ':') AS format_keys",
        f"split(get(fields, {vcf.FIRST_SAMPLE}), ':') AS sample_values",
    )
    genotype_exprs = vcf.genotype_fields()
    call_columns = {
        name: F.expr(genotype_exprs[field]) for name, field in GENOTYPE_FIELDS.items()
    }
    well_formed = vcf.is_data_line() & F.expr(f"{_LINE_ERROR_SQL} IS NULL")
    parsed_df = split_df.withColumns(
        _site_columns("double") | call_columns | {"well_formed": well_formed}
    )
    site_columns = (
        *SITE_COLUMNS,
        "filters",
        "split_from_multi_allelic",
        *settings.frequency_columns,
    )
    columns_sql = ", ".join(
        (*lines.columns, "field_count", "well_formed", *site_columns, *call_columns)
    )
    require_columns(parsed_df, site_columns, "VCF text")
    return parsed_df.selectExpr(
        f"{_pushdown_barrier(f'struct({columns_sql})')} AS parsed"
    ).select("parsed.*")


def _pushdown_barrier(expr: str) -> str:
    """Wrap a SQL expression in a single-row generator to block predicate pushdown.

    Spark inlines a column's expression into every downstream filter that references it, which would parse each line
    a dozen times, but it cannot push those filters below a generator. The generator also starts a new method in the
    generated code, keeping each method small enough for the JVM to compile.
    """
    return f"explode(array({expr}))"


def _split_fields(lines: DataFrame, all_samples: bool) -> DataFrame:
    fields_sql = rf"split(text, '\t', {-1 if all_samples else vcf.FIRST_SAMPLE + 2})"
    remainder = f"get(fields, {vcf.FIRST_SAMPLE + 1})"
    unsplit_tabs = rf"coalesce(octet_length({remainder}) - octet_length(replace({remainder}, '\t')), 0)"
    split_df = lines.withColumn("text", vcf.line_text()).selectExpr(
        "*", f"{_pushdown_barrier(fields_sql)} AS fields"
    )
    return split_df.selectExpr(
        "* EXCEPT (text)", f"size(fields) + {unsplit_tabs} AS field_count"
    )


def _filter_valid_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    valid_df = validate_lines(
        lines.filter(vcf.is_data_line()), headers, all_samples=True
    ).filter("reason IS NULL")
    return valid_df.selectExpr(
        "*",
        f"split(get(fields, {vcf.FORMAT}), ':') AS format_keys",
        f"slice(fields, {vcf.FIRST_SAMPLE + 1}, field_count) AS sample_fields",
    )


def _field(index: int) -> Column:
    return F.expr(f"get(fields, {index})")


def _site_columns(gnomad_type: str) -> dict[str, Column]:
    info = _field(vcf.INFO)
    return {
        "contig_name": _field(vcf.CHROM),
        "start": F.expr(f"try_cast(get(fields, {vcf.POS}) AS INT) - 1L"),
        "reference_allele": _field(vcf.REF),
        "alternate_alleles": vcf.split_list(_field(vcf.ALT), ","),
        "qual": to_number(_field(vcf.QUAL), allow_nan=True),
        "filters": vcf.split_list(_field(vcf.FILTER), ";"),
        "split_from_multi_allelic": vcf.info_value(info, vcf.SPLIT_KEY, "boolean"),
        GNOMAD_FREQUENCY: vcf.info_value(info, vcf.GNOMAD_KEY, gnomad_type),
        TOPMED_FREQUENCY: vcf.info_value(info, vcf.TOPMED_KEY, "double"),
    }
