"""Parse samples and field declarations from VCF headers, and validate that each file can be filtered."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    get,
    lit,
    min_by,
    regexp_extract,
    regexp_extract_all,
    split,
    substring_index,
    when,
)

from genosieve.errors import InputError
from genosieve.functions.vcf import FIRST_SAMPLE, GNOMAD_KEY, line_text
from genosieve.operators.literals import is_one_of
from genosieve.storage.working import materialize

COLUMN_HEADER = "#CHROM"
FREQUENCY_DECLARATION = f"##INFO=<ID={GNOMAD_KEY},"

# Map declared VCF types to Spark SQL types, defaulting to string.
_VALUE_TYPE_SQL = "CASE declared_type WHEN 'Integer' THEN 'int' WHEN 'Float' THEN 'double' ELSE 'string' END"


def is_needed_header_line() -> Column:
    """Return whether `line` is a header line used by `read_headers`."""
    return col("line").startswith(COLUMN_HEADER) | col("line").startswith(
        FREQUENCY_DECLARATION
    )


def read_headers(lines: DataFrame, folder: str | None = None) -> DataFrame:
    """For each file with a header, return `header_fields` and `samples` from its first #CHROM line, and `af_declared`.

    The result is materialized so that Spark knows its size and can broadcast it instead of shuffling
    the lines.
    """
    is_column_header = col("line").startswith(COLUMN_HEADER)
    per_file = (
        lines.filter(is_needed_header_line())
        .groupBy("file_id")
        .agg(
            split(
                min_by(line_text(), when(is_column_header, col("line_no"))), "\t"
            ).alias("names"),
            bool_or(~is_column_header).alias("af_declared"),
        )
    )
    headers = per_file.selectExpr(
        "file_id",
        "array_size(names) AS header_fields",
        f"slice(names, {FIRST_SAMPLE + 1}, array_size(names)) AS samples",
        "af_declared",
    )
    return materialize(headers, folder)


def rejection_reason() -> Column:
    """Return a file's rejection reason based on its header row, or null if the header is valid.

    Without the frequency field every variant would pass as rare, so the entire file is rejected.
    """
    return expr(
        "CASE WHEN header_fields IS NULL THEN 'no_header' WHEN NOT af_declared THEN 'no_frequency_field' END"
    )


def accepted_headers(headers: DataFrame) -> DataFrame:
    """Return the header rows that pass validation."""
    return headers.filter(rejection_reason().isNull())


def validate_files(files: DataFrame, headers: DataFrame) -> DataFrame:
    """Return each `file_id` with its rejection `reason` (null if valid). A reason set in `files` takes precedence."""
    reason = (
        coalesce("reason", rejection_reason())
        if "reason" in files.columns
        else rejection_reason()
    )
    return files.join(headers, "file_id", "left").select(
        "file_id", reason.alias("reason")
    )


def parse_declared_fields(lines: DataFrame) -> DataFrame:
    """Return each file's declared INFO and FORMAT fields, with column types derived from their first declarations."""
    line = col("line")
    declaration = col("declaration")

    def extract_attribute(name: str) -> Column:
        return get(regexp_extract_all(declaration, lit(f"[<,]{name}=([^,>]*)"), 1), 0)

    declarations = lines.filter(
        line.startswith("##INFO=<ID=") | line.startswith("##FORMAT=<ID=")
    ).select(
        "file_id",
        "line_no",
        substring_index(line_text(), "Description=", 1).alias("declaration"),
    )
    first_declarations = declarations.groupBy(
        "file_id",
        regexp_extract(declaration, "[A-Z]+", 0).alias("section"),
        extract_attribute("ID").alias("field_id"),
    ).agg(
        min_by(extract_attribute("Number"), "line_no").alias("declared_number"),
        min_by(extract_attribute("Type"), "line_no").alias("declared_type"),
        count("*").alias("declarations"),
    )
    column_type_sql = f"""
        CASE WHEN declared_type = 'Flag' THEN 'boolean'
             WHEN declared_number = '1' THEN {_VALUE_TYPE_SQL}
             ELSE concat('array<', {_VALUE_TYPE_SQL}, '>')
        END AS column_type"""
    return first_declarations.selectExpr(
        "* EXCEPT (declarations)", column_type_sql, "declarations"
    )


def infer_info_types(
    lines: DataFrame, keys: Sequence[str] | None = None
) -> dict[str, str]:
    """Infer a column type compatible with all files for each INFO key in `keys` (default: all declared keys)."""
    info_fields = parse_declared_fields(lines).filter(
        "section = 'INFO' AND field_id != ''"
    )
    selected_fields = (
        info_fields if keys is None else info_fields.filter(is_one_of("field_id", keys))
    )
    types_by_key = dict(
        selected_fields.groupBy("field_id").agg(collect_set("column_type")).collect()
    )
    if undeclared := sorted(set(keys or ()).difference(types_by_key)):
        raise InputError(f"no file declares the INFO field(s) {', '.join(undeclared)}")
    return {key: _widest_type(types) for key, types in sorted(types_by_key.items())}


def _widest_type(column_types: list[str]) -> str:
    scalar_types = {
        name.removeprefix("array<").removesuffix(">") for name in column_types
    }
    widest = max(scalar_types, key=("boolean", "int", "double", "string").index)
    return widest if scalar_types.issuperset(column_types) else f"array<{widest}>"
