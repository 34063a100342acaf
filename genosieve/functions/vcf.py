"""Column expressions for parsing VCF lines and fields. Malformed values become null instead of raising errors."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    expr,
    lit,
    nullif,
    regexp_extract,
    split,
    substring_index,
    transform,
    when,
)

from genosieve.functions.text import to_number

MISSING = "."

# Indices of the fixed columns in a data line.
CHROM, POS, ID, REF, ALT, QUAL, FILTER, INFO, FORMAT, FIRST_SAMPLE = range(10)

# INFO keys for the two population frequencies and the tag that tools add to split multiallelic records.
GNOMAD_KEY = "gnomad_3_1_1_AF"
TOPMED_KEY = "topmed_AF"
SPLIT_KEY = "OLD_MULTIALLELIC"


def line_text() -> Column:
    """Strip a trailing carriage return from `line`."""
    return expr(r"if(endswith(line, '\r'), left(line, length(line) - 1), line)")


def is_data_line() -> Column:
    """Check whether `line` is non-empty and not a header or comment."""
    return expr(r"NOT startswith(line, '#') AND line NOT IN ('', '\r')")


def split_list(field: Column, separator: str) -> Column:
    """Split an ALT or FILTER field into an array; "." becomes an empty array."""
    multi_value_case = when(field.contains(separator), split(field, separator))
    return multi_value_case.when(field == MISSING, array()).otherwise(array(field))


def info_text(info: Column, key: str) -> Column:
    """Extract the raw value of the first INFO entry with exactly this key; empty for a flag or a missing key."""
    return regexp_extract(
        _wrap_in_delimiters(info), f";{re.escape(key)}(?:=([^;]*))?;", 1
    )


def info_value(info: Column, key: str, column_type: str) -> Column:
    """Parse an INFO entry as "int", "double", "string", an "array<...>" of those, or "boolean" (key presence).

    Scalar numeric types take the first value of a comma-separated list.
    """
    if column_type == "boolean":
        return info.contains(key) & _wrap_in_delimiters(info).rlike(
            f";{re.escape(key)}[=;]"
        )
    raw_value = info_text(info, key)
    if column_type.startswith("array<"):
        element_type = column_type.removeprefix("array<").removesuffix(">")
        return transform(
            split(nullif(raw_value, lit("")), ","),
            lambda element: _cast_value(element, element_type),
        )
    return _cast_value(
        raw_value if column_type == "string" else substring_index(raw_value, ",", 1),
        column_type,
    )


def _wrap_in_delimiters(info: Column) -> Column:
    return concat(lit(";"), info, lit(";"))


def _cast_value(raw_value: Column, value_type: str) -> Column:
    if value_type == "double":
        return to_number(raw_value, allow_nan=True)
    return when(~raw_value.isin("", MISSING), raw_value).try_cast(value_type)


def genotype_fields() -> dict[str, str]:
    """Return SQL expressions that parse each typed genotype field from `sample_values` using the row's `format_keys`."""
    genotype, allele_depths, depth, quality = (
        f"get(sample_values, int(array_position(format_keys, '{key}')) - 1)"
        for key in ("GT", "AD", "DP", "GQ")
    )
    # Map no-call alleles to -1. The cast ignores the padding spaces, but they make malformed values like ".5" fail.
    alleles = f"split(replace(replace({genotype}, '|', '/'), '.', ' -1 '), '/')"
    return {
        "calls": f"""
            CASE {genotype} WHEN '0/1' THEN array(0, 1) WHEN '1/1' THEN array(1, 1) WHEN '0/0' THEN array(0, 0)
                 ELSE try_cast({alleles} AS ARRAY<INT>)
            END""",
        "phased": f"contains({genotype}, '|')",
        "allele_depths": f"try_cast(split(nullif({allele_depths}, '.'), ',') AS ARRAY<INT>)",
        "depth": f"try_cast(nullif({depth}, '.') AS INT)",
        "genotype_quality": f"try_cast(nullif({quality}, '.') AS INT)",
    }
