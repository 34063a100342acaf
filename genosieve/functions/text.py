"""String helpers for parsing numbers and formatting arrays."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    collect_set,
    lit,
    regexp_substr,
    size,
    sort_array,
    translate,
    when,
)
from pyspark.sql.types import ArrayType, StructField

_DECIMAL = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

# Fast path for the most common arrays, by element type. An equality check is far cheaper than formatting an array.
_COMMON_ARRAY_LITERALS = {
    "int": ("array(0, 1)", "array(1, 1)"),
    "string": ("array('PASS')",),
}


def to_number(text: Column, allow_nan: bool = False) -> Column:
    """Parse a decimal string as a double; null if invalid. A plain cast would also accept "1d", "inf" or "0x1p3"."""
    pattern = rf"\A(?:{_DECIMAL}|(?i:nan))\z" if allow_nan else rf"\A{_DECIMAL}\z"
    return regexp_substr(text, lit(pattern)).cast("double")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def join_sorted(values: Column, separator: str = ",") -> Column:
    """Join array elements into a string in code point order; null for an empty array."""
    return when(size(values) > 0, array_join(sort_array(values), separator))


def concat_distinct(column: Column | str, separator: str = ",") -> Column:
    """Aggregate distinct non-null values into a sorted string. For small sets, such as a variant's IDs or symbols."""
    return join_sorted(collect_set(column), separator)


def stringify_array_columns(df: DataFrame) -> DataFrame:
    """Cast every array column to the string format used in reports, such as "[6, null]"."""
    return df.selectExpr(*map(_stringify_field_sql, df.schema))


def _stringify_field_sql(field: StructField) -> str:
    column = f"`{field.name}`"
    if not isinstance(field.dataType, ArrayType):
        return column
    expr = f"string({column})"
    for literal in reversed(
        _COMMON_ARRAY_LITERALS.get(field.dataType.elementType.simpleString(), ())
    ):
        expr = f"if({column} = {literal}, string({literal}), {expr})"
    return f"{expr} AS {column}"
