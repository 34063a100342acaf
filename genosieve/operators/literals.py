"""Build literal filters from small sets of values to enable predicate pushdown.

A join has to read every row. A literal filter is pushed down to the scan, which can skip partitions and row groups.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def collect_distinct_if_small(
    df: DataFrame, column: str, max_rows: int
) -> list[str] | None:
    """Return the sorted, distinct non-null values of a column, or None if `df` has more than `max_rows` rows."""
    rows = df.select(column).take(max_rows + 1)
    return sorted({row[0] for row in rows} - {None}) if len(rows) <= max_rows else None


def is_one_of(column: str, values: Iterable[str]) -> Column:
    """Build the equivalent of `isin` in one call instead of one per value. Hex encoding avoids the need to escape."""
    literals = ", ".join(
        f"CAST(X'{value.encode().hex()}' AS STRING)" for value in values
    )
    return expr(f"{column} IN ({literals})" if literals else "false")
