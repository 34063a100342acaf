"""Helpers for comparing Spark results against reference SQL queries."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

TABLES = (
    *(
        "vcf_records",
        "vcf_lines",
        "vcf_files",
        "biospecimens",
        "consequences",
        "dbnsfp",
    ),
    *("clinvar", "clinvar_changes", "hgmd", "hgmd_previous", "genes", "gene_lists"),
)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in `data_dir` and return the result."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        file_pattern = path / "*.parquet" if path.is_dir() else path
        # Parquet statistics exclude NaN, so DuckDB would otherwise optimize away predicates that only NaN fails.
        connection.execute(
            f"CREATE VIEW {name} AS FROM read_parquet('{file_pattern}', can_have_nan = true)"
        )
    return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal schemas and rows, including duplicates and ignoring row order. Floats use `rel_tol=1e-9`."""
    assert _column_names_and_types(actual) == _column_names_and_types(expected)
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def _column_names_and_types(table: pa.Table) -> list[tuple[str, str]]:
    types = (
        "timestamp" if pa.types.is_timestamp(dtype) else str(dtype)
        for dtype in table.schema.types
    )
    return list(zip(table.column_names, types))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
