"""Helpers for comparing Spark results with each other and with DuckDB, ignoring row order."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "bronze_quotes",
    "text_quotes",
    "late_quotes",
    "market_responses",
    "lake_objects",
    "price_lookups",
)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(file_pattern)).create_view(name)
        return pa.table(conn.sql(statement))


def to_arrow_table(result: DataFrame | pa.Table) -> pa.Table:
    """Convert the result to an Arrow table with timezone-naive UTC timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    column_types = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, column_types)))


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with non-float values first, so floating-point error cannot reorder rows."""
    exact_values = [repr(None if isinstance(value, float) else value) for value in row]
    return exact_values, [
        f"{value + 0.0:.8e}" if isinstance(value, float) else "" for value in row
    ]


def collect_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    table = to_arrow_table(result)
    return list(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_rows_equal(result: DataFrame | pa.Table, expected: list[tuple]) -> None:
    actual = sorted(collect_rows(result), key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_tables_equal(
    result: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, column types and rows match."""
    actual_table = to_arrow_table(result)
    expected_table = to_arrow_table(expected)
    assert (
        actual_table.schema == expected_table.schema
    ), f"{actual_table.schema}\nis not\n{expected_table.schema}"
    assert_rows_equal(actual_table, collect_rows(expected_table))
