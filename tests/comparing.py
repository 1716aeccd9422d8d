"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir: Path | str) -> pa.Table:
    """Run a DuckDB SQL statement against the archive in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def _normalize_value(value):
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> list:
    return [
        (value is not None, round(value, 7) if isinstance(value, float) else value)
        for value in row
    ]


def sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the given columns (all by default) as sorted row tuples, with nulls first and timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = [
        map(_normalize_value, table[column].to_pylist())
        for column in columns or table.column_names
    ]
    return sorted(zip(*values), key=_sort_key)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows are equal, comparing floats with a small tolerance."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    for actual_row, expected_row in zip(sorted_rows(actual), sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
