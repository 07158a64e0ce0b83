"""Helpers for comparing Spark results with DuckDB results and expected rows."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def collect_records(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def rows(df: DataFrame) -> list[tuple]:
    return [tuple(record.values()) for record in collect_records(df)]


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            conn.sql(f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'")
        return conn.sql(query).to_arrow_table()


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows are equal as multisets. Doubles use a 1e-9 tolerance, and NaN equals NaN but not null."""
    assert len(actual) == len(expected)
    for left, right in zip(
        sorted(actual, key=_row_sort_key),
        sorted(expected, key=_row_sort_key),
        strict=True,
    ):
        assert _is_close(left, right), f"{left} != {right}"


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    actual = df.toArrow()
    expected = run_sql(query, data_dir)
    assert actual.column_names == expected.column_names
    assert [field.type.id for field in actual.schema] == [
        field.type.id for field in expected.schema
    ]
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def _to_tuples(table: pa.Table) -> list[tuple]:
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return list(zip(*[column.to_pylist() for column in columns], strict=True))


def _row_sort_key(row: tuple) -> tuple:
    exact_values = [
        str(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return exact_values, [
        f"{value + 0.0:.7f}" if isinstance(value, float) else str(value is None)
        for value in row
    ]


def _is_close(left, right) -> bool:
    if left == right:
        return True
    if isinstance(left, (tuple, list)) and isinstance(right, (tuple, list)):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return False
