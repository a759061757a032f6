"""Helpers for comparing Spark results with DuckDB reference queries."""

import math
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def create_duckdb_connection(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Create an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def assert_matches_sql(
    df: DataFrame, query: str, data_dir: str | Path, allow_empty: bool = False
) -> None:
    with create_duckdb_connection(data_dir) as connection:
        expected = connection.sql(query).to_arrow_table()
    actual = df.toArrow()
    assert (
        allow_empty or expected.num_rows
    ), "the statement returns no rows, so it would prove nothing"
    assert actual.column_names == expected.column_names
    assert [_normalize_type(data_type) for data_type in actual.schema.types] == [
        _normalize_type(data_type) for data_type in expected.schema.types
    ]
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows in a deterministic order, with timestamps converted to naive UTC."""
    return sorted(
        _to_tuples((df.select(*columns) if columns else df).toArrow()), key=_sort_key
    )


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match in any order, tolerating floating-point differences caused by summation order."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _values_match(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"


def _normalize_type(data_type: pa.DataType) -> pa.DataType:
    if pa.types.is_timestamp(data_type):
        return pa.timestamp("us")
    return pa.list_(data_type.value_type) if pa.types.is_list(data_type) else data_type


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(
        zip(
            *(
                column.cast(_normalize_type(column.type)).to_pylist()
                for column in table.columns
            )
        )
    )


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        (i, value)
        for i, value in enumerate(row)
        if isinstance(value, int | str | datetime | Decimal)
    ]
    return (
        exact_values,
        repr([value for value in row if not isinstance(value, float)]),
        repr(row),
    )


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, tuple | list) and isinstance(b, tuple | list):
        return len(a) == len(b) and all(map(_values_match, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-10, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
