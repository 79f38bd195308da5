"""Helpers for comparing tables regardless of row order and for running the library's SQL on DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, input_dir: str) -> pa.Table:
    """Run `sql` on DuckDB, with each Parquet table in `input_dir` registered as a view of the same name."""
    with duckdb.connect() as connection:
        for table in Path(input_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(
                f"CREATE VIEW {table.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def _with_naive_times(table: DataFrame | pa.Table) -> pa.Table:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table
    ]
    return pa.table(columns, names=table.column_names)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, "list" if pa.types.is_list(field.type) else str(field.type))
        for field in table.schema
    ]


def _sort_key(row: tuple) -> str:
    return repr(
        [f"{value + 0.0:.7g}" if isinstance(value, float) else value for value in row]
    )


def get_sorted_rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows in deterministic order with naive UTC timestamps, optionally selecting only `columns`."""
    table = _with_naive_times(table.select(list(columns)) if columns else table)
    return sorted(zip(*(column.to_pylist() for column in table)), key=_sort_key)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows(table: DataFrame | pa.Table, expected: list[tuple]) -> None:
    """Assert that the table has exactly the expected rows, in any order. Floats are compared with a small tolerance."""
    actual = get_sorted_rows(table)
    for actual_row, expected_row in zip(actual, sorted(expected, key=_sort_key)):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same column names, types and rows."""
    actual = _with_naive_times(actual)
    expected = _with_naive_times(expected)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"got {_get_column_types(actual)}, expected {_get_column_types(expected)}"
    assert_rows(actual, get_sorted_rows(expected))
