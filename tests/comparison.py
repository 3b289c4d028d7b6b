"""Helpers for comparing Spark results with DuckDB SQL results over the same dataset directory."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in an in-process DuckDB, with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            path_glob = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path_glob}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the SQL result's columns and rows, including duplicates, ignoring row order."""
    assert_tables_equal(actual_df.toArrow(), run_sql(sql, data_dir))


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    actual_rows, expected_rows = (
        sorted(table.to_pylist(), key=_sort_key) for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _rows_match(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _sort_key(row: dict) -> tuple:
    """Return a sort key that compares floats last, so that rounding differences cannot misalign rows."""
    values = [
        str(value.astimezone(UTC)) if isinstance(value, datetime) else value
        for value in row.values()
    ]
    exact_values = [0 if isinstance(value, float) else value for value in values]
    return repr(exact_values), [value for value in values if isinstance(value, float)]


def _rows_match(actual: dict, expected: dict) -> bool:
    return all(
        (
            math.isclose(value, expected[name], rel_tol=1e-9, abs_tol=1e-12)
            if isinstance(value, float) and expected[name] is not None
            else value == expected[name]
        )
        for name, value in actual.items()
    )
