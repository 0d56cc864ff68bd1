"""Helpers for comparing Spark results with each other and with DuckDB results."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from blotter.schemas import TABLE_SCHEMAS
from blotter.sources.tables import table_path


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(table_path(data_dir, name))
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, dict):
        return {key: _normalize_value(item) for key, item in value.items()}
    return value


def records(table: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dicts, normalizing timestamps to naive UTC."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return [_normalize_value(row) for row in arrow_table.to_pylist()]


def _sort_key(row: dict):
    non_float_keys = [
        (value is None, str(value) if isinstance(value, dict | list) else value)
        for value in row.values()
        if not isinstance(value, float)
    ]
    float_keys = [value for value in row.values() if isinstance(value, float)]
    return [value is None for value in row.values()], non_float_keys, float_keys


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or str(
            left
        ) == str(right)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same columns and rows, ignoring row order."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    actual_rows, expected_rows = (
        sorted(records(table), key=_sort_key) for table in (actual, expected)
    )
    for row, other in zip(actual_rows, expected_rows):
        assert all(
            map(_values_equal, row.values(), other.values())
        ), f"got {row}, expected {other}"
    assert len(actual_rows) == len(expected_rows)
