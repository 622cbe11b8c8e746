"""Compare results as multisets of rows, with a tolerance for floating-point values."""

from __future__ import annotations

import math
from datetime import datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run DuckDB SQL with a view registered for each Parquet table in ``data_dir``."""
    with duckdb.connect(
        config={"temp_directory": "", "memory_limit": "12GB"}
    ) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
        return connection.sql(sql).to_arrow_table()


def _sort_key(value: Any, include_floats: bool) -> Any:
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return 1, [_sort_key(item, include_floats) for item in value]
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, value if include_floats else 0)
    return (
        (0, 0)
        if value is None
        else (1, value.timestamp() if isinstance(value, datetime) else value)
    )


def _is_close(left: Any, right: Any, tolerance: float) -> bool:
    if left == right:
        return True
    if isinstance(left, dict) and isinstance(right, dict):
        return _is_close(list(left.items()), list(right.items()), tolerance)
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-11) or (
            math.isnan(left) and math.isnan(right)
        )
    return False


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: (_sort_key(row, False), _sort_key(row, True)))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that rows match in any order, with a relative tolerance of 1e-9 for doubles and 2e-7 for 32-bit floats."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    tolerances = [
        2e-7 if "float" in str(column.type) else 1e-9 for column in actual.columns
    ]
    for row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_is_close, row, expected_row, tolerances)
        ), f"{str(row)[:300]} != {str(expected_row)[:300]}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples, with timestamps in UTC."""
    return _sorted_rows(df.toArrow())
