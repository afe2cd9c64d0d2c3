"""Compare Spark results against DuckDB or other Spark results, ignoring row order."""

import json
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection


def _sort_rows(rows: Iterable[Sequence], columns: Sequence[str]) -> list[tuple]:
    def normalize_value(name: str, value):
        is_json = name == "raw_json" and value is not None
        return json.dumps(json.loads(value), sort_keys=True) if is_json else value

    rows = [tuple(map(normalize_value, columns, row)) for row in rows]
    return sorted(
        rows, key=lambda row: [repr(v) for v in row if not isinstance(v, float)]
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-6)
    return left == right


def assert_rows(result: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that `result` contains exactly the expected rows, with a tolerance for floats only."""
    actual = _sort_rows(result.collect(), result.columns)
    expected = _sort_rows(expected, result.columns)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that `result` matches the DuckDB query's schema and rows; return the row count."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        types = [str(dtype).lower() for dtype in expected.types]
        expected_dtypes = [
            (name, _SPARK_TYPES.get(t, t)) for name, t in zip(expected.columns, types)
        ]
        assert result.dtypes == expected_dtypes, f"{result.dtypes} != {expected_dtypes}"
        rows = expected.fetchall()
    assert_rows(result, rows)
    return len(rows)
