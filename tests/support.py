"""Test helpers for comparing Spark results with DuckDB and building expected rows."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
    "blob": "binary",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with one view per exported table."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.sql(
            f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
        )
    return connection


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as ``sql`` in DuckDB, allowing rounding error in doubles."""
    expected = connect_duckdb(data_dir).sql(sql)
    expected_types = [
        _SPARK_TYPE_NAMES.get(str(dtype).lower(), str(dtype).lower())
        for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, expected_types))

    exact_indices = [i for i, dtype in enumerate(expected_types) if dtype != "double"]
    double_indices = [i for i, dtype in enumerate(expected_types) if dtype == "double"]

    def row_key(row: tuple) -> str:
        return repr([row[i] for i in exact_indices])

    actual_rows = sorted(df.collect(), key=row_key)
    expected_rows = sorted(expected.fetchall(), key=row_key)
    actual_keys = Counter(map(row_key, actual_rows))
    expected_keys = Counter(map(row_key, expected_rows))
    unexpected = list(actual_keys - expected_keys)[:3]
    missing = list(expected_keys - actual_keys)[:3]
    assert not unexpected and not missing, f"unexpected {unexpected}, missing {missing}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        for i in double_indices:
            assert actual_row[i] == expected_row[i] or math.isclose(
                actual_row[i], expected_row[i], rel_tol=1e-9
            ), (actual_row, expected_row)


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples, selecting only ``columns`` if given."""
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def to_multiset(*rows: tuple) -> Counter:
    return Counter(rows)


def local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def read_file_contents(uri: str) -> dict[str, bytes]:
    """Read all files under a directory recursively, so tests can check that a job did not modify them."""
    root = local_path(uri)
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
