"""Helpers for comparing job output with independently computed reference results."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from pointsmith.sources.schemas import FEEDS, SNAPSHOT_TABLES
from pointsmith.statements import build_source_query

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    conn = duckdb.connect()
    for table in (*SNAPSHOT_TABLES, *FEEDS):
        path = Path(data_dir) / f"{table.name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        conn.execute(f"CREATE VIEW {table.name} AS FROM read_parquet('{files}')")
    return conn


def select(data_dir: str | Path, query: str) -> list[tuple]:
    """Run a query over the parsed tables in ``data_dir`` and return its rows."""
    with connect(data_dir) as conn:
        return conn.sql(build_source_query(query)).fetchall()


def assert_matches_sql(actual_df: DataFrame, data_dir: str | Path, query: str) -> None:
    """Assert that ``actual_df`` has the query's columns, types and rows, ignoring order."""
    with connect(data_dir) as conn:
        expected = conn.sql(query)
        types = [_SPARK_TYPES[str(dtype)] for dtype in expected.types]
        assert dict(actual_df.dtypes) == dict(zip(expected.columns, types))
        assert_same_rows(
            actual_df.select(*expected.columns).collect(), expected.fetchall()
        )


def assert_same_rows(actual: list, expected: list) -> None:
    """Assert that the rows match within floating-point tolerance, ignoring order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_key(row: tuple) -> list:
    floats_last = sorted(row, key=lambda value: isinstance(value, float))
    return [
        f"{item + 0.0:.6g}" if isinstance(item, float) else repr(item)
        for item in floats_last
    ]


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
