"""Parallel reader for tables in a SQLite database file."""

from __future__ import annotations

import sqlite3
from collections.abc import Iterator
from contextlib import closing
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif, regexp_replace

from pointsmith.sources.schemas import Field, Table
from pointsmith.sources.scratch import materialize

_ROWS_PER_FETCH = 50_000

# Substrings of a declared column type that give the column TEXT affinity in SQLite.
_TEXT_TYPES = ("CHAR", "CLOB", "TEXT")


def read_sqlite(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read ``table`` with one task per rowid range.

    The file is opened read-only and must be at the same path on every executor. Columns are cast
    to the schema's types, except for ids stored as text, which remain strings.
    """
    uri = f"{Path(path).resolve().as_uri()}?mode=ro"
    with closing(sqlite3.connect(uri, uri=True)) as driver_connection:
        table_info = driver_connection.execute(
            f"PRAGMA table_info({table.name})"
        ).fetchall()
        sqlite_types = {
            name.lower(): column_type.upper() for _, name, column_type, *_ in table_info
        }
        if missing := [name for name in table.columns if name not in sqlite_types]:
            raise ValueError(f"{table.name} in {path} lacks the columns {missing}")
        min_rowid, max_rowid = (
            driver_connection.execute(
                f"SELECT coalesce({agg_func}(rowid), 0) FROM {table.name}"
            ).fetchone()[0]
            for agg_func in ("min", "max")
        )

    num_partitions = spark.sparkContext.defaultParallelism
    stride = (max_rowid - min_rowid) // num_partitions + 1
    column_names = table.columns
    select_list = ", ".join(f"CAST({name} AS TEXT)" for name in column_names)
    query = f"SELECT {select_list} FROM {table.name} WHERE rowid BETWEEN ? AND ?"

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(sqlite3.connect(uri, uri=True)) as connection:
            for partition_id in (
                partition_id
                for batch in batches
                for partition_id in batch["id"].to_pylist()
            ):
                start = min_rowid + partition_id * stride
                cursor = connection.execute(
                    query, (start, min(start + stride - 1, max_rowid))
                )
                while rows := cursor.fetchmany(_ROWS_PER_FETCH):
                    columns = [pa.array(values, pa.string()) for values in zip(*rows)]
                    yield pa.record_batch(columns, names=column_names)

    raw_df = spark.range(num_partitions, numPartitions=num_partitions).mapInArrow(
        read_partition, ", ".join(f"{name} string" for name in column_names)
    )
    typed_df = raw_df.select(
        *(_cast_field(field, sqlite_types[field.name]) for field in table.fields)
    )
    # Materialize, or the planner would estimate the size from the tiny range and broadcast the table.
    return materialize(typed_df, table.name)


def _cast_field(field: Field, sqlite_type: str) -> Column:
    raw_value = col(field.name)
    is_text_id = field.alias.endswith("_id") and any(
        text_type in sqlite_type for text_type in _TEXT_TYPES
    )
    if field.type == "string" or is_text_id:
        return raw_value
    # Integers in a REAL column are read as e.g. '7.0', and imports store missing numbers as ''.
    cleaned_value = nullif(regexp_replace(raw_value, r"\.0\z", ""), lit(""))
    return cleaned_value.cast(field.type).alias(field.name)
