"""Load and export full snapshots of the four source tables."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count, lit

from pointsmith.plans.loading import TABLES_STORE
from pointsmith.plans.loading.transactions import APPLIED_CHANGES_TABLE
from pointsmith.sources.buckets import BucketSpec
from pointsmith.sources.delimited import write_delimited
from pointsmith.sources.schemas import SNAPSHOT_TABLES, TRANSACTIONS
from pointsmith.sources.store import open_store
from pointsmith.sources.tables import Location, open_source

STATISTICS_TABLE = "column_statistics"


def load_snapshot(
    spark: SparkSession,
    source: Location,
    *,
    output_dir: str | None = None,
    buckets: int = 0,
) -> DataFrame:
    """Load the four source tables into the store and publish their column statistics.

    The tables are replaced atomically. If a column is missing, or a primary key is null or
    duplicated, the job fails and the previous snapshot stays in place.

    If ``buckets`` is set, transactions and lines are bucketed by transaction ID into that many
    buckets. This avoids the shuffle in their join, which is otherwise the largest shuffle in the
    profile and in every product report.
    """
    tables = open_source(spark, source)
    source_dfs = {table: tables.raw(table) for table in SNAPSHOT_TABLES}
    store = open_store(spark, output_dir, TABLES_STORE)
    with store.commit() as commit:
        for table, df in source_dfs.items():
            if buckets and TRANSACTIONS.key in table.columns:
                commit.replace_bucketed(
                    table.name, df, BucketSpec(TRANSACTIONS.key, buckets)
                )
            else:
                commit.replace(table.name, df)
        commit.forget(APPLIED_CHANGES_TABLE)
        stats = (
            _compute_column_statistics(commit.read(table.name), table.name)
            for table in source_dfs
        )
        commit.replace(
            STATISTICS_TABLE, reduce(DataFrame.union, chain(*stats)).repartition(1)
        )
        _validate_primary_keys(commit.read(STATISTICS_TABLE))
    return store.read(STATISTICS_TABLE)


def export_snapshot(spark: SparkSession, source: Location, export_dir: str) -> str:
    """Write the four tables as delimited text, and return the location to load them from."""
    tables = open_source(spark, source)
    for table in SNAPSHOT_TABLES:
        write_delimited(tables.raw(table), export_dir, table)
    return f"csv:{export_dir}"


def table_row_counts(spark: SparkSession, source: Location) -> DataFrame:
    """Count the rows in each of the four source tables, as a sanity check on incoming data."""
    tables = open_source(spark, source)
    row_count = count("*").alias("row_count")
    counts = (
        tables.raw(table).agg(lit(table.name).alias("table_name"), row_count)
        for table in SNAPSHOT_TABLES
    )
    return reduce(DataFrame.unionByName, counts)


def _compute_column_statistics(df: DataFrame, table_name: str) -> Iterator[DataFrame]:
    """Yield a single-row DataFrame per column with its row, null and distinct counts.

    String columns also get an empty-string count and a total size in bytes. Each column is scanned
    and grouped by value separately, which keeps the shuffled rows narrow.
    """
    string_stats = {
        "empty_count": "coalesce(sum(count) FILTER (WHERE value = ''), 0)",
        "total_bytes": "coalesce(sum(count * octet_length(value)), 0)",
    }
    for column_name, dtype in df.dtypes:
        value_counts = df.groupBy(col(column_name).alias("value")).count()
        yield value_counts.selectExpr(
            f"'{table_name}' AS table_name",
            f"'{column_name}' AS column_name",
            "coalesce(sum(count), 0) AS row_count",
            "coalesce(sum(count) FILTER (WHERE value IS NULL), 0) AS null_count",
            "count(value) AS distinct_count",
            *(
                f"{stat_expr if dtype == 'string' else 'bigint(NULL)'} AS {stat_name}"
                for stat_name, stat_expr in string_stats.items()
            ),
        )


def _validate_primary_keys(statistics: DataFrame) -> None:
    keys = [f"{table.name}.{table.key}" for table in SNAPSHOT_TABLES]
    column = concat_ws(".", "table_name", "column_name")
    invalid = statistics.filter(
        column.isin(keys) & (col("distinct_count") < col("row_count"))
    )
    if invalid_keys := sorted(name for (name,) in invalid.select(column).collect()):
        raise ValueError(f"Null or repeated primary keys in {', '.join(invalid_keys)}")
