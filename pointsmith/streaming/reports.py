"""Streaming reports on programme-wide activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_add,
    date_sub,
    explode,
    explode_outer,
    floor,
    greatest,
    lag,
    least,
    lit,
    sequence,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from pointsmith.functions.measures import points_earned, points_spent, sum_columns
from pointsmith.functions.timestamps import epoch_seconds, from_epoch_seconds
from pointsmith.operators.changes import upsert_totals
from pointsmith.operators.joins import filter_by_keys
from pointsmith.operators.products import join_catalogue
from pointsmith.operators.ranges import build_date_range_predicate, read_matching_rows
from pointsmith.plans.reports.daily import count_daily_transactions, with_running_total
from pointsmith.sources.schemas import INSERT, TRANSACTION_CHANGES, TRANSACTIONS
from pointsmith.sources.store import Commit, Store, open_store
from pointsmith.sources.tables import Location, open_source
from pointsmith.sources.transactions import filter_by_date, filter_identified
from pointsmith.streaming.runner import (
    BACKLOG_BATCHES,
    read_as_stream,
    start_stream_to_store,
    state_partitions,
)

REPORT = "daily_report"
HOURLY_USE_TABLE = "hourly_use"
WINDOWS_TABLE = "windows"

_COUNTED_CHANGES_TABLE = "counted_changes"
_DAILY_VISITS_TABLE = "daily_visits"
_WINDOW_DAYS = 7
_REPORT_STATE_PARTITIONS = 4


def stream_daily_report(
    spark: SparkSession,
    source: Location,
    *,
    output_dir: str | None = None,
    batches: int = BACKLOG_BATCHES,
) -> DataFrame:
    """Update the cumulative daily report, counting late transactions on their event date."""
    store = open_store(spark, output_dir, "live_daily_report")
    transactions = read_as_stream(
        open_source(spark, source), TRANSACTIONS, store, batches
    )
    start_daily_report(transactions, store).awaitTermination()
    return store.read(REPORT)


def start_daily_report(
    transactions: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Start a query that overwrites the report each batch, as state is just one count per day."""

    def replace_report(daily_counts: DataFrame, commit: Commit) -> None:
        commit.replace(REPORT, with_running_total(daily_counts))

    daily_counts = count_daily_transactions(transactions)
    with state_partitions(transactions.sparkSession, _REPORT_STATE_PARTITIONS):
        return start_stream_to_store(
            daily_counts, store, replace_report, interval, "complete"
        )


def stream_category_activity(
    spark: SparkSession,
    source: Location,
    *,
    output_dir: str | None = None,
    batches: int = BACKLOG_BATCHES,
) -> DataFrame:
    """Update hourly usage per product category from insert events in the change log."""
    tables = open_source(spark, source)
    store = open_store(spark, output_dir, "live_category_activity")
    changes = read_as_stream(tables, TRANSACTION_CHANGES, store, batches)
    start_category_activity(changes, tables.products, store).awaitTermination()
    return store.read(HOURLY_USE_TABLE)


def start_category_activity(
    changes: DataFrame, products: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Start a query that deduplicates insert events and updates hourly usage per category.

    Deduplicating first makes even the distinct counts additive. A change can be redelivered at any
    time, so processed changes are tracked in a table rather than in executor state, which would
    grow unbounded without a watermark.
    """
    hour_start = from_epoch_seconds(
        floor(epoch_seconds(col("logged_at")) / 3600) * 3600
    )
    inserts = changes.filter(col("operation") == INSERT).select(
        "change_id",
        hour_start.alias("hour_start"),
        col("lines.idproduto").alias("product_ids"),
    )
    group_key = ["hour_start", "category"]

    def update_hourly_usage(batch_df: DataFrame, commit: Commit) -> None:
        new_changes = batch_df.distinct()
        if store.has(_COUNTED_CHANGES_TABLE):
            new_changes = new_changes.exceptAll(
                read_matching_rows(
                    store, _COUNTED_CHANGES_TABLE, batch_df, ["change_id"]
                )
            )
        appended_changes = commit.append(
            _COUNTED_CHANGES_TABLE, new_changes, order_by="change_id"
        )
        usage_df = appended_changes.withColumn(
            "product_id", explode_outer("product_ids")
        )
        increments = (
            join_catalogue(usage_df, products, "left", spread_by="change_id")
            .groupBy(*group_key)
            .agg(count("*").alias("uses"), count_distinct("change_id").alias("changes"))
        )
        upsert_totals(commit, HOURLY_USE_TABLE, increments, group_key, count="uses")

    return start_stream_to_store(inserts, store, update_hourly_usage, interval)


def stream_sliding_activity(
    spark: SparkSession,
    source: Location,
    *,
    output_dir: str | None = None,
    batches: int = BACKLOG_BATCHES,
) -> DataFrame:
    """Update each source system's activity over seven-day windows that slide by one day."""
    store = open_store(spark, output_dir, "live_sliding_activity")
    transactions = read_as_stream(
        open_source(spark, source), TRANSACTIONS, store, batches
    )
    start_sliding_activity(transactions, store).awaitTermination()
    return store.read(WINDOWS_TABLE)


def start_sliding_activity(
    transactions: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Start a query that adds each batch's activity to the sliding windows it falls in.

    Distinct customer counts are exact: each customer's visit dates are stored, and a new date
    increments only the windows that their other dates do not already cover.
    """

    def update_windows(batch_df: DataFrame, commit: Commit) -> None:
        visits = (
            filter_by_date(batch_df)
            .groupBy("source_system", "customer_id", col("created_day").alias("day"))
            .agg(
                count("*").alias("transactions"),
                F.sum(points_earned()).alias("points_in"),
                F.sum(points_spent()).alias("points_out"),
            )
        )
        existing_visits = store.read_or_empty(_DAILY_VISITS_TABLE, visits)
        new_visits = commit.append(_DAILY_VISITS_TABLE, visits, order_by="day")
        visits_in_range = existing_visits.filter(
            build_date_range_predicate(
                new_visits, col("day"), "day", "day", _WINDOW_DAYS - 1
            )
        )
        increments = _compute_window_increments(new_visits, visits_in_range)
        upsert_totals(
            commit,
            WINDOWS_TABLE,
            increments,
            ["window_end", "source_system"],
            "transactions",
        )

    return start_stream_to_store(transactions, store, update_windows, interval)


def _compute_window_increments(
    new_visits: DataFrame, existing_visits: DataFrame
) -> DataFrame:
    """Compute per-window increments from new visits, aggregating before exploding into windows."""
    visitor_key = ["source_system", "customer_id"]
    day = col("day")
    last_window_end = date_add(day, _WINDOW_DAYS - 1)
    asc_window = Window.partitionBy(*visitor_key).orderBy(day, "is_new")
    desc_window = Window.partitionBy(*visitor_key).orderBy(day.desc())
    next_existing_day = F.min(when(~col("is_new"), day)).over(desc_window)
    customer_increments = (
        filter_by_keys(
            existing_visits,
            filter_identified(new_visits),
            visitor_key,
            nulls_match=True,
        )
        .select(*visitor_key, day, lit(False).alias("is_new"))
        .distinct()
        .union(filter_identified(new_visits).select(*visitor_key, day, lit(True)))
        .select(
            "source_system",
            greatest(day, date_add(lag(day).over(asc_window), _WINDOW_DAYS)).alias(
                "first"
            ),
            least(last_window_end, date_sub(next_existing_day, 1)).alias("last"),
            col("is_new").cast("bigint").alias("customers"),
        )
        .filter(col("first") <= col("last"))
    )
    measures = ("transactions", "customers", "points_in", "points_out")
    return (
        new_visits.withColumns({"first": day, "last": last_window_end})
        .unionByName(customer_increments, allowMissingColumns=True)
        .fillna(0, list(measures))
        .groupBy("source_system", "first", "last")
        .agg(*sum_columns(*measures))
        .withColumn("window_end", explode(sequence("first", "last")))
        .select("window_end", "source_system", *measures)
    )
