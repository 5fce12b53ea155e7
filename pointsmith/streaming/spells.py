"""Streaming sessionization and lapse alerts.

Both group activity by an inactivity gap, measured in seconds for sessions and in days for the
activity periods behind lapse alerts. A late transaction can extend a stored run or merge two, so
each micro-batch is merged with its customers' stored runs, and only changed runs are written.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    coalesce,
    col,
    collect_list,
    date_add,
    lead,
    lit,
    posexplode,
    unix_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from pointsmith.clock import PERIOD_END, RECENT_DAYS, utc_now
from pointsmith.functions.measures import sum_columns
from pointsmith.functions.timestamps import epoch_seconds, from_epoch_seconds
from pointsmith.operators.joins import filter_by_keys
from pointsmith.operators.ranges import build_date_range_predicate, read_matching_rows
from pointsmith.operators.spans import build_partial_spans, assign_run_ids
from pointsmith.plans.engagement.habits import SESSION_GAP_SECONDS
from pointsmith.sources.schemas import TRANSACTIONS
from pointsmith.sources.store import Commit, Store, open_store
from pointsmith.sources.tables import Location, open_source
from pointsmith.sources.transactions import (
    filter_by_date,
    filter_identified,
    filter_timestamped,
)
from pointsmith.streaming.runner import (
    BACKLOG_BATCHES,
    read_as_stream,
    start_stream_to_store,
)

SESSIONS_TABLE = "sessions"
ALERTS_TABLE = "alerts"

_POSTDATED_DAYS_TABLE = "postdated_days"


def stream_sessions(
    spark: SparkSession,
    source: Location,
    *,
    output_dir: str | None = None,
    batches: int = BACKLOG_BATCHES,
) -> DataFrame:
    """Sessionize the transaction stream, merging sessions bridged by a late transaction."""
    store = open_store(spark, output_dir, "live_sessions")
    transactions = read_as_stream(
        open_source(spark, source), TRANSACTIONS, store, batches
    )
    start_sessions(transactions, store).awaitTermination()
    return store.read(SESSIONS_TABLE).drop("first_day", "last_day")


def start_sessions(
    transactions: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts changed sessions and deletes stored ones merged into them."""

    def merge_sessions(batch_df: DataFrame, commit: Commit) -> None:
        new_spans = build_partial_spans(
            filter_timestamped(filter_identified(batch_df)),
            "customer_id",
            col("second"),
            SESSION_GAP_SECONDS,
            transactions=lit(1),
            points=coalesce("points", lit(0)),
        )
        spans = new_spans.withColumn("is_new", lit(True))
        if store.has(SESSIONS_TABLE):
            spans = commit.keep(spans)
            spans = spans.unionByName(_read_adjacent_sessions(spans, store))
        key_columns = ["first_day", "customer_id", "session_start"]
        commit.upsert(
            SESSIONS_TABLE,
            _compute_session_changes(spans),
            key_columns,
            remove="absorbed",
        )

    return start_stream_to_store(transactions, store, merge_sessions, interval)


def stream_lapse_alerts(
    spark: SparkSession,
    source: Location,
    *,
    output_dir: str | None = None,
    as_of: datetime = PERIOD_END,
    batches: int = BACKLOG_BATCHES,
) -> DataFrame:
    """Emit an alert when a customer has been inactive for 28 days, and record their return date."""
    store = open_store(spark, output_dir, "live_lapse_alerts")
    transactions = read_as_stream(
        open_source(spark, source), TRANSACTIONS, store, batches
    )
    start_lapse_alerts(transactions, store, lambda: as_of).awaitTermination()
    if store.has(ALERTS_TABLE) and store.notes["today"] != as_of.date().isoformat():
        with store.commit() as commit:
            _update_lapse_alerts(
                store.read(_POSTDATED_DAYS_TABLE), as_of.date(), commit
            )
    return read_due_alerts(store, as_of.date())


def start_lapse_alerts(
    transactions: DataFrame,
    store: Store,
    clock: Callable[[], datetime] = utc_now,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains one alert per activity period, dated 28 days after its end.

    The alert for a customer's current period is future-dated and advances with each active day,
    so it becomes due without a timer. Late rows that close a gap retract its alert. Days after
    the ``clock``'s date are buffered until it reaches them.
    """

    def merge_active_days(batch_df: DataFrame, commit: Commit) -> None:
        days = filter_by_date(filter_identified(batch_df)).select(
            "customer_id", "created_day"
        )
        _update_lapse_alerts(
            days.union(store.read_or_empty(_POSTDATED_DAYS_TABLE, days)),
            clock().date(),
            commit,
        )

    return start_stream_to_store(transactions, store, merge_active_days, interval)


def read_due_alerts(store: Store, today: date) -> DataFrame:
    """Return the stored alerts dated on or before ``today``."""
    return (
        store.read(ALERTS_TABLE).filter(col("alert_date") <= today).drop("first_active")
    )


def _read_adjacent_sessions(new_spans: DataFrame, store: Store) -> DataFrame:
    """Read stored sessions as spans, for the batch's customers and within one day of its dates.

    Sessions only grow, so any session that superseded one in this date range is also in range.
    """
    day = from_epoch_seconds(col("first")).cast("date")
    sessions = store.read(
        SESSIONS_TABLE,
        build_date_range_predicate(new_spans, day, "first_day", "last_day", margin=1),
    )
    spans = filter_by_keys(sessions, new_spans, ["customer_id"]).withColumns(
        {
            "first": epoch_seconds(col("session_start")),
            "last": epoch_seconds(col("session_end")),
            "is_new": lit(False),
        }
    )
    return spans.select(*new_spans.columns)


def _compute_session_changes(spans: DataFrame) -> DataFrame:
    """Return sessions with new rows, plus an ``absorbed`` tombstone per superseded start time."""
    stored_starts = collect_list(when(~col("is_new"), col("first")))
    return (
        assign_run_ids(spans, "customer_id", SESSION_GAP_SECONDS)
        .groupBy("customer_id", "run")
        .agg(
            array_union(array(F.min("first")), stored_starts).alias("starts"),
            F.max("last").alias("last"),
            *sum_columns("transactions", "points"),
            bool_or("is_new").alias("changed"),
        )
        .filter("changed")
        .select("*", posexplode("starts").alias("index", "start"))
        .select(
            "customer_id",
            from_epoch_seconds(col("start")).alias("session_start"),
            from_epoch_seconds(col("last")).alias("session_end"),
            "transactions",
            "points",
            (col("index") > 0).alias("absorbed"),
        )
        .withColumn("first_day", col("session_start").cast("date"))
        .withColumn("last_day", col("session_end").cast("date"))
    )


def _update_lapse_alerts(active_days: DataFrame, today: date, commit: Commit) -> None:
    """Recompute and upsert alerts for customers with ``active_days`` on or before ``today``."""
    store, day = commit.store, col("created_day")
    if today.isoformat() < store.notes.get("today", ""):
        raise ValueError(f"The stored alerts have moved on to {store.notes['today']}.")
    commit.notes["today"] = today.isoformat()
    active_days = commit.keep(active_days.distinct())
    commit.replace(_POSTDATED_DAYS_TABLE, active_days.filter(day > today))

    periods = active_days.filter(day <= today).select(
        "customer_id", day.alias("first_active"), day.alias("last_active")
    )
    if store.has(ALERTS_TABLE):
        stored_alerts = read_matching_rows(
            store, ALERTS_TABLE, periods, ["customer_id"]
        )
        periods = periods.union(stored_alerts.select(*periods.columns))
    spans = periods.withColumns(
        {"first": unix_date("first_active"), "last": unix_date("last_active")}
    )
    next_start = lead("first_active").over(
        Window.partitionBy("customer_id").orderBy("run")
    )
    alerts = (
        assign_run_ids(spans, "customer_id", RECENT_DAYS)
        .groupBy("customer_id", "run")
        .agg(
            F.min("first_active").alias("first_active"),
            F.max("last_active").alias("last_active"),
        )
        .withColumn("alert_date", date_add("last_active", RECENT_DAYS))
        .withColumn("returned_on", next_start)
        .drop("run")
    )
    commit.upsert(ALERTS_TABLE, alerts, ["customer_id"])
