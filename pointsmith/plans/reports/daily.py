"""Published activity tables: daily transaction counts and recently active customers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from pointsmith.clock import PERIOD_END, RECENT_DAYS, window_start
from pointsmith.operators.calendars import cumulative_total
from pointsmith.operators.changes import record_changes, to_signed_deltas
from pointsmith.sources.store import open_store, publish
from pointsmith.sources.tables import Location, open_source
from pointsmith.sources.transactions import filter_by_date, filter_identified

REPORT = "daily_report"
RESTATED_DAYS_TABLE = "restated_days"


def count_daily_transactions(transactions: DataFrame) -> DataFrame:
    """Count transactions per day, omitting empty days. Also supports streaming DataFrames."""
    by_day = filter_by_date(transactions).groupBy(
        col("created_day").alias("report_date")
    )
    return by_day.agg(count("*").alias("transactions"))


def with_running_total(daily_counts: DataFrame) -> DataFrame:
    """Add a cumulative transaction count to the output of :func:`count_daily_transactions`."""
    running_total = cumulative_total("transactions", "report_date")
    return daily_counts.withColumn("cumulative_transactions", running_total)


def daily_cumulative_report(
    spark: SparkSession, source: Location, *, output_dir: str | None = None
) -> DataFrame:
    """Publish daily transaction counts with their running total."""
    daily_counts = count_daily_transactions(open_source(spark, source).transactions)
    return publish(with_running_total(daily_counts), output_dir, REPORT)


def daily_report_restatement(
    spark: SparkSession, source: Location, *, output_dir: str | None = None
) -> DataFrame:
    """Apply the change log to the stored daily report and return the restated days.

    Only changed transactions are recounted. Days left empty are removed from the report.
    Applied changes are stored with the report, so a rerun is idempotent and returns the same days.
    """
    tables = open_source(spark, source)
    store = open_store(spark, output_dir, REPORT)
    with store.commit() as commit:
        if not store.has(REPORT):
            commit.replace(
                REPORT,
                with_running_total(count_daily_transactions(tables.transactions)),
            )
        new_changes = record_changes(
            commit, tables.changes, tables.transactions, ["created_text"]
        )
        if store.has(RESTATED_DAYS_TABLE) and new_changes.isEmpty():
            return store.read(RESTATED_DAYS_TABLE)
        corrections = (
            filter_by_date(to_signed_deltas(new_changes))
            .groupBy(col("created_day").alias("report_date"))
            .agg(F.sum("sign").alias("correction"))
        )
        commit.replace(
            RESTATED_DAYS_TABLE, _get_restated_days(commit.read(REPORT), corrections)
        )
        restated = commit.read(RESTATED_DAYS_TABLE).select(
            "report_date",
            col("tx_after").alias("transactions"),
            col("cumulative_after").alias("cumulative_transactions"),
            (col("tx_after") == 0).alias("is_empty"),
        )
        commit.upsert(REPORT, restated, ["report_date"], remove="is_empty")
    return store.read(RESTATED_DAYS_TABLE)


def recent_customers_d28(
    spark: SparkSession,
    source: Location,
    *,
    output_dir: str | None = None,
    as_of: datetime = PERIOD_END,
) -> DataFrame:
    """Publish the 28-day transaction count of each customer active in the last 28 days."""
    transactions = filter_identified(open_source(spark, source).transactions)
    recent_transactions = filter_by_date(
        transactions, first=window_start(as_of, RECENT_DAYS)
    )
    counts = recent_transactions.groupBy("customer_id").agg(count("*").alias("tx_d28"))
    return publish(counts, output_dir, "recent_customers_d28")


def _get_restated_days(report: DataFrame, corrections: DataFrame) -> DataFrame:
    days = report.join(corrections, "report_date", "full").fillna(0)
    tx_before = col("transactions")
    tx_after = col("transactions") + col("correction")
    return days.select(
        "report_date",
        tx_before.alias("tx_before"),
        tx_after.alias("tx_after"),
        cumulative_total(tx_before, "report_date").alias("cumulative_before"),
        cumulative_total(tx_after, "report_date").alias("cumulative_after"),
    ).filter(
        (col("tx_before") != col("tx_after"))
        | (col("cumulative_before") != col("cumulative_after"))
    )
