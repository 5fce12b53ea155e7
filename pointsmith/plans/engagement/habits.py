"""Sessions and attendance streaks."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_from_unix_date,
    lit,
    median,
    unix_date,
)

from pointsmith.clock import PERIOD_END
from pointsmith.functions.measures import sum_where
from pointsmith.functions.programme import ATTENDANCE_CATEGORY
from pointsmith.operators.products import get_product_transactions
from pointsmith.operators.ranking import most_frequent
from pointsmith.operators.spans import sessionize_events
from pointsmith.sources.tables import Location, open_source
from pointsmith.sources.transactions import (
    filter_by_date,
    filter_identified,
    filter_timestamped,
)

# Inactivity timeout: a longer gap between a customer's transactions starts a new session.
SESSION_GAP_SECONDS = 1800


def session_habits(spark: SparkSession, source: Location) -> DataFrame:
    """Compute session count and duration metrics for each customer."""
    transactions_df = filter_timestamped(
        filter_identified(open_source(spark, source).transactions)
    )
    sessions_df = sessionize_events(
        transactions_df,
        "customer_id",
        col("second"),
        SESSION_GAP_SECONDS,
        transactions=lit(1),
    )
    duration = col("last") - col("first")
    return sessions_df.groupBy("customer_id").agg(
        count("*").alias("sessions"),
        count_if(col("transactions") == 1).alias("single_sessions"),
        F.sum(duration).alias("total_seconds"),
        F.max(duration).alias("longest_seconds"),
        median(duration).alias("median_seconds"),
        avg("transactions").alias("tx_per_session"),
    )


def attendance_streaks(
    spark: SparkSession, source: Location, *, as_of: datetime = PERIOD_END
) -> DataFrame:
    """Compute each customer's longest and current streak of consecutive attendance days.

    A streak is current if it ends on the as-of date or the day before.
    """
    tables = open_source(spark, source)
    attendance_df = get_product_transactions(
        tables.products.filter(col("category") == ATTENDANCE_CATEGORY),
        filter_by_date(filter_identified(tables.transactions), last=as_of.date()),
        tables.lines,
    )
    streaks_df = sessionize_events(
        attendance_df, "customer_id", unix_date("created_day"), gap=1
    ).select(
        "customer_id",
        date_from_unix_date("first").alias("first_day"),
        date_from_unix_date("last").alias("last_day"),
        (col("last") - col("first") + 1).cast("bigint").alias("length"),
    )
    is_current = col("last_day") >= as_of.date() - timedelta(days=1)
    return streaks_df.groupBy("customer_id").agg(
        F.sum("length").alias("days_attended"),
        count("*").alias("streaks"),
        F.max("length").alias("longest_streak"),
        most_frequent("length", ["first_day"], "first_day").alias("longest_start"),
        sum_where(is_current, "length").alias("current_streak"),
    )
