"""Account statements, ordered by timestamp (nulls first) and then transaction ID.

All jobs use sliced window functions to distribute skewed accounts across multiple tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    date_sub,
    datediff,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from pointsmith.clock import WINDOW_DAYS
from pointsmith.functions.calendar import month_start
from pointsmith.functions.measures import points_earned, points_spent
from pointsmith.functions.timestamps import day_start_seconds, from_epoch_seconds
from pointsmith.operators.slices import over_keys, running_max, running_sum, total_sum
from pointsmith.sources.scratch import materialize
from pointsmith.sources.tables import Location, open_source
from pointsmith.sources.transactions import filter_identified, filter_timestamped

LEDGER_ORDER = ("created_at", "transaction_id")


def get_ledger_entries(transactions: DataFrame) -> DataFrame:
    """Return the transactions of identified customers, with null points replaced by 0."""
    points = coalesce("points", lit(0)).alias("points")
    return filter_identified(transactions).select(
        "transaction_id", "customer_id", "created_at", points
    )


def running_balance_statement(spark: SparkSession, source: Location) -> DataFrame:
    """Return each customer's transactions with a sequence number and running balance.

    An entry is ``overdrawn`` if it spends points and leaves the balance below zero.
    """
    points = col("points")
    statement = over_keys(
        get_ledger_entries(open_source(spark, source).transactions),
        "customer_id",
        LEDGER_ORDER,
        entry_number=running_sum(lit(1)),
        balance_after=running_sum(points),
    )
    return statement.select(
        "transaction_id",
        "customer_id",
        "created_at",
        "entry_number",
        points,
        "balance_after",
        ((points < 0) & (col("balance_after") < 0)).alias("overdrawn"),
    )


def profile_at_redemption(spark: SparkSession, source: Location) -> DataFrame:
    """Return the customer's point-in-time activity and balance just before each redemption.

    Only transactions from strictly earlier seconds are counted. Each redemption adds marker rows
    at its own timestamp and at the start of each lookback window. A window's transaction count
    is the difference between the running totals at the two markers.
    """
    points = col("points")
    is_entry = col("window").isNull()
    running_totals = over_keys(
        _build_entries_with_markers(
            filter_timestamped(
                filter_identified(open_source(spark, source).transactions)
            )
        ),
        "customer_id",
        ["second", "is_entry", "transaction_id", "window"],
        entries=running_sum(is_entry.cast("int")),
        balance=running_sum(when(is_entry, points).otherwise(0)),
        redemptions=running_sum((is_entry & (points < 0)).cast("int")),
        last_second=running_max(when(is_entry, col("second"))),
    )

    def get_marker_value(column: str, window_days: int = 0) -> Column:
        return F.max(when(col("window") == window_days, col(column)))

    return (
        running_totals.filter(~is_entry)
        .groupBy("transaction_id", "customer_id")
        .agg(
            from_epoch_seconds(get_marker_value("second")).alias("redeemed_at"),
            get_marker_value("points").alias("points"),
            get_marker_value("entries").alias("tx_life"),
            *(
                (get_marker_value("entries") - get_marker_value("entries", days)).alias(
                    f"tx_d{days}"
                )
                for days in WINDOW_DAYS
            ),
            get_marker_value("balance").alias("balance_before"),
            get_marker_value("redemptions").alias("earlier_redemptions"),
            (get_marker_value("second") - get_marker_value("last_second")).alias(
                "seconds_since_last"
            ),
        )
    )


def points_fifo_allocation(spark: SparkSession, source: Location) -> DataFrame:
    """Allocate each redemption to the credits that funded it, in FIFO order.

    A customer's nth spent point uses their nth earned point, so credits and redemptions are two
    sets of intervals on one axis. Every overlap begins at the start of one of its intervals, so
    a sweep-line pass finds them all without joining credits to redemptions. Points spent in
    excess of total credits produce a row with a null ``credit_id``.
    """
    intervals = _build_point_intervals(open_source(spark, source).transactions)
    start = col("start")
    total_earned = col("total_earned")
    intervals = materialize(
        intervals.filter(start < col("total_spent")), "point-intervals"
    )

    is_credit = col("is_credit")
    interval = struct("end", "transaction_id", "day")
    interval_pairs = over_keys(
        intervals.filter(start < total_earned),
        "customer_id",
        ["start", "is_credit"],
        credit=running_max(when(is_credit, interval)),
        redemption=running_max(when(~is_credit, interval)),
    )
    # When a credit and a redemption share a start, the first row is paired with an earlier,
    # non-overlapping interval or with null. Filter out those pairs.
    has_overlap = (col("credit.end") > start) & (col("redemption.end") > start)
    allocated = interval_pairs.filter(has_overlap).select(
        col("redemption.transaction_id").alias("redemption_id"),
        col("credit.transaction_id").alias("credit_id"),
        "customer_id",
        (least("credit.end", "redemption.end") - start).alias("points"),
        datediff("redemption.day", "credit.day").cast("bigint").alias("days_held"),
    )
    unallocated = intervals.filter(col("end") > total_earned).select(
        col("transaction_id").alias("redemption_id"),
        "customer_id",
        (col("end") - greatest(start, total_earned)).alias("points"),
    )
    return allocated.unionByName(unallocated, allowMissingColumns=True)


def points_ageing(spark: SparkSession, source: Location) -> DataFrame:
    """Return unspent points by month earned, assuming FIFO redemption.

    These are the points an expiry rule would cancel. Credits with no timestamp have a null month.
    """
    earned = col("end") - col("start")
    unspent = least(earned, greatest(col("end") - col("total_spent"), lit(0)))
    return (
        _build_point_intervals(open_source(spark, source).transactions)
        .filter("is_credit")
        .groupBy(month_start("day").alias("earned_month"))
        .agg(
            F.sum(earned).alias("earned"),
            F.sum(unspent).alias("unspent"),
            count_distinct(when(unspent > 0, col("customer_id"))).alias("holders"),
        )
    )


def _build_point_intervals(transactions: DataFrame) -> DataFrame:
    """Map credits and redemptions to intervals of a customer's cumulative earned or spent points."""
    points = col("points")
    totals = over_keys(
        get_ledger_entries(transactions.filter(points != 0)),
        "customer_id",
        LEDGER_ORDER,
        earned=running_sum(points_earned()),
        spent=running_sum(-points_spent()),
        total_earned=total_sum(points_earned()),
        total_spent=total_sum(-points_spent()),
    )
    end = when(points > 0, col("earned")).otherwise(col("spent"))
    return totals.select(
        "customer_id",
        "transaction_id",
        col("created_at").cast("date").alias("day"),
        (points > 0).alias("is_credit"),
        (end - F.abs(points)).alias("start"),
        end.alias("end"),
        "total_earned",
        "total_spent",
    )


def _build_entries_with_markers(transactions: DataFrame) -> DataFrame:
    """Return one row per transaction, with a null ``window``, plus five markers per redemption.

    Markers sort before entries in the same second. Window 0 marks the redemption itself.
    """

    def build_row(window_days: int | None, epoch_seconds: Column) -> Column:
        return struct(
            lit(window_days).cast("int").alias("window"), epoch_seconds.alias("second")
        )

    day = col("created_at").cast("date")
    entry = build_row(None, col("second"))
    markers = [
        build_row(0, col("second")),
        *(
            build_row(days, day_start_seconds(date_sub(day, days - 1)))
            for days in WINDOW_DAYS
        ),
    ]
    rows = when(col("points") < 0, array(entry, *markers)).otherwise(array(entry))
    points = coalesce("points", lit(0)).alias("points")
    expanded = transactions.select(
        "customer_id", "transaction_id", points, inline(rows)
    )
    return expanded.withColumn("is_entry", col("window").isNull())
