"""Simulate the effect of different expiry periods on earned points.

Redemptions and expiry both consume credits in FIFO order, so an account's state is a single
position: an offset into its cumulative earned points. Each day's redemptions, and the expiry of
each day's credits, advance that position by a step whose parameters can be precomputed.
Transactions are therefore aggregated by day first, leaving at most two steps per active day.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    col,
    concat,
    count_if,
    element_at,
    expr,
    greatest,
    inline,
    least,
    lit,
    size,
    sort_array,
    struct,
    transform,
    unix_date,
    when,
)

from pointsmith.clock import PERIOD_END
from pointsmith.functions.calendar import month_start
from pointsmith.functions.measures import (
    points_earned,
    points_spent,
    sum_where,
    sum_columns,
)
from pointsmith.operators.slices import over_keys, running_sum
from pointsmith.sources.tables import Location, open_source
from pointsmith.sources.transactions import filter_by_date, filter_identified

# Expiry periods to compare, in days. None means points never expire.
LIFETIMES = (90, 180, 365, None)

_ORDER_COLUMNS = ["created_day", "created_at", "transaction_id"]
_METRIC_COLUMNS = ("earned", "expired", "unspent", "uncovered")
_NO_EXPIRY_DAYS = (date.max - date.min).days + 1


def points_expiry_cost(
    spark: SparkSession, source: Location, *, as_of: datetime = PERIOD_END
) -> DataFrame:
    """Split each month's earned points into spent, expired and unspent under each expiry rule.

    Redemptions consume earlier, unexpired credits in FIFO order. Any shortfall is reported as
    ``uncovered`` in the redemption's month and is not carried forward.
    """
    return replay_with_expiry(
        open_source(spark, source).transactions, as_of.date(), LIFETIMES
    )


def replay_with_expiry(
    transactions: DataFrame, as_of_date: date, lifetimes: Sequence[int | None]
) -> DataFrame:
    """Return totals per expiry rule and month. Points expire at the start of their expiry date."""
    rules = (
        struct(
            lit(f"d{days}" if days else "never").alias("expiry_rule"),
            lit(days or _NO_EXPIRY_DAYS).alias("lifetime"),
        )
        for days in lifetimes
    )
    steps = (
        _collect_account_days(transactions, as_of_date)
        .select("*", inline(array(*rules)))
        .withColumn(
            "steps",
            sort_array(concat(_build_expiry_steps(), _build_redemption_steps())),
        )
        .withColumn(
            "positions", aggregate("steps", array(lit(0).cast("long")), _apply_step)
        )
        .withColumn("after", F.slice("positions", 2, size("steps")))
        .select(
            "customer_id",
            "expiry_rule",
            inline(arrays_zip("steps", "positions", "after")),
        )
        .filter(col("steps").isNotNull())
        .selectExpr(
            "customer_id", "expiry_rule", "steps.*", "after - positions AS moved"
        )
    )
    # Points due to expire after the as-of date count as unspent.
    is_expiry = ~col("is_redemption")
    is_due = col("due") <= unix_date(lit(as_of_date))
    return (
        steps.groupBy(
            "customer_id", "expiry_rule", month_start("day").alias("month_start")
        )
        .agg(
            F.sum("earned").alias("earned"),
            sum_where(is_expiry & is_due, "moved").alias("expired"),
            sum_where(is_expiry & ~is_due, "moved").alias("unspent"),
            sum_where(~is_expiry, col("asked") - col("moved")).alias("uncovered"),
        )
        .groupBy("expiry_rule", "month_start")
        .agg(
            count_if(col("expired") > 0).alias("customers_losing"),
            *sum_columns(*_METRIC_COLUMNS),
        )
        .selectExpr(
            "expiry_rule",
            "month_start",
            "earned",
            "earned - expired - unspent AS spent",
            "expired",
            "unspent",
            "customers_losing",
            "uncovered",
        )
    )


def _collect_account_days(transactions: DataFrame, as_of_date: date) -> DataFrame:
    """Collect each customer's daily totals into ``days``, an array bounded by the date range.

    ``reach`` is the upper bound on the end-of-day position: the minimum, over the day's entries,
    of the points earned up to that entry plus those requested by the day's later redemptions.
    """
    eligible = filter_by_date(
        filter_identified(transactions).filter(col("points") != 0), last=as_of_date
    )
    entries = eligible.select("customer_id", *_ORDER_COLUMNS, "points")
    running_window = Window.partitionBy("customer_id").orderBy("day")
    return (
        over_keys(
            entries, "customer_id", _ORDER_COLUMNS, balance=running_sum(col("points"))
        )
        .groupBy("customer_id", col("created_day").alias("day"))
        .agg(
            F.sum(points_earned()).alias("earned"),
            F.sum(-points_spent()).alias("asked"),
            F.min("balance").alias("lowest_balance"),
        )
        .withColumn("earned_so_far", F.sum("earned").over(running_window))
        .withColumn(
            "reach", F.sum("asked").over(running_window) + col("lowest_balance")
        )
        .groupBy("customer_id")
        .agg(
            expr(
                "collect_list(struct(day, earned, asked, earned_so_far, reach)) AS days"
            )
        )
    )


def _build_expiry_steps() -> Column:
    def to_step(daily: Column) -> Column:
        due = unix_date(daily.day) + col("lifetime")
        return _build_step(
            due, False, daily.day, daily.earned, lit(0), daily.earned_so_far
        )

    return transform(F.filter("days", lambda daily: daily.earned > 0), to_step)


def _build_redemption_steps() -> Column:
    def to_step(daily: Column) -> Column:
        return _build_step(
            unix_date(daily.day), True, daily.day, lit(0), daily.asked, daily.reach
        )

    return transform(F.filter("days", lambda daily: daily.asked > 0), to_step)


def _build_step(
    due: Column,
    is_redemption: bool,
    day: Column,
    earned: Column,
    requested: Column,
    bound: Column,
) -> Column:
    """Build a step struct that sorts by due date, with expiry before same-day redemptions."""
    fields = (
        "due int, is_redemption boolean, day date, earned long, asked long, bound long"
    )
    return struct(due, lit(is_redemption), day, earned, requested, bound).cast(
        f"struct<{fields}>"
    )


def _apply_step(positions: Column, step: Column) -> Column:
    position = element_at(positions, -1)
    after_redemption = when(
        step.is_redemption, least(position + step.asked, step.bound)
    )
    return concat(
        positions, array(after_redemption.otherwise(greatest(position, step.bound)))
    )
