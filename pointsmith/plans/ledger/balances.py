"""Programme-level points reports: liability, balance concentration and top earners."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
)

from pointsmith.clock import PERIOD_END, PERIOD_START
from pointsmith.functions.calendar import month_start
from pointsmith.functions.measures import (
    points_earned,
    points_spent,
    sum_or_zero,
    integer_divide,
)
from pointsmith.operators.calendars import build_month_spine, cumulative_total
from pointsmith.operators.histogram import cumulative_histogram
from pointsmith.sources.scratch import materialize
from pointsmith.sources.tables import Location, open_source
from pointsmith.sources.transactions import filter_by_date, filter_identified

_NUM_BANDS = 100


def points_liability_rollforward(
    spark: SparkSession,
    source: Location,
    *,
    first_date: date = PERIOD_START,
    as_of: datetime = PERIOD_END,
) -> DataFrame:
    """Roll outstanding points forward by month, split into owed and overdrawn totals.

    A customer's balance changes only in their active months. The resulting deltas are summed by
    month and accumulated, which avoids generating monthly rows for inactive customers.
    """
    baseline_month = (first_date.replace(day=1) - timedelta(days=1)).replace(day=1)
    day = col("created_day")
    # Assign earlier and undated transactions to the month before the reporting period.
    month = greatest(month_start(day), lit(baseline_month))
    monthly_activity = (
        filter_identified(open_source(spark, source).transactions)
        .filter(coalesce(day <= as_of.date(), lit(True)))
        .groupBy("customer_id", month.alias("month_start"))
        .agg(
            F.sum(points_earned()).alias("earned"), F.sum(points_spent()).alias("spent")
        )
    )

    def build_metrics(balance: Column) -> dict[str, Column]:
        return {
            "holders": (balance > 0).cast("int"),
            "owed": greatest(balance, lit(0)),
            "overdrawn": least(balance, lit(0)),
        }

    net = col("earned") + col("spent")
    closing_metrics = build_metrics(col("balance"))
    opening_metrics = build_metrics(col("balance") - net)
    monthly_deltas = (
        monthly_activity.withColumn(
            "balance",
            F.sum(net).over(Window.partitionBy("customer_id").orderBy("month_start")),
        )
        .withColumns(
            {
                name: closing_metrics[name] - opening_metrics[name]
                for name in closing_metrics
            }
        )
        .unionByName(
            build_month_spine(spark, first_date, as_of.date(), "month_start"),
            allowMissingColumns=True,
        )
        .groupBy("month_start")
        .agg(
            *(
                sum_or_zero(name).alias(name)
                for name in ("earned", "spent", *closing_metrics)
            )
        )
    )
    closing_balance = cumulative_total(net, "month_start")
    return monthly_deltas.select(
        "month_start",
        (closing_balance - net).alias("opening"),
        "earned",
        "spent",
        closing_balance.alias("closing"),
        *(
            cumulative_total(name, "month_start").alias(name)
            for name in closing_metrics
        ),
    ).filter(col("month_start") > baseline_month)


def monthly_leaderboard(
    spark: SparkSession, source: Location, *, top: int = 10
) -> DataFrame:
    """Return each month's top earners with their rank among all earners in the previous month.

    Ties share a rank. Ranks are derived from a histogram of each month's earnings to avoid
    sorting all of a month's customers in a single task.
    """
    credits = filter_identified(open_source(spark, source).transactions).filter(
        col("points") > 0
    )
    earnings = materialize(
        filter_by_date(credits)
        .groupBy(month_start("created_day").alias("month_start"), "customer_id")
        .agg(F.sum("points").alias("points_in")),
        "monthly-earnings",
    )
    score_keys = ["month_start", "points_in"]
    ranks = cumulative_histogram(earnings, *score_keys).select(
        *score_keys, (col("population") - col("up_to") + 1).alias("place")
    )
    ranks = materialize(ranks, "monthly-places")
    # Safe to broadcast: at most `top` distinct scores qualify per month, regardless of ties.
    leaders = earnings.join(broadcast(ranks.filter(col("place") <= top)), score_keys)

    customer_month_keys = ["month_start", "customer_id"]
    shifted_leaders = leaders.withColumn("month_start", add_months("month_start", -1))
    previous_ranks = (
        earnings.join(shifted_leaders, customer_month_keys, "left_semi")
        .join(ranks, score_keys)
        .withColumn("month_start", add_months("month_start", 1))
        .select(*customer_month_keys, col("place").alias("previous_place"))
    )
    return leaders.join(previous_ranks, customer_month_keys, "left")


def balance_concentration(spark: SparkSession, source: Location) -> DataFrame:
    """Split positive balances into 100 percentile bands, highest first, and total each band.

    Customers with equal balances are interchangeable, so bands are computed from a histogram of
    balances: each group of ties is distributed across the bands that its ranks span.
    """
    balances = (
        filter_identified(open_source(spark, source).transactions)
        .groupBy("customer_id")
        .agg(F.sum("points").alias("balance"))
        .filter(col("balance") > 0)
        .withColumn("everyone", lit(True))
    )
    holder_count = col("population")
    band = col("band")
    rank_offset = holder_count - col("up_to")
    last_rank = rank_offset + col("frequency")

    def get_band(rank: Column) -> Column:
        return integer_divide(rank * _NUM_BANDS + holder_count - 1, holder_count)

    def get_max_rank(band_number: Column) -> Column:
        return integer_divide(band_number * holder_count, _NUM_BANDS)

    holders_in_band = least(last_rank, get_max_rank(band)) - greatest(
        rank_offset, get_max_rank(band - 1)
    )
    bands = (
        cumulative_histogram(balances, "everyone", "balance")
        .withColumn(
            "band", explode(sequence(get_band(rank_offset + 1), get_band(last_rank)))
        )
        .filter(holders_in_band > 0)
        .groupBy(band)
        .agg(
            F.sum(holders_in_band).alias("holders"),
            F.min("balance").alias("min_balance"),
            F.sum(holders_in_band * col("balance")).alias("points"),
        )
    )
    running_window = Window.orderBy(band)
    global_window = Window.partitionBy()
    share = F.sum("points").over(running_window) / F.sum("points").over(global_window)
    return bands.withColumn("cumulative_share", share)
