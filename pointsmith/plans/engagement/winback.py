"""Customer activity before and after win-back bonuses."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    datediff,
    try_divide,
    unix_date,
    when,
)

from pointsmith.clock import PERIOD_END, RECENT_DAYS
from pointsmith.functions.measures import points_earned, sum_or_zero, sum_where
from pointsmith.functions.programme import WINBACK_CATEGORY
from pointsmith.operators.products import filter_lines_by_products
from pointsmith.sources.tables import Location, Source, open_source
from pointsmith.sources.transactions import filter_by_date, filter_identified


def winback_bonus_response(
    spark: SparkSession, source: Location, *, as_of: datetime = PERIOD_END
) -> DataFrame:
    """Compare non-bonus activity in the 28 days before and after each type of win-back bonus.

    Only bonuses with a complete 28-day follow-up period are included. Range windows over each
    customer's daily counts avoid a join between bonuses and transactions.
    """
    is_bonus = col("product_id").isNotNull()
    day = col("created_day")
    customer_window = Window.partitionBy("customer_id").orderBy(unix_date(day))
    pre_window = customer_window.rangeBetween(-RECENT_DAYS, -1)
    post_window = customer_window.rangeBetween(1, RECENT_DAYS)
    non_bonus_count = when(~is_bonus, col("transactions"))
    bonuses_df = (
        aggregate_daily_activity_by_bonus(open_source(spark, source), as_of.date())
        .withColumn(
            "ever_offered", bool_or(is_bonus).over(Window.partitionBy("customer_id"))
        )
        .filter("ever_offered")
        .withColumns(
            {
                "before": F.sum(non_bonus_count).over(pre_window),
                "after": F.sum(non_bonus_count).over(post_window),
                "wait": datediff(F.min(when(~is_bonus, day)).over(post_window), day),
            }
        )
        .filter(is_bonus & (day <= as_of.date() - timedelta(days=RECENT_DAYS)))
    )
    bonus_count = col("transactions")
    response_count = sum_where(col("wait").isNotNull(), bonus_count)
    return bonuses_df.groupBy("product_id").agg(
        F.sum(bonus_count).alias("bonuses"),
        sum_or_zero(bonus_count * col("before")).alias("tx_before"),
        sum_or_zero(bonus_count * col("after")).alias("tx_after"),
        response_count.alias("responded"),
        (response_count / F.sum(bonus_count)).alias("response_rate"),
        try_divide(F.sum(bonus_count * col("wait")), response_count).alias(
            "mean_days_to_return"
        ),
    )


def get_winback_products(tables: Source) -> DataFrame:
    """Return the win-back bonus products in the catalogue."""
    return tables.products.filter(col("category") == WINBACK_CATEGORY)


def aggregate_daily_activity_by_bonus(tables: Source, last_date: date) -> DataFrame:
    """Aggregate transaction counts and points earned by customer, day and bonus product.

    ``product_id`` is null for transactions without a win-back bonus.
    """
    bonus_lines_df = (
        filter_lines_by_products(get_winback_products(tables), tables.lines)
        .drop("line_id")
        .distinct()
    )
    return (
        filter_by_date(filter_identified(tables.transactions), last=last_date)
        .join(bonus_lines_df, "transaction_id", "left")
        .groupBy("customer_id", "created_day", "product_id")
        .agg(
            count("*").alias("transactions"), F.sum(points_earned()).alias("points_in")
        )
    )
