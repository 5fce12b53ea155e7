"""Standalone subsets of the profile, and the full rankings behind its most-frequent values."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from pointsmith.clock import PERIOD_END, RECENT_DAYS, WINDOWS, window_start
from pointsmith.functions.calendar import day_period, weekday_code
from pointsmith.functions.programme import PLATFORM_FLAGS
from pointsmith.functions.timestamps import age_in_days, parse_timestamp
from pointsmith.operators.products import with_products
from pointsmith.operators.ranking import most_frequent, rank_by_count
from pointsmith.plans.profile.facts import activity_measures, build_usage_facts
from pointsmith.plans.profile.metrics import (
    engagement_ratio,
    summary_metrics,
    windowed_sums,
)
from pointsmith.sources.tables import Location, Source, open_source
from pointsmith.sources.transactions import filter_by_date, filter_identified


def customer_summary(
    spark: SparkSession, source: Location, *, as_of: datetime = PERIOD_END
) -> DataFrame:
    """Return each customer's counts, recency, points and engagement from transactions alone.

    These match the profile's metrics but need only one scan and no join to product lines.
    """
    transactions = open_source(spark, source).transactions
    age = age_in_days("created_day", as_of).alias("age_days")
    facts = transactions.select("customer_id", age, *activity_measures())
    return (
        facts.groupBy("customer_id")
        .agg(*summary_metrics())
        .select("*", engagement_ratio())
    )


def customer_attributes(
    spark: SparkSession, source: Location, *, as_of: datetime = PERIOD_END
) -> DataFrame:
    """Return each registered customer's registration time, tenure and platform flags."""
    return open_source(spark, source).customers.select(
        "customer_id",
        "registered_day",
        parse_timestamp("created_text").alias("registered_at"),
        age_in_days("registered_day", as_of).alias("tenure_days"),
        *(coalesce(flag, lit(0)).alias(flag) for flag in PLATFORM_FLAGS),
    )


def product_usage_ranks(
    spark: SparkSession, source: Location, *, as_of: datetime = PERIOD_END
) -> DataFrame:
    """Count and rank every product that a customer has used, in each of the five windows."""
    product_cols = ["product_name", "category"]
    ranks = {
        f"rank_{window}": rank_by_count(["customer_id"], f"uses_{window}", product_cols)
        for window in WINDOWS
    }
    return aggregate_product_usage(
        open_source(spark, source), as_of, product_cols
    ).withColumns(ranks)


def customer_top_products(
    spark: SparkSession, source: Location, *, as_of: datetime = PERIOD_END
) -> DataFrame:
    """Return each customer's most-used product name per window, with its share of their lines.

    Unlike the profile, this omits windows in which the customer had no activity.
    """
    name_col = "product_name"
    return (
        filter_identified(
            aggregate_product_usage(open_source(spark, source), as_of, [name_col])
        )
        .withColumnsRenamed({f"uses_{window}": window for window in WINDOWS})
        .unpivot(["customer_id", name_col], list(WINDOWS), "window_name", "uses")
        .filter(col("uses") > 0)
        .groupBy("customer_id", "window_name")
        .agg(
            most_frequent("uses", [name_col], name_col).alias(name_col),
            F.max("uses").alias("uses"),
            (F.max("uses") / F.sum("uses")).alias("share"),
        )
    )


def weekday_activity_ranks(
    spark: SparkSession, source: Location, *, as_of: datetime = PERIOD_END
) -> DataFrame:
    """Rank each customer's weekdays by transaction count over the last 28 days."""
    transactions = open_source(spark, source).transactions
    return _rank_recent_activity(
        transactions, as_of, "weekday_code", weekday_code("created_at")
    )


def period_activity_ranks(
    spark: SparkSession, source: Location, *, as_of: datetime = PERIOD_END
) -> DataFrame:
    """Rank each customer's periods of the day by transaction count over the last 28 days."""
    transactions = open_source(spark, source).transactions
    return _rank_recent_activity(
        transactions, as_of, "day_period", day_period("created_at")
    )


def top_product_reliability(
    spark: SparkSession, source: Location, *, as_of: datetime = PERIOD_END
) -> DataFrame:
    """Count customers per window by how reliable their top product is.

    A customer gets the first status that applies: ``idle`` if they have no activity in the window,
    ``tied`` if several products rank first, ``nameless`` if the top product name is null, and
    ``clear_winner`` otherwise.
    """
    usage = filter_identified(
        aggregate_product_usage(open_source(spark, source), as_of, ["product_name"])
    )
    by_customer = Window.partitionBy("customer_id")
    max_uses = {
        f"most_{window}": F.max(f"uses_{window}").over(by_customer)
        for window in WINDOWS
    }

    def classify_top_product(window: str) -> Column:
        is_top = col(f"uses_{window}") == col(f"most_{window}")
        return (
            when(F.max(f"uses_{window}") == 0, "idle")
            .when(count_if(is_top) > 1, "tied")
            .when(bool_or(is_top & col("product_name").isNull()), "nameless")
            .otherwise("clear_winner")
            .alias(window)
        )

    def count_by_status(window: str) -> Column:
        statuses = ("idle", "tied", "nameless", "clear_winner")
        return struct(
            lit(window).alias("window_name"),
            count("*").alias("customers"),
            *(count_if(col(window) == status).alias(status) for status in statuses),
        )

    return (
        usage.withColumns(max_uses)
        .groupBy("customer_id")
        .agg(*map(classify_top_product, WINDOWS))
        .agg(array(*map(count_by_status, WINDOWS)).alias("windows"))
        .select(inline("windows"))
    )


def aggregate_product_usage(
    tables: Source, as_of: datetime, product_cols: Sequence[str]
) -> DataFrame:
    """Count lines per customer and product in each window.

    The number of rows per customer is bounded by the size of the product catalogue.
    """
    return (
        build_usage_facts(
            with_products(tables.transactions, tables.lines, tables.products)
        )
        .withColumn("age_days", age_in_days("created_day", as_of))
        .groupBy("customer_id", *product_cols)
        .agg(*windowed_sums("uses", "uses"))
    )


def _rank_recent_activity(
    transactions: DataFrame, as_of: datetime, key_name: str, key_expr: Column
) -> DataFrame:
    return (
        filter_by_date(transactions, first=window_start(as_of, RECENT_DAYS))
        .groupBy("customer_id", key_expr.alias(key_name))
        .agg(count("*").alias("transactions"))
        .withColumn(
            "activity_rank", rank_by_count(["customer_id"], "transactions", [key_name])
        )
    )
