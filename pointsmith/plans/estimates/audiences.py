"""Approximate distinct customer counts using theta sketches.

A sketch retains the smallest hashes of its input IDs. It is exact until it reaches capacity, is
unaffected by row order or duplicates, and supports union and intersection.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    date_add,
    explode,
    least,
    lit,
    sequence,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
)

from pointsmith.clock import MAX_WINDOW_DAYS, PERIOD_END, PERIOD_START, WINDOW_DAYS
from pointsmith.operators.calendars import build_date_spine
from pointsmith.operators.products import with_products
from pointsmith.sources.store import publish
from pointsmith.sources.tables import Location, open_source
from pointsmith.sources.transactions import filter_by_date, filter_identified

# 2**14 hashes: at most 128 KiB per sketch, for a standard error of 0.8%.
_SKETCH_BITS = 14


def approx_active_customers(
    spark: SparkSession,
    source: Location,
    *,
    output_dir: str | None = None,
    first_date: date = PERIOD_START,
    as_of: datetime = PERIOD_END,
) -> DataFrame:
    """Publish daily sketches and use them to estimate active customers per trailing window."""
    lookback_start = first_date - timedelta(days=MAX_WINDOW_DAYS - 1)
    daily_df = (
        filter_by_date(
            filter_identified(open_source(spark, source).transactions),
            lookback_start,
            as_of.date(),
        )
        .groupBy(col("created_day").alias("report_date"))
        .agg(
            count("*").alias("transactions"),
            theta_sketch_agg("customer_id", _SKETCH_BITS).alias("customers"),
        )
    )
    published_df = publish(daily_df, output_dir, "daily_customer_sketches")
    return estimate_trailing_windows(
        published_df, first_date, as_of.date(), WINDOW_DAYS
    )


def estimate_trailing_windows(
    daily_df: DataFrame, first_date: date, last_date: date, window_sizes: Sequence[int]
) -> DataFrame:
    """Compute transaction counts and customer estimates per trailing window from daily summaries.

    The summaries are first merged into the largest block, such as a week, that evenly divides
    every window size.
    """
    block_days = math.gcd(*window_sizes)
    estimates_df = (
        _merge_summaries(
            _merge_summaries(daily_df, 1, [block_days]), block_days, window_sizes
        )
        .withColumn("customers_estimate", theta_sketch_estimate("customers"))
        .drop("customers")
    )
    return (
        build_date_spine(daily_df.sparkSession, first_date, last_date, "report_date")
        .withColumn("window_days", _explode_windows(window_sizes))
        .join(estimates_df, ["report_date", "window_days"], "left")
        .fillna(0)
    )


def approx_category_overlap(spark: SparkSession, source: Location) -> DataFrame:
    """Estimate the customer union and intersection sizes for each pair of categories."""
    tables = open_source(spark, source)
    categorised_products_df = tables.products.filter(col("category").isNotNull())
    sketches_df = (
        with_products(
            filter_identified(tables.transactions),
            tables.lines,
            categorised_products_df,
            "inner",
        )
        .groupBy("category")
        .agg(theta_sketch_agg("customer_id", _SKETCH_BITS).alias("sketch"))
    )
    # This unpartitioned window stays small because there is one row per product category.
    preceding_window = Window.orderBy("category").rowsBetween(
        Window.unboundedPreceding, -1
    )
    union_estimate = theta_sketch_estimate(
        theta_union("other.sketch", "sketch", _SKETCH_BITS)
    )
    intersection_estimate = theta_sketch_estimate(
        theta_intersection("other.sketch", "sketch")
    )
    return (
        sketches_df.withColumn(
            "earlier", collect_list(struct("*")).over(preceding_window)
        )
        .withColumn("other", explode("earlier"))
        .select(
            col("other.category").alias("category_a"),
            col("category").alias("category_b"),
            union_estimate.alias("union_estimate"),
            least(intersection_estimate, union_estimate).alias("shared_estimate"),
        )
    )


def _merge_summaries(
    summaries_df: DataFrame, block_days: int, window_sizes: Sequence[int]
) -> DataFrame:
    """Merge summaries of the ``block_days`` ending on each date into longer trailing windows."""
    offsets = sequence(
        lit(0), col("window_days").cast("int") - block_days, lit(block_days)
    )
    return (
        summaries_df.withColumn("window_days", _explode_windows(window_sizes))
        .withColumn("offset", explode(offsets))
        .groupBy(date_add("report_date", "offset").alias("report_date"), "window_days")
        .agg(
            F.sum("transactions").alias("transactions"),
            theta_union_agg("customers", _SKETCH_BITS).alias("customers"),
        )
    )


def _explode_windows(window_sizes: Sequence[int]) -> Column:
    return explode(lit(list(window_sizes)).cast("array<bigint>"))
