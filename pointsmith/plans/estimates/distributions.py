"""Approximate customer activity distributions: percentiles and heavy hitters."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    get,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
)

from pointsmith.clock import PERIOD_END
from pointsmith.functions.calendar import month_start
from pointsmith.plans.profile.details import customer_summary
from pointsmith.sources.tables import Location, open_source
from pointsmith.sources.transactions import filter_by_date, filter_identified

METRICS = (
    "tx_life",
    "tx_d28",
    "days_since_last",
    "points_balance",
    "engagement_d28_life",
)
PERCENTILES = (10, 25, 50, 75, 90, 99)

# The maximum rank error of a percentile is the customer count divided by this value.
_RANK_ACCURACY = 10_000

# This sketch size keeps the count error under 0.1% of a month's transactions. A 0.75% threshold
# therefore reports every account with a share of at least 1% and none with less than 0.5%.
_SKETCH_COUNTERS = 4096
_MIN_REPORTED_SHARE = 0.0075
_MAX_HEAVY_HITTERS = 200


def approx_profile_quantiles(
    spark: SparkSession, source: Location, *, as_of: datetime = PERIOD_END
) -> DataFrame:
    """Estimate percentiles of the main profile metrics for use as segment thresholds."""
    fractions = [percentile / 100 for percentile in PERCENTILES]
    summaries = (
        struct(
            lit(metric).alias("metric"),
            count(metric).alias("customers"),
            percentile_approx(metric, fractions, _RANK_ACCURACY).alias("values"),
        )
        for metric in METRICS
    )
    percentiles = lit(list(PERCENTILES)).cast("array<bigint>")
    return (
        filter_identified(customer_summary(spark, source, as_of=as_of))
        .agg(array(*summaries).alias("summaries"))
        .select(inline("summaries"))
        .select("*", posexplode(percentiles).alias("index", "percentile"))
        .select(
            "metric",
            "percentile",
            "customers",
            get("values", "index").alias("estimate"),
        )
    )


def approx_heavy_customers(spark: SparkSession, source: Location) -> DataFrame:
    """Find accounts with at least 1% of a month's transactions, using a top-k sketch."""
    heavy_hitters = call_function(
        "approx_top_k",
        col("customer_id"),
        lit(_MAX_HEAVY_HITTERS),
        lit(_SKETCH_COUNTERS),
    )
    return (
        filter_by_date(filter_identified(open_source(spark, source).transactions))
        .groupBy(month_start("created_day").alias("month_start"))
        .agg(count("*").alias("month_transactions"), heavy_hitters.alias("leaders"))
        .select("*", inline("leaders").alias("customer_id", "tx_estimate"))
        .filter(col("tx_estimate") >= col("month_transactions") * _MIN_REPORTED_SHARE)
        .select("month_start", "customer_id", "month_transactions", "tx_estimate")
    )
