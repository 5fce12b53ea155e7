"""Detect accounts with bot-like bursts of transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, floor, sequence

from pointsmith.functions.measures import points_earned
from pointsmith.functions.timestamps import SECONDS_PER_DAY, from_epoch_seconds
from pointsmith.operators.ranking import most_frequent
from pointsmith.sources.tables import Location, open_source
from pointsmith.sources.transactions import filter_identified, filter_timestamped

_LOOKBACK_SECONDS = 59


def burst_accounts(
    spark: SparkSession, source: Location, *, min_load: int = 10
) -> DataFrame:
    """Flag customers with at least ``min_load`` transactions within one minute.

    A transaction's load is the customer's transaction count in that second and the preceding 59.
    The log is pre-aggregated per second, and the sliding window is partitioned by customer and day
    to bound partition size. Each day's last minute is replicated into the next day's partition so
    that windows can span midnight.
    """
    second = col("second")
    event_day = floor(second / SECONDS_PER_DAY)
    partition_days = sequence(
        event_day, floor((second + _LOOKBACK_SECONDS) / SECONDS_PER_DAY)
    )
    daily_window = Window.partitionBy("customer_id", "day").orderBy(second)
    sliding_window = daily_window.rangeBetween(-_LOOKBACK_SECONDS, 0)
    return (
        filter_timestamped(filter_identified(open_source(spark, source).transactions))
        .groupBy("customer_id", second)
        .agg(
            count("*").alias("transactions"), F.sum(points_earned()).alias("points_in")
        )
        .withColumn("day", explode(partition_days))
        .withColumn("load", F.sum("transactions").over(sliding_window))
        .filter((col("day") == event_day) & (col("load") >= min_load))
        .groupBy("customer_id")
        .agg(
            F.max("load").alias("peak_load"),
            from_epoch_seconds(most_frequent("load", ["second"], "second")).alias(
                "peak_at"
            ),
            F.sum("transactions").alias("burst_transactions"),
            F.sum("points_in").alias("burst_points"),
        )
    )
