"""Gaps-and-islands grouping of events into runs, such as sessions, streaks and activity periods.

Event times are integers, such as seconds or days. A span is a row with a key, its ``first`` and
``last`` event time, and any additive measures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, when

from pointsmith.functions.measures import sum_columns


def build_partial_spans(
    events: DataFrame, /, key: str, event_time: Column, gap: int, **measures: Column
) -> DataFrame:
    """Pre-aggregate events to one span per key and time bucket of width ``gap + 1``.

    Events in the same bucket always belong to the same run. Aggregating them before the shuffle
    bounds a key's row count by the time range it covers, regardless of its event count.
    """
    return (
        events.groupBy(key, floor(event_time / (gap + 1)).alias("_stretch"))
        .agg(
            F.min(event_time).alias("first"),
            F.max(event_time).alias("last"),
            *(F.sum(value).alias(name) for name, value in measures.items()),
        )
        .drop("_stretch")
    )


def assign_run_ids(spans_df: DataFrame, key: str, gap: int) -> DataFrame:
    """Add a ``run`` ID shared by consecutive spans that overlap or are at most ``gap`` apart."""
    window = Window.partitionBy(key).orderBy("first", "last")
    previous_max_end = F.max("last").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_run_flag = when(col("first") - previous_max_end <= gap, 0).otherwise(1)
    numbered_df = spans_df.withColumn("_opens", new_run_flag).withColumn(
        "run", F.sum("_opens").over(window)
    )
    return numbered_df.drop("_opens")


def sessionize_events(
    events: DataFrame, /, key: str, event_time: Column, gap: int, **measures: Column
) -> DataFrame:
    """Return one span per key and session, where inactivity longer than ``gap`` ends a session."""
    return (
        assign_run_ids(
            build_partial_spans(events, key, event_time, gap, **measures), key, gap
        )
        .groupBy(key, "run")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            *sum_columns(*measures),
        )
        .drop("run")
    )
