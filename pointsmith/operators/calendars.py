"""Date spines and calendar-grain windows, whose size is independent of transaction volume."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, date_add, lit


def build_date_spine(
    spark: SparkSession, start: date, end: date, output_col: str
) -> DataFrame:
    """Return one row per date from ``start`` to ``end``, inclusive."""
    offsets_df = spark.range(max((end - start).days + 1, 0), numPartitions=1)
    return offsets_df.select(
        date_add(lit(start), col("id").cast("int")).alias(output_col)
    )


def build_month_spine(
    spark: SparkSession, start: date, end: date, output_col: str
) -> DataFrame:
    """Return the first day of each month, from the month of ``start`` through that of ``end``."""
    num_months = (end.year - start.year) * 12 + end.month - start.month + 1
    offsets_df = spark.range(max(num_months, 0), numPartitions=1)
    first_month = lit(start.replace(day=1))
    return offsets_df.select(
        add_months(first_month, col("id").cast("int")).alias(output_col)
    )


def cumulative_total(value: Column | str, period_col: str) -> Column:
    """Return a running total. It runs in one partition, so it expects one row per date or month."""
    window = Window.orderBy(period_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return F.sum(value).over(window)
