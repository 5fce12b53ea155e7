"""Publish cleaned and enriched transaction tables for downstream consumers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import hour

from pointsmith.clock import PERIOD_END
from pointsmith.functions.calendar import day_period, month_start, weekday_code
from pointsmith.functions.timestamps import age_in_days
from pointsmith.operators.products import with_products
from pointsmith.sources.store import publish
from pointsmith.sources.tables import Location, open_source


def clean_transactions(
    spark: SparkSession,
    source: Location,
    *,
    output_dir: str | None = None,
    as_of: datetime = PERIOD_END,
) -> DataFrame:
    """Publish every transaction with its parsed date and time, age, hour, weekday and day period.

    The stored table is partitioned by ``created_month``, which is null for undated rows.
    """
    cleaned = open_source(spark, source).transactions.select(
        "transaction_id",
        "customer_id",
        "points",
        "created_day",
        "created_at",
        age_in_days("created_day", as_of).alias("age_days"),
        hour("created_at").cast("bigint").alias("hour_of_day"),
        weekday_code("created_at").alias("weekday_code"),
        day_period("created_at").alias("day_period"),
        month_start("created_day").alias("created_month"),
    )
    # Rebalance to avoid small files: with unsorted input, every task would write a file per month.
    rebalanced = cleaned.hint("rebalance", "created_month")
    return publish(rebalanced, output_dir, "clean_transactions", "created_month").drop(
        "created_month"
    )


def enriched_transactions(
    spark: SparkSession, source: Location, *, output_dir: str | None = None
) -> DataFrame:
    """Publish one row per transaction and product line, with the product's name and category."""
    tables = open_source(spark, source)
    enriched = with_products(tables.transactions, tables.lines, tables.products).select(
        "transaction_id",
        "line_id",
        "customer_id",
        "points",
        "created_day",
        "product_id",
        "quantity",
        "product_name",
        "category",
    )
    return publish(enriched, output_dir, "enriched_transactions")
