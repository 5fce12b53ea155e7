"""The two kinds of additive facts that every profile is computed from.

*Activity* facts count transactions and points by customer, day, weekday and period. *Usage* facts
count product lines by customer, day and product. Because both are additive, the same profile code
runs on raw transactions, on daily rollups, and on rollups corrected by negative facts.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from pointsmith.functions.calendar import day_period, weekday_code
from pointsmith.functions.measures import points_earned, points_spent

# ``scored`` counts transactions with non-null points, to distinguish zero and null balances.
ACTIVITY_MEASURES = ("transactions", "scored", "points_in", "points_out")


def activity_measures(sign: Column | None = None) -> list[Column]:
    """Return the per-transaction :data:`ACTIVITY_MEASURES`, multiplied by ``sign`` if given."""
    values = (lit(1), col("points").isNotNull(), points_earned(), points_spent())
    bigint_values = (value.cast("bigint") for value in values)
    return [
        (value if sign is None else value * sign).alias(name)
        for name, value in zip(ACTIVITY_MEASURES, bigint_values)
    ]


def build_activity_facts(
    transactions: DataFrame, recent_start: date, sign: Column | None = None
) -> DataFrame:
    """Build one activity fact per transaction.

    Weekday and period are only needed from ``recent_start``, so earlier timestamps are not parsed.
    """
    is_recent = col("created_text") >= recent_start.isoformat()
    return transactions.withColumn(
        "created_at", when(is_recent, col("created_at"))
    ).select(
        "customer_id",
        "created_day",
        weekday_code("created_at").alias("weekday_code"),
        day_period("created_at").alias("day_period"),
        *activity_measures(sign),
    )


def build_usage_facts(product_rows: DataFrame) -> DataFrame:
    """Build one usage fact per row of transactions joined to their lines and products."""
    return product_rows.select(
        "customer_id", "created_day", "product_name", "category", lit(1).alias("uses")
    )
