"""Programme volume broken down by source system, product and transaction type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, try_divide

from pointsmith.functions.measures import points_earned, points_spent, sum_or_zero
from pointsmith.operators.products import with_products
from pointsmith.operators.ranking import frequency_sort_order, rank_by_count
from pointsmith.sources.tables import Location, open_source


def source_share(spark: SparkSession, source: Location) -> DataFrame:
    """Report each source system's transaction count and share, without normalising its name."""
    transactions = open_source(spark, source).transactions
    counts = transactions.groupBy("source_system").agg(count("*").alias("transactions"))
    total = transactions.select(count("*")).scalar()
    return counts.withColumn("share", col("transactions") / total)


def category_share(spark: SparkSession, source: Location) -> DataFrame:
    """Count uses and distinct customers for each product category, with its share of all uses.

    Transactions without lines and lines with an unknown product fall into the null category.
    """
    tables = open_source(spark, source)
    category_counts = (
        with_products(tables.transactions, tables.lines, tables.products)
        .groupBy("category")
        .agg(count("*").alias("uses"), count_distinct("customer_id").alias("customers"))
    )
    global_window = Window.partitionBy()
    return category_counts.withColumn(
        "share", col("uses") / F.sum("uses").over(global_window)
    )


def top_products_overall(
    spark: SparkSession, source: Location, *, top: int = 10
) -> DataFrame:
    """List the most-used products with their line counts and distinct transaction counts."""
    tables = open_source(spark, source)
    group_cols = ["product_name", "category"]
    return (
        with_products(tables.transactions, tables.lines, tables.products, "inner")
        .groupBy(*group_cols)
        .agg(
            count("*").alias("uses"),
            count_distinct("transaction_id").alias("transactions"),
        )
        .orderBy(*frequency_sort_order("uses", group_cols))
        .limit(top)
        .select(rank_by_count([], "uses", group_cols).alias("product_rank"), "*")
    )


def redemption_share(spark: SparkSession, source: Location) -> DataFrame:
    """Report redemptions as a share of all transactions, and the ratio of spent to earned points."""
    points = col("points")
    redemption_count = count_if(points < 0)
    earned = sum_or_zero(points_earned())
    spent = sum_or_zero(points_spent())
    return open_source(spark, source).transactions.agg(
        count("*").alias("transactions"),
        count_if(points > 0).alias("credits"),
        redemption_count.alias("redemptions"),
        count_if(points.isNull() | (points == 0)).alias("neutral"),
        try_divide(redemption_count, count("*")).alias("redemption_share"),
        earned.alias("points_in"),
        spent.alias("points_out"),
        try_divide(-spent, earned).alias("spent_ratio"),
    )
