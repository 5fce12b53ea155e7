"""Item co-ownership and frequent itemsets, computed from customer baskets.

A customer's basket is a set of catalogue items, so its size is bounded by the catalogue size
regardless of the customer's transaction count.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.fpm import FPGrowth
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    get,
    lit,
    posexplode,
    rint,
    size,
    sort_array,
    when,
)

from pointsmith.functions.programme import is_item
from pointsmith.operators.products import get_product_transactions
from pointsmith.operators.sizing import get_shuffle_partitions
from pointsmith.sources.scratch import materialize
from pointsmith.sources.tables import Location, Source, open_source
from pointsmith.sources.transactions import filter_identified


def item_affinity(
    spark: SparkSession, source: Location, *, min_customers: int = 3
) -> DataFrame:
    """Return ordered pairs of co-owned items with their confidence and lift."""
    tables = open_source(spark, source)
    customers_both = col("customers_both")
    confidence = customers_both / col("customers_a")
    return (
        compute_co_ownership(build_item_baskets(tables, tables.transactions), tables)
        .filter((col("item_a") != col("item_b")) & (customers_both >= min_customers))
        .select(
            "item_a",
            "item_b",
            customers_both,
            "customers_a",
            "customers_b",
            confidence.alias("confidence"),
            (confidence / col("popularity_b")).alias("lift"),
        )
    )


def frequent_item_sets(
    spark: SparkSession,
    source: Location,
    *,
    min_customers: int = 5,
    min_percent: float = 1.0,
) -> DataFrame:
    """Return itemsets of any size that meet both minimum support thresholds."""
    tables = open_source(spark, source)
    baskets = build_item_baskets(tables, tables.transactions)
    basket_count = baskets.count()
    min_count = max(min_customers, math.ceil(basket_count * min_percent / 100))
    # FP-growth takes a fraction and rounds the count up, so subtract 0.5 to avoid rounding errors.
    min_support = min((min_count - 0.5) / max(basket_count, 1), 1.0)
    fp_growth = FPGrowth(
        itemsCol="items",
        minSupport=min_support,
        numPartitions=get_shuffle_partitions(spark),
    )
    return (
        fp_growth.fit(baskets)
        .freqItemsets.filter(col("freq") >= min_count)
        .select(
            sort_array("items").alias("item_ids"),
            size("items").cast("bigint").alias("set_size"),
            col("freq").alias("customers"),
            (col("freq") / basket_count).alias("support"),
        )
    )


def build_item_baskets(
    tables: Source, transactions: DataFrame, **conditions: Column
) -> DataFrame:
    """Collect the distinct game items each customer acquired in ``transactions``.

    Each keyword names an output column holding the items from lines that match its condition.
    Without keywords, all items are collected into an ``items`` column.
    """
    aggregations = (
        collect_set(when(condition, col("product_id"))).alias(name)
        for name, condition in (conditions or {"items": lit(True)}).items()
    )
    item_lines = get_product_transactions(
        tables.products.filter(is_item()), filter_identified(transactions), tables.lines
    )
    return materialize(item_lines.groupBy("customer_id").agg(*aggregations), "baskets")


def compute_co_ownership(baskets: DataFrame, tables: Source) -> DataFrame:
    """For every pair of items with at least one owner each, count the owners of both and of each.

    To avoid exploding baskets into pairs, each is encoded as a sparse indicator vector. An item's
    row in the co-occurrence matrix is the sum of the vectors of the baskets that contain it.
    ``popularity_b`` is the fraction of all baskets that contain ``item_b``.
    """
    catalogue = tables.products.filter(is_item()).select("product_id").collect()
    item_ids = sorted(row.product_id for row in catalogue) or [""]
    encoder = CountVectorizerModel.from_vocabulary(
        item_ids, "items", "indicator", binary=True
    )
    return (
        encoder.transform(baskets)
        .select(explode("items").alias("item_a"), "indicator")
        .groupBy("item_a")
        .agg(
            count("*").alias("customers_a"),
            vector_to_array(Summarizer.sum(col("indicator"))).alias("together"),
        )
        .select("item_a", "customers_a", posexplode("together").alias("index", "both"))
        .select(
            "item_a",
            get(lit(item_ids), "index").alias("item_b"),
            rint("both").cast("bigint").alias("customers_both"),
            "customers_a",
        )
        .withColumn(
            "customers_b", F.max("customers_both").over(Window.partitionBy("item_b"))
        )
        .filter(col("customers_b") > 0)
        .withColumn(
            "popularity_b", col("customers_b") / baskets.select(count("*")).scalar()
        )
    )
