"""Item recommendations using item-based collaborative filtering."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)

from pointsmith.clock import PERIOD_END
from pointsmith.operators.products import join_catalogue
from pointsmith.operators.ranking import rank_by_count
from pointsmith.plans.items.baskets import compute_co_ownership, build_item_baskets
from pointsmith.sources.store import open_store
from pointsmith.sources.tables import Location, open_source
from pointsmith.sources.transactions import filter_by_date


def item_recommendations(
    spark: SparkSession,
    source: Location,
    *,
    output_dir: str | None = None,
    as_of: datetime = PERIOD_END,
    holdout_days: int = 91,
    top: int = 5,
) -> DataFrame:
    """Recommend items to each customer who owns any, and count hits in the holdout period.

    The model holds the conditional probability of owning one item given another, smoothed towards
    the item's popularity when data is sparse. It is saved with the recommendations and hit count.
    If ``holdout_days`` is 0, the model is trained on all data up to the as-of date.
    """
    tables = open_source(spark, source)
    cutoff_date = as_of.date() - timedelta(days=holdout_days)
    is_training = col("created_day") <= cutoff_date
    transactions = filter_by_date(tables.transactions, last=as_of.date())
    baskets = build_item_baskets(
        tables, transactions, items=is_training, held_out=~is_training
    )
    baskets = baskets.filter(size("items") > 0)
    probability = (col("customers_both") + col("popularity_b")) / (
        col("customers_a") + 1
    )
    model = compute_co_ownership(baskets, tables).select(
        "item_a", "item_b", probability.alias("chance")
    )

    store = open_store(spark, output_dir, "item_recommendations")
    with store.commit(cut_off=cutoff_date.isoformat()) as commit:
        commit.replace("model", model)
        commit.replace("recommendations", recommend(baskets, commit.read("model"), top))
        outcomes = commit.read("recommendations").join(baskets, "customer_id")
        hits = count_if(array_contains("held_out", col("product_id"))).alias("hits")
        commit.replace("metrics", outcomes.agg(count("*").alias("recommended"), hits))
    return store.read("recommendations")


def recommend(baskets: DataFrame, model: DataFrame, top: int) -> DataFrame:
    """Return each customer's top unowned items, scored by mean probability over their basket."""
    item_ids = sorted(row.item_b for row in model.select("item_b").distinct().collect())
    probabilities_by_item = sort_array(collect_list(struct("item_b", "chance")))[
        "chance"
    ]
    item_vectors = model.groupBy(col("item_a").alias("product_id")).agg(
        array_to_vector(probabilities_by_item).alias("chances")
    )
    owned_items = baskets.select("customer_id", explode("items").alias("product_id"))
    return (
        join_catalogue(owned_items, item_vectors, "inner", spread_by="customer_id")
        .groupBy("customer_id")
        .agg(
            collect_list("product_id").alias("owned"),
            vector_to_array(Summarizer.mean(col("chances"))).alias("scores"),
        )
        .select("customer_id", "owned", posexplode("scores").alias("index", "score"))
        .withColumn("product_id", get(lit(item_ids).cast("array<string>"), "index"))
        .filter(~array_contains("owned", col("product_id")))
        # Reduce precision so floating-point error from summation order does not break ties.
        .withColumn("score", col("score").cast("float").cast("double"))
        .withColumn(
            "item_rank", rank_by_count(["customer_id"], "score", ["product_id"])
        )
        .filter(col("item_rank") <= top)
        .select("customer_id", "item_rank", "product_id", "score")
    )
