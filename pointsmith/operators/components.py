"""Connected components by alternating small-star and large-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations grows logarithmically with component size, even for a long chain, and the
edge count never increases.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from pointsmith.operators.joins import join_lookup
from pointsmith.sources.scratch import materialize


def connected_components(edges_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each ``node`` linked to another node with the smallest node in its ``component``."""
    oriented_df = edges_df.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    graph = materialize(oriented_df.distinct(), "edges")
    steps = cycle((_small_star, _large_star))
    while not _is_star_forest(graph):
        graph = materialize(next(steps)(graph).distinct(), "edges")
    leaves_df = graph.select(col("high").alias("node"), col("low").alias("component"))
    roots_df = leaves_df.select(col("component").alias("node"), "component").distinct()
    return leaves_df.unionByName(roots_df)


def _min_neighbours(graph: DataFrame, node_col: str) -> DataFrame:
    return graph.groupBy(col("high").alias(node_col)).agg(
        F.min(graph["low"]).alias("lowest")
    )


def _small_star(graph: DataFrame) -> DataFrame:
    """Link each node and all its smaller neighbours to the smallest of them."""
    joined_df = join_lookup(
        graph, _min_neighbours(graph, "high"), "high", "inner", spread_by="low"
    )
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined_df.select(new_high.alias("high"), col("lowest").alias("low"))


def _large_star(graph: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to its smallest neighbour."""
    joined_df = join_lookup(
        graph, _min_neighbours(graph, "low"), "low", "left", spread_by="high"
    )
    return joined_df.select("high", coalesce("lowest", "low").alias("low"))


def _is_star_forest(graph: DataFrame) -> bool:
    """Check that every node with an edge to a smaller node has degree one."""
    endpoints_df = graph.select(
        posexplode(array("low", "high")).alias("points_down", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("points_down").alias("points_down"), count("*").alias("edges")
    )
    return degrees_df.filter((col("points_down") == 1) & (col("edges") > 1)).isEmpty()
