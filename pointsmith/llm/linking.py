"""Shared helpers for similarity joins: tiling long posting lists and assigning component IDs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from pointsmith.operators.joins import join_lookup
from pointsmith.sources.scratch import materialize


def replicate_into_tiles(
    postings: DataFrame, term: str, block_rows: int, *, settled: Column | None = None
) -> DataFrame:
    """Replicate postings so that each pair of a term's nodes is compared in one bounded-size tile.

    Each posting list is hash-partitioned into blocks of about ``block_rows``. Each replica has its
    own ``block`` and the ``low`` and ``high`` blocks that identify its tile. ``settled`` postings
    need no comparison with each other, so a mostly settled list produces few tiles.
    """
    settled = lit(False) if settled is None else settled
    list_sizes = postings.groupBy(term).agg(
        ceil(count_if(~settled) / block_rows).alias("open_blocks"),
        ceil(count_if(settled) / block_rows).alias("settled_blocks"),
        count("*").alias("nodes"),
    )
    lists_with_pairs = materialize(
        list_sizes.filter("open_blocks > 0 AND nodes > 1").drop("nodes"), "lists"
    )
    node_hash = xxhash64("node")
    open_blocks = col("open_blocks")
    block = when(settled, open_blocks + pmod(node_hash, "settled_blocks"))
    n_replicas = open_blocks + when(settled, 0).otherwise(col("settled_blocks"))
    return (
        join_lookup(postings, lists_with_pairs, term, "inner", spread_by="node")
        .withColumn("block", block.otherwise(pmod(node_hash, open_blocks)))
        .withColumn("partner", explode(sequence(lit(0), n_replicas - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .drop("open_blocks", "settled_blocks", "partner")
    )


def with_component_ids(
    members: DataFrame, components: DataFrame, key: str
) -> DataFrame:
    """Add ``component_id``, the smallest key among rows with the same or a connected ``node``.

    A row with a null node is its own component. The ID is null only if all keys in it are null.
    """
    joined = join_lookup(members, components, "node", "left", spread_by=key)
    assigned = materialize(
        joined.withColumn("component", coalesce("component", "node")), "members"
    )
    min_keys = (
        assigned.groupBy("component")
        .agg(F.min(key).alias("component_id"), count("component").alias("members"))
        .filter("members > 1")
        .drop("members")
    )
    labelled = join_lookup(
        assigned, materialize(min_keys, "names"), "component", "left", spread_by=key
    )
    return labelled.withColumn("component_id", coalesce("component_id", key)).drop(
        "component"
    )
