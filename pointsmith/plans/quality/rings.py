"""Detect rings of accounts that repeatedly transact on the same item in the same second.

An *event* is an (item, second) pair. Two customers are linked if they share events on two dates.
A self-join on event would be quadratic for a large event, and a self-join on customer would be
quadratic for a high-volume account. Each customer-event edge is therefore expanded from its
lower-degree endpoint, as in the four-cycle search of Chiba and Nishizeki (1985):

* if the event has the lower degree, the customer is paired with the event's other customers;
* otherwise the customer joins one *group* for each of their events on another date. All members of
  a group share its two events, so they form a clique whose pairs need not be enumerated.

For any two linked customers and two events that link them, either one is paired with the other at
both events, or both join the group for those events. The result is exact, with no size caps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bit_xor,
    coalesce,
    col,
    count,
    expr,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from pointsmith.functions.programme import is_item
from pointsmith.operators.components import connected_components
from pointsmith.operators.joins import join_lookup
from pointsmith.operators.products import get_product_transactions
from pointsmith.sources.scratch import materialize
from pointsmith.sources.tables import Location, Source, open_source
from pointsmith.sources.transactions import filter_identified, filter_timestamped

# Number of 64-bit words in each block of a clique's membership bitmap.
_WORDS_PER_BLOCK = 8
_BLOCKS_PER_STRIPE = 32


def linked_account_rings(
    spark: SparkSession, source: Location, *, crowd_size: int = 32
) -> DataFrame:
    """Find connected components of linked accounts, which may be operated by a single person.

    Groups larger than ``crowd_size`` are processed as cliques instead of being expanded into pairs.
    Both methods are exact, so the threshold affects performance but not the result.
    """
    customer_events = _get_shared_attendances(open_source(spark, source))
    groups = _build_groups(customer_events)
    is_large_group = col("group_size") > crowd_size
    pairs = _symmetrize_pairs(
        _find_recurring_pairs(customer_events).unionByName(
            _pairs_in(groups.filter(~is_large_group))
        )
    )
    pairs = materialize(pairs, "linked-pairs")

    cliques = groups.filter(is_large_group)
    if cliques.isEmpty():
        edges = pairs
        link_counts = pairs.groupBy("customer_id").agg(count("*").alias("links"))
    else:
        edges = pairs.unionByName(
            cliques.select("customer_id", col("founder").alias("other_id"))
        )
        link_counts = _count_links_with_cliques(pairs, cliques)

    members = connected_components(edges, "customer_id", "other_id").toDF(
        "customer_id", "ring_id"
    )
    ring_sizes = members.groupBy("ring_id").agg(count("*").alias("ring_size"))
    return (
        join_lookup(members, ring_sizes, "ring_id", "inner", spread_by="customer_id")
        .join(link_counts, "customer_id")
        .select("customer_id", "ring_id", "ring_size", "links")
    )


def _get_shared_attendances(tables: Source) -> DataFrame:
    """Return customer-event edges that could form a link, flagging the lower-degree endpoint."""
    item_transactions = get_product_transactions(
        tables.products.filter(is_item()),
        filter_timestamped(filter_identified(tables.transactions)),
        tables.lines,
    )
    event = struct("created_at", "product_id").alias("event")
    customer_events = materialize(
        item_transactions.select("customer_id", event).distinct(), "attendances"
    )
    event_sizes = customer_events.groupBy("event").agg(count("*").alias("event_size"))
    shared_events = event_sizes.filter(col("event_size") > 1)
    shared_edges = join_lookup(
        customer_events, shared_events, "event", "inner", spread_by="customer_id"
    )
    shared_edges = materialize(shared_edges, "attendances")
    repeat_customers = (
        shared_edges.groupBy("customer_id")
        .agg(
            count("*").alias("events"),
            (F.min(_event_date("event")) < F.max(_event_date("event"))).alias(
                "on_two_dates"
            ),
        )
        .filter("on_two_dates")
    )
    candidate_edges = join_lookup(
        shared_edges, repeat_customers, "customer_id", "inner", spread_by="event"
    )
    event_is_smaller = (col("event_size") <= col("events")).alias("event_is_smaller")
    return materialize(
        candidate_edges.select("customer_id", "event", event_is_smaller), "attendances"
    )


def _find_recurring_pairs(customer_events: DataFrame) -> DataFrame:
    other_customers = customer_events.select(
        "event", col("customer_id").alias("other_id")
    )
    small_event_edges = customer_events.filter("event_is_smaller")
    return (
        join_lookup(
            other_customers, small_event_edges, "event", "inner", spread_by="other_id"
        )
        .groupBy("customer_id", "other_id")
        .agg(
            (F.min(_event_date("event")) < F.max(_event_date("event"))).alias(
                "on_two_dates"
            )
        )
        .filter("on_two_dates")
        .select("customer_id", "other_id")
    )


def _build_groups(customer_events: DataFrame) -> DataFrame:
    """Return the members of each ``group`` of two or more, with its size and lowest customer id."""
    other_events = customer_events.select("customer_id", col("event").alias("other"))
    group_key = array(least("event", "other"), greatest("event", "other"))
    large_event_edges = customer_events.filter(~col("event_is_smaller"))
    members = materialize(
        join_lookup(
            other_events, large_event_edges, "customer_id", "inner", spread_by="other"
        )
        .filter(_event_date("event") != _event_date("other"))
        .select("customer_id", group_key.alias("group"))
        .distinct(),
        "groups",
    )
    group_stats = (
        members.groupBy("group")
        .agg(count("*").alias("group_size"), F.min("customer_id").alias("founder"))
        .filter(col("group_size") > 1)
    )
    members_with_stats = join_lookup(
        members, group_stats, "group", "inner", spread_by="customer_id"
    )
    return materialize(members_with_stats, "groups")


def _pairs_in(small_groups: DataFrame) -> DataFrame:
    other_members = small_groups.select("group", col("customer_id").alias("other_id"))
    return small_groups.join(other_members, "group").select("customer_id", "other_id")


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    customer_id = col("customer_id")
    other_id = col("other_id")
    reversed_pair = struct(other_id.alias("customer_id"), customer_id.alias("other_id"))
    both_directions = inline(array(struct(customer_id, other_id), reversed_pair))
    return pairs.filter(customer_id != other_id).select(both_directions).distinct()


def _count_links_with_cliques(pairs: DataFrame, cliques: DataFrame) -> DataFrame:
    """Count each customer's distinct neighbours across their cliques and explicit pairs.

    Customers with identical clique memberships share a 128-bit fingerprint (``kind``). Each
    customer has a bit position (``seat``), and each clique is a membership bitmap split into
    blocks. A fingerprint's neighbours are the union of its cliques' bitmaps, so pairs within a
    clique are never materialized as rows.
    """
    fingerprint_parts = (
        bit_xor(xxhash64(lit(part), "group")).alias(part) for part in ("high", "low")
    )
    # Assign bit positions by clique and fingerprint so each clique occupies a few dense blocks.
    indexed_customers = (
        cliques.groupBy("customer_id")
        .agg(
            struct(*fingerprint_parts).alias("kind"), F.min("founder").alias("founder")
        )
        .orderBy("founder", "kind")
        .select("customer_id", "kind", monotonically_increasing_id().alias("seat"))
    )
    bit_positions = materialize(indexed_customers, "seats").withColumn(
        "block", expr(f"seat DIV {64 * _WORDS_PER_BLOCK}")
    )
    neighbour_bitmaps = materialize(
        _build_neighbour_bitmaps(cliques, bit_positions), "reach"
    )

    bit_count = sum(
        F.bit_count(col("bitmap")[word]) for word in range(_WORDS_PER_BLOCK)
    )
    neighbour_counts = neighbour_bitmaps.groupBy("kind").agg(
        (F.sum(bit_count) - 1).alias("links")
    )
    clique_links = join_lookup(
        bit_positions, neighbour_counts, "kind", "inner", spread_by="customer_id"
    )
    non_clique_links = _get_links_outside_cliques(
        pairs, bit_positions, neighbour_bitmaps
    )
    all_links = clique_links.select("customer_id", "links").union(non_clique_links)
    return all_links.groupBy("customer_id").agg(F.sum("links").alias("links"))


def _build_neighbour_bitmaps(cliques: DataFrame, bit_positions: DataFrame) -> DataFrame:
    """Build the ``bitmap`` of clique neighbours for each fingerprint (``kind``) and ``block``.

    Each clique is split two ways: its blocks are grouped into stripes and its fingerprints salted.
    """
    words = range(_WORDS_PER_BLOCK)
    member_bits = (
        bit_or(when(_bitmap_word_index() == w, _bitmap_bit_mask()).otherwise(0))
        for w in words
    )
    stripe = struct("group", expr(f"block DIV {_BLOCKS_PER_STRIPE} AS number"))
    bitmaps = materialize(
        join_lookup(cliques, bit_positions, "customer_id", "inner", spread_by="group")
        .groupBy(stripe.alias("stripe"), "block")
        .agg(array(*member_bits).alias("bitmap")),
        "bitmaps",
    )
    representatives = bit_positions.groupBy("kind").agg(
        F.min("customer_id").alias("customer_id")
    )
    memberships = join_lookup(
        cliques, representatives, "customer_id", "inner", spread_by="group"
    )
    stripes = bitmaps.select("stripe.group", "stripe").distinct()
    fingerprint_stripes = join_lookup(
        memberships, stripes, "group", "inner", spread_by="kind"
    ).select("kind", "stripe")
    bitmap_union = array(*(bit_or(col("bitmap")[word]) for word in words))
    return (
        join_lookup(
            materialize(fingerprint_stripes, "visits"),
            bitmaps,
            "stripe",
            "inner",
            spread_by="kind",
        )
        .groupBy("kind", "block")
        .agg(bitmap_union.alias("bitmap"))
    )


def _get_links_outside_cliques(
    pairs: DataFrame, bit_positions: DataFrame, neighbour_bitmaps: DataFrame
) -> DataFrame:
    """Return one link for each row of ``pairs`` whose customers have no clique in common."""
    fingerprints = bit_positions.select("customer_id", "kind")
    other_positions = bit_positions.select(
        col("customer_id").alias("other_id"), "seat", "block"
    )
    pairs = join_lookup(
        pairs, fingerprints, "customer_id", "left", spread_by="other_id"
    )
    pairs = join_lookup(
        pairs, other_positions, "other_id", "left", spread_by="customer_id"
    )
    bitmap_key = struct("kind", "block").alias("place")
    pair = struct("customer_id", "other_id").alias("pair")
    keyed_pairs = pairs.select("customer_id", "seat", bitmap_key, pair)
    pairs_with_bitmaps = join_lookup(
        keyed_pairs,
        neighbour_bitmaps.select(bitmap_key, "bitmap"),
        "place",
        "left",
        spread_by="pair",
    )
    neighbour_bit = col("bitmap")[_bitmap_word_index()].bitwiseAND(_bitmap_bit_mask())
    return pairs_with_bitmaps.filter(coalesce(neighbour_bit, lit(0)) == 0).select(
        "customer_id", lit(1)
    )


def _bitmap_word_index() -> Column:
    return expr(f"int(seat DIV 64 % {_WORDS_PER_BLOCK})")


def _bitmap_bit_mask() -> Column:
    return expr("shiftleft(1L, int(seat % 64))")


def _event_date(event_col: str) -> Column:
    return col(f"{event_col}.created_at").cast("date")
