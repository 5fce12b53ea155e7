"""Tests that skew-aware operators match their standard equivalents and distribute rows evenly."""

from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, lit, pmod, spark_partition_id, when

from pointsmith.operators import kdtree, products, slices
from pointsmith.operators.components import connected_components
from pointsmith.operators.histogram import cumulative_histogram
from pointsmith.operators.joins import join_details, join_lookup
from pointsmith.operators.neighbours import find_nearest_neighbours
from pointsmith.operators.spans import sessionize_events
from tests.builders import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_if_large")

ROWS = 6000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where key 0 has half the rows, most with a tied or null `moment`."""
    row_id = col("id")
    hash_bucket = pmod(F.hash("id"), 50)
    return spark.range(ROWS).select(
        row_id,
        when(row_id % 2 == 0, 0).otherwise(row_id % 301).alias("key"),
        when(row_id % 3 == 0, 5).when(row_id % 3 == 1, hash_bucket).alias("moment"),
        (pmod(F.hash(row_id, row_id), 21) - 10).alias("value"),
    )


def test_sliced_calculations_match_native_window_functions(skewed):
    value, order_by = col("value"), ["moment", "id"]
    sparse_value = when(col("id") % 997 == 0, col("id"))
    window = Window.partitionBy("key").orderBy(*order_by)
    pairs = {
        "sum": (slices.running_sum(value), F.sum(value).over(window)),
        "total": (
            slices.total_sum(value),
            F.sum(value).over(Window.partitionBy("key")),
        ),
        "min": (slices.running_min(sparse_value), F.min(sparse_value).over(window)),
        "max": (slices.running_max(sparse_value), F.max(sparse_value).over(window)),
        "previous": (slices.previous_value(value), lag(value).over(window)),
        "next": (slices.next_value(value), lead(value).over(window)),
    }
    calculations = {name: pair[0] for name, pair in pairs.items()}
    result_df = slices.over_keys(skewed, "key", order_by, **calculations)
    expected_df = skewed.withColumns({name: pair[1] for name, pair in pairs.items()})
    assert collect_sorted_rows(result_df, *expected_df.columns) == collect_sorted_rows(
        expected_df
    )


def test_only_skewed_keys_are_split_and_slices_are_balanced(skewed):
    sliced_df = slices.split_skewed_keys(skewed, "key", ["moment", "id"])
    slice_sizes = collect_sorted_rows(
        sliced_df.groupBy("key", slices.SLICE_COLUMN).count()
    )
    assert max(size for _, _, size in slice_sizes) < ROWS / 16
    assert {key for key, slice_id, _ in slice_sizes if slice_id is not None} == {0}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("heavy_key", [0, 1000, None], ids=["known", "unknown", "null"])
def test_salted_lookup_join_matches_unsalted_join(spark, skewed, how, heavy_key):
    fact_df = skewed.withColumn(
        "key", when(col("key") == 0, heavy_key).otherwise(col("key"))
    )
    lookup_df = spark.range(200).selectExpr("id AS key", "string(id) AS name")
    result_df = join_lookup(fact_df, lookup_df, "key", how, spread_by="id")
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        fact_df.join(lookup_df, "key", how), *result_df.columns
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    "spread_by", ["id", "key"], ids=["all-salts-used", "salts-left-empty"]
)
def test_salted_detail_join_matches_unsalted_join(spark, skewed, how, spread_by):
    parent_df = spark.range(0, 400, 2).select(col("id").alias("key"))
    result_df = join_details(parent_df, skewed, "key", how, spread_by=spread_by)
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        parent_df.join(skewed, "key", how), *result_df.columns
    )


def test_salting_distributes_skewed_key_across_partitions(spark, skewed):
    joined_df = join_details(
        spark.range(301).toDF("key"), skewed, "key", "left", spread_by="id"
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        partition_sizes = Counter(
            row[0] for row in joined_df.select(spark_partition_id()).collect()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(partition_sizes.values()) < ROWS / 4


def test_catalogue_above_size_threshold_is_not_broadcast(
    spark, skewed, monkeypatch, capsys
):
    lines_df = skewed.withColumnRenamed("key", "product_id")
    catalogue_df = spark.range(200).toDF("product_id")
    expected = collect_sorted_rows(
        products.join_catalogue(lines_df, catalogue_df, "left", spread_by="id")
    )
    monkeypatch.setattr(products, "MAX_BROADCAST_CATALOGUE_BYTES", 10)
    joined_df = products.join_catalogue(lines_df, catalogue_df, "left", spread_by="id")
    joined_df.explain()
    assert "SortMergeJoin" in capsys.readouterr().out
    assert collect_sorted_rows(joined_df) == expected


def test_histogram_ranks_values_of_any_sign_and_magnitude(spark):
    values = [-(2**40), -65_537, -1, -1, 0, 65_535, 65_536, 65_536, 2**62]
    rows = [("a", value) for value in values] + [("a", None), (None, 1), ("b", 3)]
    histogram_df = cumulative_histogram(
        spark.createDataFrame(rows, "g string, v bigint"), "g", "v"
    )
    expected = [
        (
            "a",
            value,
            values.count(value),
            sum(other <= value for other in values),
            len(values),
        )
        for value in sorted(set(values))
    ]
    assert collect_sorted_rows(histogram_df) == [*expected, ("b", 3, 1, 1, 1)]


def test_sessions_split_only_when_gap_exceeds_threshold(spark):
    timestamps = (-11, -1, 0, 0, 10, 21, 22, 33)
    events_df = spark.createDataFrame([(1, ts) for ts in timestamps], "k int, at int")
    sessions_df = sessionize_events(events_df, "k", col("at"), 10, events=lit(1))
    assert collect_sorted_rows(sessions_df) == [
        (1, -11, 10, 5),
        (1, 21, 22, 2),
        (1, 33, 33, 1),
    ]


def test_connected_components_handles_long_path_star_and_self_loop(spark):
    path_nodes = Random(0).sample(range(200), 200)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((999, n) for n in range(300, 500)),
        (700, 700),
        (601, 600),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges * 2, "a long, b long"), "a", "b"
    )
    assert collect_sorted_rows(components_df) == [
        *((node, 0) for node in range(200)),
        *((node, 300) for node in range(300, 500)),
        *[(600, 600), (601, 600), (999, 300)],
    ]


@settings(max_examples=30, deadline=None)
@given(st.integers(1, 600), st.integers(1, 30), st.integers(0, 2**32 - 1))
def test_kdtree_search_matches_brute_force(size, grid, seed):
    rng = np.random.default_rng(seed)
    points = rng.integers(0, grid, (size, 3)).astype(float)
    queries = rng.random((50, 3)) * grid
    indexes, distances = kdtree.find_k_nearest(points, queries, 6)
    distance_matrix = np.linalg.norm(queries[:, None] - points[None], axis=2)
    assert np.allclose(np.sort(distances), np.sort(distance_matrix)[:, :6])
    assert np.allclose(np.take_along_axis(distance_matrix, indexes, axis=1), distances)
    assert all(len(set(row)) == len(row) for row in indexes)


@pytest.mark.parametrize("size", [1, 3, 900])
def test_nearest_neighbours_match_brute_force_with_duplicate_points(spark, size):
    points = np.random.default_rng(0).normal(size=(size, 3)).round(1) + 0.0
    points[::3] = points[0]
    vectors_df = spark.createDataFrame(
        enumerate(points.tolist()), "id bigint, vector array<double>"
    )
    distance_matrix = np.linalg.norm(points[:, None] - points[None], axis=2)

    neighbours = defaultdict(list)
    for point_id, rank, neighbour_id, distance in collect_sorted_rows(
        find_nearest_neighbours(vectors_df, 5)
    ):
        neighbours[point_id].append(neighbour_id)
        assert distance == pytest.approx(distance_matrix[point_id, neighbour_id])
        assert distance == pytest.approx(np.sort(distance_matrix[point_id])[rank])
    for point_id in range(size):
        assert (
            len(set(neighbours[point_id]) - {point_id})
            == len(neighbours[point_id])
            == min(5, size - 1)
        )
