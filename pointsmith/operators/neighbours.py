"""Exact k-nearest neighbour search for low-dimensional points.

The space is partitioned into regions with roughly equal point counts, one per task. Each distinct
vector is first searched within its own region. It is routed to another region only if that region's
boundary is closer than the farthest neighbour found locally.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrays_zip,
    col,
    collect_list,
    flatten,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    when,
)

from pointsmith.operators import kdtree
from pointsmith.operators.joins import join_lookup
from pointsmith.operators.sizing import sample_slices
from pointsmith.sources.scratch import materialize

# Pickle the kdtree module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(kdtree)


def find_nearest_neighbours(points_df: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` nearest other points for each row of (``id`` bigint, ``vector`` array).

    The result has ``id``, ``neighbour_rank``, ``neighbour_id`` and the Euclidean ``distance``.
    Keeping ``k + 1`` points per distinct vector is enough to fill any neighbour list, so the
    search cost does not increase when most points are duplicates.
    """
    num_candidates = k + 1
    window = Window.partitionBy("vector").orderBy("id")
    targets_df = points_df.withColumn("twin", row_number().over(window)).filter(
        col("twin") <= num_candidates
    )
    targets_df = materialize(targets_df, "positions")
    region_tree = _build_region_tree(targets_df)
    assigned_df = _assign_candidate_regions(
        targets_df.withColumn("radius", lit(0.0)), region_tree
    )

    local_results_df = materialize(
        _search_regions(
            assigned_df.filter(col("twin") == 1), assigned_df, num_candidates
        ),
        "nearby",
    )
    radius = when(size("ids") == num_candidates, array_max("distances")).otherwise(
        float("inf")
    )
    radii_df = local_results_df.select(
        "vector", col("region").alias("home"), radius.alias("radius")
    )
    cross_region_df = _assign_candidate_regions(radii_df, region_tree).filter(
        col("region") != col("home")
    )

    candidates = flatten(collect_list(arrays_zip("distances", "ids")))
    nearest_df = (
        local_results_df.unionByName(
            _search_regions(cross_region_df, assigned_df, num_candidates)
        )
        .groupBy("vector")
        .agg(F.slice(sort_array(candidates), 1, num_candidates).alias("closest"))
    )
    neighbours = F.slice(F.filter("closest", lambda x: x["ids"] != col("id")), 1, k)
    return (
        join_lookup(points_df, nearest_df, "vector", "inner", spread_by="id")
        .select("id", posexplode(neighbours).alias("index", "other"))
        .select(
            "id",
            (col("index") + 1).cast("bigint").alias("neighbour_rank"),
            col("other.ids").alias("neighbour_id"),
            col("other.distances").alias("distance"),
        )
    )


def _build_region_tree(targets_df: DataFrame) -> kdtree.KdTree:
    sample = sample_slices(targets_df.select("vector"))
    if sample is None:
        return kdtree.KdTree(np.empty((0, 0)), leaf_size=1)
    vectors = np.array(sample.rows.toArrow()["vector"].to_pylist())
    return kdtree.KdTree(vectors, sample.per_slice)


def _assign_candidate_regions(df: DataFrame, region_tree: kdtree.KdTree) -> DataFrame:
    """Replicate each row for every ``region`` that may lie within ``radius`` of its ``vector``."""

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centres = batch["vector"].flatten().to_numpy().reshape(batch.num_rows, -1)
            cells, row_indices = zip(
                *region_tree.visits(centres, batch["radius"].to_numpy())
            )
            region_ids = np.repeat(
                cells, [len(indices) for indices in row_indices]
            ).astype(np.int32)
            yield batch.take(np.concatenate(row_indices)).append_column(
                "region", pa.array(region_ids)
            )

    return df.mapInArrow(route_batches, df.withColumn("region", lit(0)).schema)


def _search_regions(queries_df: DataFrame, targets_df: DataFrame, k: int) -> DataFrame:
    """Return the ``ids`` and ``distances`` of each query's ``k`` nearest targets in its region."""

    def search_region(
        key: tuple[pa.Scalar], queries: pa.Table, targets: pa.Table
    ) -> pa.Table:
        ids, distances = [], []
        if queries.num_rows and targets.num_rows:
            target_vectors, query_vectors = (
                table["vector"]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(table.num_rows, -1)
                for table in (targets, queries)
            )
            indices, distances = kdtree.find_k_nearest(target_vectors, query_vectors, k)
            ids = targets["id"].to_numpy()[indices]
        return (
            queries.slice(0, len(ids))
            .append_column("ids", pa.array(list(ids), pa.list_(pa.int64())))
            .append_column(
                "distances", pa.array(list(distances), pa.list_(pa.float64()))
            )
        )

    def group_by_region(df: DataFrame, *columns: str) -> GroupedData:
        # Re-alias the columns to avoid ambiguous references when both sides share a lineage.
        return df.select(*(col(name).alias(name) for name in columns)).groupBy("region")

    schema = (
        "region int, vector array<double>, ids array<bigint>, distances array<double>"
    )
    return (
        group_by_region(queries_df, "region", "vector")
        .cogroup(group_by_region(targets_df, "region", "vector", "id"))
        .applyInArrow(search_region, schema)
    )
