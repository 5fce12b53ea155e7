"""Partition vectors into regions of similar direction, so a query need not search all of them.

A single random-projection tree, fitted on a bounded sample, assigns every row to a region. A query
searches regions in the order of the tree's priority queue. The number to search is calibrated by
running a sample of queries (probes) by brute force over all rows and measuring where the regions
of their true neighbours rank in that order. Clustered vectors need only a few regions; for
unstructured vectors nearly all are searched.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from pointsmith.llm import arrays
from pointsmith.llm.projection_forest import ProjectionForest
from pointsmith.llm.vectors import to_matrix, l2_normalise, top_k_indices
from pointsmith.llm.workers import broadcast_object
from pointsmith.sources.scratch import materialize

# These limits bound all collected and broadcast data: the tree's sample, the tree and the probes.
MAX_REGIONS = 4096
MAX_SAMPLE_ROWS = 65_536
MAX_PROBES = 256

_SAMPLE_ROWS_PER_REGION = 256
_QUERY_BATCH_SIZE = 256


def assign_regions(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    k: int,
    *,
    region_rows: int,
    recall: float,
    seed: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """Return the vectors with their ``region``, and the queries with a row per region to search.

    Both DataFrames must be non-empty, with a unique ``key`` and a valid ``vector``. A query's
    regions contain more than ``k`` rows, if that many exist, and on average the fraction ``recall``
    of its true neighbours. A region holds up to about ``region_rows`` rows. It can be larger when
    vectors share a direction or :data:`MAX_REGIONS` is reached, so the caller must split oversized
    regions.
    """
    target_regions = min(ceil(vectors_df.count() / region_rows), MAX_REGIONS)
    sampled_rows = _sample_rows(
        vectors_df, min(target_regions * _SAMPLE_ROWS_PER_REGION, MAX_SAMPLE_ROWS), seed
    )
    sample = l2_normalise(to_matrix(sampled_rows["vector"]))
    rng = np.random.default_rng(seed)
    tree = broadcast_object(
        vectors_df.sparkSession,
        ProjectionForest(sample, 1, ceil(len(sample) / target_regions), rng),
    )

    @arrow_udf("int")
    def find_region(vectors: pa.Array) -> pa.Array:
        return pa.array(tree.value.home_leaves(to_matrix(vectors)))

    assigned_df = vectors_df.withColumn("region", find_region("vector"))
    counts = dict(assigned_df.groupBy("region").count().collect())
    region_sizes = np.array(
        [counts.get(region, 0) for region in range(tree.value.leaves_per_tree)]
    )
    region_ranks = _get_neighbour_region_ranks(
        assigned_df, _sample_rows(queries_df, MAX_PROBES, seed), k, tree.value
    )
    min_regions = int(np.quantile(region_ranks or [0], recall, method="higher")) + 1

    @arrow_udf("array<int>")
    def find_search_regions(vectors: pa.Array) -> pa.Array:
        batches = np.array_split(
            to_matrix(vectors), ceil(len(vectors) / _QUERY_BATCH_SIZE)
        )
        return pa.concat_arrays(
            [
                _select_query_regions(tree.value, batch, min_regions, region_sizes, k)
                for batch in batches
            ]
        )

    routed_df = materialize(
        queries_df.withColumn("region", find_search_regions("vector")), "itineraries"
    )
    return assigned_df, routed_df.withColumn("region", explode("region"))


def _sample_rows(df: DataFrame, size: int, seed: int) -> pa.Table:
    """Deterministically sample at most ``size`` rows by key hash."""
    key_hash = xxhash64(lit(seed), "key")
    candidates_df = df.filter(pmod(key_hash, lit(df.count())) < 2 * size)
    return candidates_df.orderBy(key_hash).limit(size).toArrow()


def _get_neighbour_region_ranks(
    assigned_df: DataFrame, probes: pa.Table, k: int, tree: ProjectionForest
) -> list[int]:
    """Return the zero-based rank of each true neighbour's region in its probe's search order."""
    probe_vectors = to_matrix(probes["vector"])
    broadcast_probes = broadcast_object(
        assigned_df.sparkSession, (probes["key"].to_numpy(), probe_vectors)
    )

    def find_partition_neighbours(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        (keys, vectors), candidates = broadcast_probes.value, []
        for batch in batches:
            rows = pa.concat_batches([*candidates, batch]).sort_by("key")
            scores = vectors @ to_matrix(rows["vector"]).T
            top_indices = np.array(
                [top_k_indices(probe_scores, k + 1) for probe_scores in scores]
            )
            candidates = [rows.take(np.unique(top_indices))]
        if candidates:
            probe_indices, positions = np.nonzero(
                rows["key"].to_numpy()[top_indices] != keys[:, None]
            )
            row_indices = top_indices[probe_indices, positions]
            columns = [
                probe_indices,
                scores[probe_indices, row_indices],
                *rows.select(["key", "region"]).take(row_indices),
            ]
            yield pa.record_batch(columns, ["probe", "score", "key", "region"])

    scored_df = assigned_df.mapInArrow(
        find_partition_neighbours, "probe long, score double, key long, region int"
    )
    rank = row_number().over(Window.partitionBy("probe").orderBy(desc("score"), "key"))
    nearest_df = scored_df.withColumn("rank", rank).filter(col("rank") <= k)
    region_ranks = np.argsort(
        [regions for _, regions in tree.best_leaves(probe_vectors)], axis=0
    )
    return [
        region_ranks[region, probe]
        for region, probe in nearest_df.select("region", "probe").collect()
    ]


def _select_query_regions(
    tree: ProjectionForest,
    queries: np.ndarray,
    min_regions: int,
    region_sizes: np.ndarray,
    k: int,
) -> pa.ListArray:
    """Select each query's top ``min_regions`` regions, adding more until they exceed ``k`` rows."""
    steps = []
    rows_covered = np.zeros(len(queries), np.int64)
    for _, regions in tree.best_leaves(queries):
        needs_more = (len(steps) < min_regions) | (rows_covered <= k)
        if not needs_more.any():
            break
        steps.append(np.where(needs_more & (region_sizes[regions] > 0), regions, -1))
        rows_covered += region_sizes[regions]
    selected = np.column_stack(steps).astype(np.int32)
    return arrays.to_list_array(
        selected[selected >= 0], arrays.lengths_to_offsets((selected >= 0).sum(axis=1))
    )
