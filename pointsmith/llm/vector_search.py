"""Approximate nearest neighbour search by inner product, using random-projection forests.

A top-level tree partitions the rows into regions and routes each query to the regions likely to
contain its neighbours. Large regions are hash-sharded by key, so a dense cluster of similar vectors
cannot overload a task. Each shard indexes its rows in a forest and processes its queries in blocks.
Candidates from the visited leaves are reranked exactly, and Spark keeps the top k across shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from pointsmith.llm import arrays
from pointsmith.llm.projection_forest import ProjectionForest
from pointsmith.llm.vector_regions import assign_regions
from pointsmith.llm.vectors import (
    to_matrix,
    find_common_dimensions,
    top_k_indices,
    is_valid_vector,
)
from pointsmith.llm.workers import distribute_package
from pointsmith.sources.scratch import materialize

_QUERY_BATCH_SIZE = 256
_REGION_COLUMNS = ["length", "region"]
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "found": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class ForestSettings:
    """Index and task sizing parameters.

    The number of leaves visited per query is tuned automatically. Each task compares ``probes``
    sample queries against a brute-force search to find how many leaves it needs to reach ``recall``
    within its shard. The number of regions searched is tuned the same way, so that they contain a
    ``region_recall`` fraction of the true neighbours.
    """

    trees: int = 16
    leaf_rows: int = 64
    recall: float = 0.96
    region_recall: float = 0.995
    probes: int = 64
    shard_rows: int = 16_384
    block_queries: int = 16_384
    seed: int = 0


def find_nearest_neighbours(
    corpus_df: DataFrame,
    queries_df: DataFrame,
    k: int,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query.

    The result has ``query_id``, a 1-based ``rank``, the neighbour's key and ``score``. The score is
    the double-precision inner product, and ties go to the smaller key. A query is compared only with
    vectors of the same dimension and never matches the row with its own key. Keys must be integers.
    Rows and queries are dropped if the key is null, or if the vector is null, all zeros or has a
    non-finite component. Duplicate keys are resolved by keeping the greatest vector. Other columns
    are ignored, and the result is empty if either input is empty.
    """

    def prepare_vectors(df: DataFrame) -> DataFrame:
        valid_df = df.filter(col(key).isNotNull() & is_valid_vector(vector))
        by_key = valid_df.groupBy(col(key).cast("long").alias("key"))
        return materialize(by_key.agg(F.max(vector).alias("vector")), "vectors")

    candidates_df = _search_shards(
        prepare_vectors(corpus_df), prepare_vectors(queries_df), k, settings
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "found")
    )
    ranked_df = candidates_df.withColumn("rank", rank).filter(col("rank") <= k)
    return ranked_df.select("query_id", "rank", col("found").alias(key), "score")


def _search_shards(
    corpus_df: DataFrame, queries_df: DataFrame, k: int, settings: ForestSettings
) -> DataFrame:
    """Return each query's top ``k`` candidates from every shard it is routed to."""
    if corpus_df.isEmpty() or queries_df.isEmpty():
        return corpus_df.sparkSession.createDataFrame(_RESULT_SCHEMA.empty_table())
    distribute_package(corpus_df.sparkSession)
    assigned_df, routed_df = _assign_regions_by_dimension(
        corpus_df, queries_df, k, settings
    )

    def count_splits(df: DataFrame, name: str, split_size: int) -> DataFrame:
        return df.groupBy(*_REGION_COLUMNS).agg(
            ceil(count("*") / split_size).alias(name)
        )

    shard_counts_df = count_splits(assigned_df, "shard", settings.shard_rows)
    block_counts_df = count_splits(routed_df, "block", settings.block_queries)
    # One row per region, with its shard count and block count.
    grid_df = broadcast(
        materialize(shard_counts_df.join(block_counts_df, _REGION_COLUMNS), "regions")
    )

    def group_by_task(df: DataFrame, hash_col: str, replicate_col: str) -> GroupedData:
        return (
            df.join(grid_df, _REGION_COLUMNS)
            .withColumn(hash_col, pmod(xxhash64("key"), hash_col))
            .withColumn(
                replicate_col, explode(sequence(lit(0), col(replicate_col) - 1))
            )
            .groupBy(*_REGION_COLUMNS, "shard", "block")
        )

    def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        if not shard.num_rows or not query_block.num_rows:
            return _RESULT_SCHEMA.empty_table()
        results = _search(shard.sort_by("key"), query_block.sort_by("key"), k, settings)
        return pa.table(
            [np.concatenate(column) for column in zip(*results)], schema=_RESULT_SCHEMA
        )

    cogrouped = group_by_task(assigned_df, "shard", "block").cogroup(
        group_by_task(routed_df, "block", "shard")
    )
    return cogrouped.applyInArrow(
        search_shard, "query_id long, found long, score double"
    )


def _assign_regions_by_dimension(
    corpus_df: DataFrame, queries_df: DataFrame, k: int, settings: ForestSettings
) -> tuple[DataFrame, DataFrame]:
    """Add ``length`` and ``region`` to both inputs. A dimension that fits a shard gets one region."""
    dimension = size("vector")
    split_dims = find_common_dimensions(corpus_df, "vector", settings.shard_rows)
    assigned_df, routed_df = (
        df.filter(~dimension.isin(split_dims)).withColumn("region", lit(0))
        for df in (corpus_df, queries_df)
    )
    for dim in split_dims:
        dim_queries_df = queries_df.filter(dimension == dim)
        if dim_queries_df.isEmpty():
            continue
        dim_assigned_df, dim_routed_df = assign_regions(
            corpus_df.filter(dimension == dim),
            dim_queries_df,
            k,
            region_rows=settings.shard_rows,
            recall=settings.region_recall,
            seed=settings.seed,
        )
        assigned_df = assigned_df.unionByName(dim_assigned_df)
        routed_df = routed_df.unionByName(dim_routed_df)
    return assigned_df.withColumn("length", dimension), routed_df.withColumn(
        "length", dimension
    )


def _search(
    shard: pa.Table, query_block: pa.Table, k: int, settings: ForestSettings
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    keys, vectors = shard["key"].to_numpy(), to_matrix(shard["vector"])
    # Ties go to smaller keys, so only the first k + 1 copies of a vector can appear in any result.
    is_eligible = _count_prior_duplicates(vectors) <= k
    keys, vectors = keys[is_eligible], vectors[is_eligible]
    query_keys = query_block["key"].to_numpy()
    queries = to_matrix(query_block["vector"])
    rng = np.random.default_rng(settings.seed)
    forest = ProjectionForest(vectors, settings.trees, settings.leaf_rows, rng)

    def rerank(query_idx: int, candidates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        others = candidates[keys[candidates] != query_keys[query_idx]]
        # Unlike a matrix product, einsum rounds consistently, so equal vectors get equal scores.
        scores = np.einsum("ij,j->i", vectors.take(others, axis=0), queries[query_idx])
        top_indices = top_k_indices(scores, k)
        return others[top_indices], scores[top_indices]

    probes = rng.permutation(len(queries))[: settings.probes]
    ground_truth = np.zeros((len(probes), len(keys)), bool)
    for i, probe in enumerate(probes):
        ground_truth[i, rerank(probe, np.arange(len(keys)))[0]] = True
    num_visits = _visits_for_recall(
        forest.visit(queries[probes]), ground_truth, settings.recall
    )

    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = queries[start : start + _QUERY_BATCH_SIZE]
        leaves = forest.visit(batch)
        seen = np.zeros((len(batch), len(keys)), bool)
        while seen.sum(axis=1).min() < min(k + 1, len(keys)):
            for members in islice(leaves, num_visits):
                np.put_along_axis(seen, members, True, axis=1)
        for query_idx, candidate_mask in enumerate(seen, start):
            neighbours, scores = rerank(query_idx, np.flatnonzero(candidate_mask))
            yield np.full(len(neighbours), query_keys[query_idx]), keys[
                neighbours
            ], scores


def _visits_for_recall(
    leaves: Iterator[np.ndarray], ground_truth: np.ndarray, recall: float
) -> int:
    """Return how many leaves the probe queries must visit to reach ``recall`` on ``ground_truth``."""
    remaining = recall * ground_truth.sum()
    num_visits = 0
    for num_visits, members in enumerate(leaves, 1):
        sorted_members = np.sort(members, axis=1)
        is_new = np.diff(sorted_members, axis=1, prepend=-1) > 0
        remaining -= (
            np.take_along_axis(ground_truth, sorted_members, axis=1) & is_new
        ).sum()
        np.put_along_axis(ground_truth, members, False, axis=1)
        if remaining <= 0:
            break
    return num_visits


def _count_prior_duplicates(vectors: np.ndarray) -> np.ndarray:
    """Return the number of identical rows that precede each row."""
    row_bytes = vectors.view(f"V{vectors.strides[0]}").ravel()
    _, group_ids, counts = np.unique(row_bytes, return_inverse=True, return_counts=True)
    return (
        np.argsort(np.argsort(group_ids, kind="stable"))
        - arrays.lengths_to_offsets(counts)[group_ids]
    )
