"""Compare nearest-neighbour search and near-duplicate detection with brute-force results."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pointsmith.llm import embedding_dedup, queries
from pointsmith.llm.embedding_dedup import PivotSettings, find_near_duplicate_vectors
from pointsmith.llm.projection_forest import ProjectionForest
from pointsmith.llm.vector_regions import assign_regions
from pointsmith.llm.vector_search import ForestSettings, find_nearest_neighbours
from pointsmith.llm.vectors import to_matrix, l2_normalise
from tests.llm.samples import compute_component_labels, with_conflicting_columns

INVALID_VECTORS = [None, [], [0.0, 0.0], [1.0, None], [np.nan, 1.0], [-np.inf, 1.0]]
HIGHER_DIM_VECTOR = [1.0, 0.0, 0.0]


def make_embeddings(spark, vectors, ids=None):
    keys = pa.array(range(len(vectors)) if ids is None else ids, pa.int64())
    embeddings = pa.array(list(vectors), pa.list_(pa.float64()))
    return spark.createDataFrame(pa.table({"vec_id": keys, "embedding": embeddings}))


def recall(result, vectors, k):
    neighbours = defaultdict(list)
    for row in sorted(result.collect()):
        assert row.rank == len(neighbours[row.query_id]) + 1
        assert row.score == pytest.approx(
            vectors[row.query_id] @ vectors[row.vec_id], rel=1e-12
        )
        neighbours[row.query_id].append(row.vec_id)
    hits = []
    for query_id in range(0, len(vectors), 20):
        assert len(set(neighbours[query_id]) - {query_id}) == k
        scores = np.where(
            np.arange(len(vectors)) == query_id, -np.inf, vectors @ vectors[query_id]
        )
        hits += np.isin(np.argsort(-scores)[:k], neighbours[query_id]).tolist()
    return np.mean(hits)


def make_vectors_at_cosine(vectors, cosine, rng):
    noise = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalise(
        noise - np.sum(noise * vectors, axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def add_shared_axis(vectors, cosine):
    """Prepend an axis and rescale so each unit vector has the given cosine similarity to it."""
    return np.hstack(
        [np.full((len(vectors), 1), cosine), np.sqrt(1 - cosine**2) * vectors]
    )


def compute_link_recall(spark, vectors, **options):
    rows = find_near_duplicate_vectors(
        make_embeddings(spark, vectors), **options
    ).collect()
    actual = np.array([row.n_links for row in sorted(rows)])
    expected = (vectors @ vectors.T >= 0.9).sum(axis=1) - 1
    assert (actual <= expected).all()
    return actual.sum() / expected.sum()


def test_report_meets_recall_target_on_unclustered_vectors(spark, medium):
    vectors = to_matrix(pq.read_table(f"{medium}/embeddings.parquet")["embedding"])
    assert recall(queries.nearest_embeddings(spark, medium), vectors, 20) >= 0.93


def test_recall_across_shards_with_varying_vector_norms(spark):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((6_000, 24)) * rng.lognormal(0, 0.5, (6_000, 1))
    df = make_embeddings(spark, vectors)
    settings = ForestSettings(shard_rows=2_000, block_queries=200)
    result = find_nearest_neighbours(
        df, df.filter("vec_id % 20 = 0"), 10, settings=settings
    )
    assert recall(result, vectors, 10) >= 0.93


def test_forest_finds_clustered_neighbours_with_few_candidates():
    rng = np.random.default_rng(0)
    vectors = make_vectors_at_cosine(
        l2_normalise(rng.standard_normal((400, 32))).repeat(20, 0), 0.97, rng
    )
    forest = ProjectionForest(vectors, 16, 32, rng)
    candidates = np.hstack(list(islice(forest.visit(vectors[::20]), 16)))
    assert candidates.shape[1] < len(vectors) / 15
    clusters = np.arange(len(vectors)).reshape(400, 20)
    assert (
        np.mean([np.isin(cluster, ids) for cluster, ids in zip(clusters, candidates)])
        >= 0.95
    )


def test_queries_on_clustered_vectors_probe_few_regions(spark):
    rng = np.random.default_rng(0)
    vectors = make_vectors_at_cosine(
        l2_normalise(rng.standard_normal((640, 32))).repeat(20, 0), 0.97, rng
    )
    df = make_embeddings(spark, vectors)
    query_df = df.filter("vec_id % 20 = 0")
    inputs = (input_df.toDF("key", "vector") for input_df in (df, query_df))
    assigned_vectors, routed_queries = assign_regions(
        *inputs, 10, region_rows=100, recall=0.995
    )
    assert assigned_vectors.select("region").distinct().count() == 128
    assert routed_queries.count() / query_df.count() < 128 / 5
    result = find_nearest_neighbours(
        df, query_df, 10, settings=ForestSettings(shard_rows=100)
    )
    assert recall(result, vectors, 10) >= 0.95


def test_returns_k_neighbours_with_many_duplicates_and_small_regions(spark):
    rng = np.random.default_rng(0)
    vectors = l2_normalise(rng.standard_normal((300, 8)))
    vectors[::3] = vectors[0]
    df = make_embeddings(spark, vectors)
    settings = ForestSettings(shard_rows=4, region_recall=0)
    result = find_nearest_neighbours(df, df, 20, settings=settings).collect()
    assert Counter(row.query_id for row in result) == dict.fromkeys(range(300), 20)
    assert [row.vec_id for row in sorted(result)[:20]] == list(range(3, 63, 3))


def test_queries_only_match_vectors_of_same_dimension(spark):
    rng = np.random.default_rng(0)
    groups = [
        rng.standard_normal(shape) for shape in ((400, 8), (300, 6), (40, 3), (40, 4))
    ]
    ids = [
        1_000 * group_id + row
        for group_id, group in enumerate(groups)
        for row in range(len(group))
    ]
    df = make_embeddings(spark, [vector for group in groups for vector in group], ids)
    query_df = df.filter("vec_id % 20 = 0")
    settings = ForestSettings(shard_rows=200)
    result = spark.createDataFrame(
        find_nearest_neighbours(df, query_df, 5, settings=settings).toArrow()
    )
    for group_id, group in enumerate(groups):
        group_df = result.filter(f"query_id DIV 1000 = {group_id}")
        reindexed_df = group_df.withColumns(
            {key: group_df[key] - 1_000 * group_id for key in ("query_id", "vec_id")}
        )
        assert recall(reindexed_df, group, 5) >= 0.93


def test_search_handles_edge_case_rows(spark):
    vectors = [[1.0, 0.0]] * 5 + [
        [2.0, 0.0],
        [-1.0, 0.0],
        [9.0, 0.0],
        HIGHER_DIM_VECTOR,
        *INVALID_VECTORS,
    ]
    ids = [4, 3, 2, 1, 1, 5, 5, None, 9, *range(10, 10 + len(INVALID_VECTORS))]
    df = with_conflicting_columns(
        make_embeddings(spark, vectors, ids), "key", "shard", "score", "rank"
    )
    result = sorted(map(tuple, find_nearest_neighbours(df, df, 2).collect()))
    assert {row[0] for row in result} == {1, 2, 3, 4, 5}
    assert result[:4] == [
        (1, 1, 5, 2.0),
        (1, 2, 2, 1.0),
        (2, 1, 5, 2.0),
        (2, 2, 1, 1.0),
    ]
    assert find_nearest_neighbours(df, df, 20).count() == 5 * 4
    for subset_df in (df.limit(0), df.filter("vec_id = 1")):
        assert find_nearest_neighbours(subset_df, subset_df, 2).collect() == []


def test_links_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(0)
    originals = l2_normalise(rng.standard_normal((2_000, 64)))
    above = make_vectors_at_cosine(originals[:1_000], 0.9001, rng)
    below = make_vectors_at_cosine(originals[1_000:], 0.8999, rng)
    rows = find_near_duplicate_vectors(
        make_embeddings(spark, np.vstack([originals, above, below]))
    ).collect()
    link_counts = np.array([row.n_links for row in sorted(rows)])
    assert link_counts[:1_000].mean() >= 0.97
    assert not link_counts[1_000:2_000].any()


def test_link_recall_with_shared_direction_and_max_pivots(spark, monkeypatch):
    rng = np.random.default_rng(0)
    # Use the pivot count that would be chosen for a table with millions of these vectors.
    pivots = add_shared_axis(
        l2_normalise(rng.standard_normal((PivotSettings().max_pivots, 255))), 0.8
    )
    monkeypatch.setattr(embedding_dedup, "_choose_pivots", lambda *_: pivots)
    originals = l2_normalise(rng.standard_normal((1_000, 255)))
    near_duplicates = make_vectors_at_cosine(
        originals, (0.905 - 0.8**2) / (1 - 0.8**2), rng
    )
    assert (
        compute_link_recall(
            spark, add_shared_axis(np.vstack([originals, near_duplicates]), 0.8)
        )
        >= 0.97
    )


def test_link_recall_when_pivot_signatures_are_too_short(spark):
    rng = np.random.default_rng(0)
    originals = l2_normalise(rng.standard_normal((500, 64)))
    vectors = np.vstack([originals, make_vectors_at_cosine(originals, 0.9001, rng)])
    settings = PivotSettings(described_by=2, listed_under=2, min_shared=2)
    assert compute_link_recall(spark, vectors, settings=settings) >= 0.97


def test_tiled_deduplication_matches_brute_force_on_clusters_and_chains(
    spark, as_if_large
):
    rng = np.random.default_rng(1)
    vectors = list(l2_normalise(rng.standard_normal((300, 32))))
    vectors += (
        list(make_vectors_at_cosine(np.tile(vectors[0], (150, 1)), 0.99, rng))
        + [vectors[0]] * 20
    )
    vectors += list(make_vectors_at_cosine(np.tile(vectors[1], (60, 1)), 0.995, rng))
    vectors += list(make_vectors_at_cosine(np.tile(vectors[1], (120, 1)), 0.97, rng))
    for _ in range(12):
        vectors += list(make_vectors_at_cosine(vectors[-1][None], 0.93, rng))
    matrix = rng.permutation(np.array(vectors))
    adjacency = (matrix @ matrix.T >= 0.9) & ~np.eye(len(matrix), dtype=bool)
    labels = compute_component_labels(len(matrix), zip(*np.nonzero(adjacency)))
    settings = PivotSettings(block_rows=50)
    result = find_near_duplicate_vectors(
        make_embeddings(spark, matrix), settings=settings
    )
    expected = [
        (n, adjacency[n].sum(), label, n == label) for n, label in enumerate(labels)
    ]
    assert sorted(map(tuple, result.collect())) == expected


def test_deduplicates_mixed_dimension_vectors_separately(spark):
    rng = np.random.default_rng(0)
    vectors = []
    for shape in ((300, 64), (280, 48), (5, 40), (5, 32)):
        originals = l2_normalise(rng.standard_normal(shape))
        for original, near_duplicate in zip(
            originals, make_vectors_at_cosine(originals, 0.99, rng)
        ):
            vectors += [original, original, near_duplicate]
    expected = [(n, 2, n - n % 3, n % 3 == 0) for n in range(len(vectors))]
    result = find_near_duplicate_vectors(make_embeddings(spark, vectors))
    assert sorted(map(tuple, result.collect())) == expected


def test_deduplication_handles_edge_case_rows(spark):
    vectors = [
        [1e200, 1e200],
        [1e-200, 1e-200],
        [1.0, 1.0],
        [1.0, 1.0],
        [1.0, -1.0],
        *INVALID_VECTORS * 2,
    ]
    ids = [3, None, 2, 2, 1, *range(10, 10 + 2 * len(INVALID_VECTORS))]
    df = make_embeddings(
        spark, [*vectors, HIGHER_DIM_VECTOR, HIGHER_DIM_VECTOR], [*ids, 8, 9]
    )
    df = with_conflicting_columns(df, "key", "node", "kept")
    expected = [(3, 3, 2, False), (None, 3, 2, False), (2, 3, 2, True), (2, 3, 2, True)]
    expected += [(vec_id, 0, vec_id, True) for vec_id in ids[4:]] + [
        (8, 1, 8, True),
        (9, 1, 8, False),
    ]
    assert Counter(find_near_duplicate_vectors(df).collect()) == Counter(expected)
    assert find_near_duplicate_vectors(df.limit(0)).collect() == []
