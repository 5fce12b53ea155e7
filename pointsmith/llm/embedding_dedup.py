"""Near-duplicate detection for embeddings using a pivot-permutation index.

Similar vectors have the same nearest reference points, or pivots (Amato and Savino, 2008; Tellez,
Chavez and Navarro, 2013). A vector's signature is its nearest pivots in order, and the vector is
added to the posting lists of the first few. Two vectors in a list are a candidate pair if their
signatures share enough pivots, and are linked if their cosine similarity meets the threshold. The
required number of lists and shared pivots depends on the data, so it is tuned on every run.

Identical vectors are indexed once. Vectors within half the threshold angle of a pivot form its
*core*: they all link to each other, so dense clusters are counted without pairwise comparison.
Long posting lists are split into tiles. Postings hold int8-quantised vectors, which bound the
cosine similarity, and full vectors are joined in only for entries that may have a link in their
tile. Each tile returns one row per linked vector, with its link count and local component, so
pairs are never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from math import acos, asin, ceil, cos, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    first,
    lit,
    md5,
    pmod,
    unhex,
    when,
    xxhash64,
)

from pointsmith.llm import arrays
from pointsmith.llm.corpus import with_struct_fields
from pointsmith.llm.linking import replicate_into_tiles, with_component_ids
from pointsmith.llm.pivot_recall import (
    sample_probes,
    measure_recalls,
    make_worst_case_neighbours,
)
from pointsmith.llm.vectors import (
    to_matrix,
    find_common_dimensions,
    l2_normalise,
    is_valid_vector,
    rescale_rows,
)
from pointsmith.llm.workers import broadcast_object, distribute_package
from pointsmith.operators.components import connected_components
from pointsmith.operators.joins import join_lookup
from pointsmith.sources.scratch import materialize

_ROW_BATCH_SIZE = 256
_NO_CORE = -1
_ROUNDING_MARGIN = 1e-9
_TILE_COLUMNS = ("pivot", "low", "high")
_ENTRY_COLUMNS = (*_TILE_COLUMNS, "block", "node")
_LINK_SCHEMA = "node binary, root binary, links long"


@dataclass(frozen=True)
class PivotSettings:
    """Configuration for the pivot index.

    A signature has ``described_by`` pivots, and its vector is indexed under the first
    ``listed_under``. Candidate pairs share at least ``min_shared`` pivots. Pivots come from a
    sample that grows with the square root of the vector count, up to ``max_pivots``. Only the
    pivots and a bounded set of probes are collected and broadcast.

    These values define the most selective index allowed. Each run raises ``listed_under`` and
    lowers ``min_shared`` until the probes reach the target ``recall``, measured against brute force.
    """

    described_by: int = 24
    listed_under: int = 8
    min_shared: int = 4
    max_pivots: int = 16_384
    block_rows: int = 512
    recall: float = 0.99


def find_near_duplicate_vectors(
    df: DataFrame,
    threshold: float = 0.9,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    settings: PivotSettings = PivotSettings(),
) -> DataFrame:
    """Return each row's key, ``n_links``, ``component_id`` (smallest connected key) and ``kept``.

    Vectors are linked if their double-precision cosine similarity is at least ``threshold``. The
    index is tuned until its measured recall reaches ``settings.recall``. Null vectors, zero vectors
    and vectors with a non-finite element have no links; others link only to vectors of the same
    dimension. Duplicate rows and rows with null keys are included. ``kept`` is true if the row's
    key equals its component ID. Other columns are ignored.
    """
    valid_vector = when(is_valid_vector(vector), col(vector))
    members = df.select(col(key).alias("key"), valid_vector.alias("vector"))
    digest = unhex(md5(col("vector").cast("string")))
    members = materialize(members.withColumn("node", digest), "vectors")
    by_node = members.filter("node IS NOT NULL").groupBy("node")
    nodes = by_node.agg(first("vector").alias("vector"), F.count("*").alias("copies"))
    links = materialize(
        _find_links_by_dimension(materialize(nodes, "nodes"), threshold, settings),
        "links",
    )

    duplicate_links = by_node.agg((F.count("*") - 1).alias("links")).filter("links > 0")
    all_links = links.select("node", "links").union(duplicate_links)
    degrees = all_links.groupBy("node").agg(F.sum("links").alias("links"))
    with_degrees = join_lookup(
        members.drop("vector"), degrees, "node", "left", spread_by="key"
    )
    return with_component_ids(
        with_degrees, connected_components(links, "node", "root"), "key"
    ).select(
        col("key").alias(key),
        coalesce("links", lit(0)).alias("n_links"),
        "component_id",
        col("key").eqNullSafe(col("component_id")).alias("kept"),
    )


def _find_links_by_dimension(
    nodes: DataFrame, threshold: float, settings: PivotSettings
) -> DataFrame:
    """Find links with one index per common vector dimension, and by brute force for rare ones."""
    dimension = F.size("vector")
    common_dims = find_common_dimensions(nodes, "vector", settings.block_rows)
    rare_groups = (
        nodes.filter(~dimension.isin(common_dims))
        .withColumn("length", dimension)
        .groupBy("length")
    )
    links = rare_groups.applyInArrow(
        lambda group: _link_pairs(group, *np.triu_indices(len(group), 1), threshold),
        _LINK_SCHEMA,
    )
    distribute_package(nodes.sparkSession)
    for dim in common_dims:
        links = links.union(
            _find_links(nodes.filter(dimension == dim), threshold, settings)
        )
    return links


def _find_links(
    nodes: DataFrame, threshold: float, settings: PivotSettings
) -> DataFrame:
    """Return rows with a ``node``, a connected ``root`` and a partial count of its ``links``."""
    pivots = _choose_pivots(nodes, threshold, settings)
    indexed, settings = _fit_index(nodes, pivots, threshold, settings)
    posting_pivot = explode(F.slice("description", 1, settings.listed_under))
    compact_signature = col("description").cast(
        f"array<{'short' if len(pivots) < 2**15 else 'int'}>"
    )
    postings = indexed.select(
        "node", compact_signature, "core", "rounded", posting_pivot.alias("pivot")
    )

    # Both broadcast tables have at most one row per pivot.
    in_core = col("core") != _NO_CORE
    cores = indexed.filter(in_core).groupBy("core")
    cores = broadcast(
        cores.agg(F.min("node").alias("root"), F.sum("copies").alias("weight"))
    )
    core_counts = postings.filter(in_core).groupBy("pivot", "core").count()
    largest_cores = core_counts.groupBy("pivot").agg(
        expr("max(struct(count, core)).core AS largest")
    )

    tiles = replicate_into_tiles(
        postings.join(broadcast(materialize(largest_cores, "cores")), "pivot", "left"),
        "pivot",
        settings.block_rows,
        settled=expr("core <=> largest"),
    )
    candidates = tiles.groupBy(*_TILE_COLUMNS).applyInArrow(
        lambda tile: _prefilter_entries(tile, threshold, settings),
        "pivot int, low long, high long, block long, node binary",
    )
    with_vectors = materialize(candidates, "entries").join(
        indexed.drop("rounded"), "node"
    )
    tile_links = with_vectors.groupBy(*_TILE_COLUMNS).applyInArrow(
        lambda tile: _find_links_in_tile(tile, threshold, settings), _LINK_SCHEMA
    )
    core_links = indexed.join(cores, "core").selectExpr(
        "node", "root", "weight - copies AS links"
    )
    return tile_links.union(core_links.filter("links > 0"))


def _fit_index(
    nodes: DataFrame, pivots: np.ndarray, threshold: float, settings: PivotSettings
) -> tuple[DataFrame, PivotSettings]:
    """Return the nodes with signatures and the most selective settings that meet the target recall.

    If indexing full signatures is not enough, retry with half the pivots, which lengthens every
    posting list. In the worst case every vector is under all pivots and every pair is a candidate.
    """
    indexed = _add_pivot_signatures(nodes, pivots, threshold, settings)
    width = min(settings.described_by, len(pivots))
    min_lists = min(settings.listed_under, width)
    max_shared = min(settings.min_shared, width)
    if min_lists == len(pivots):
        return indexed, settings
    probes = sample_probes(indexed)
    neighbour_signatures = _find_nearest_pivots(
        make_worst_case_neighbours(probes.vectors, threshold), pivots, width
    )
    recalls = measure_recalls(
        indexed, probes, neighbour_signatures, threshold, max_shared
    )
    for n_lists in range(min_lists, width + 1):
        valid_min_shared = np.flatnonzero(recalls[n_lists - 1] >= settings.recall)
        if len(valid_min_shared):
            return indexed, replace(
                settings, listed_under=n_lists, min_shared=int(valid_min_shared[-1])
            )
    return _fit_index(nodes, pivots[::2], threshold, settings)


def _add_pivot_signatures(
    nodes: DataFrame, pivots: np.ndarray, threshold: float, settings: PivotSettings
) -> DataFrame:
    """Add each node's signature (``description``), ``core`` and quantised vector (``rounded``)."""
    broadcast_pivots = broadcast_object(nodes.sparkSession, pivots)

    @arrow_udf("description array<int>, core int, rounded binary")
    def compute_signatures(vectors: pa.Array) -> pa.Array:
        matrix = l2_normalise(to_matrix(vectors))
        nearest = _find_nearest_pivots(
            matrix, broadcast_pivots.value, settings.described_by
        )
        similarities = np.einsum(
            "ij,ij->i", matrix, broadcast_pivots.value[nearest[:, 0]]
        )
        in_core = similarities >= cos(acos(threshold) / 2) + _ROUNDING_MARGIN
        signatures = arrays.to_list_array(
            nearest.ravel(), nearest.shape[1] * np.arange(len(matrix) + 1)
        )
        fields = [
            signatures,
            np.where(in_core, nearest[:, 0], _NO_CORE),
            _quantise_vectors(matrix),
        ]
        return pa.StructArray.from_arrays(fields, ["description", "core", "rounded"])

    return materialize(
        with_struct_fields(nodes, compute_signatures("vector")), "descriptions"
    )


def _choose_pivots(
    nodes: DataFrame, threshold: float, settings: PivotSettings
) -> np.ndarray:
    """Sample well-separated unit vectors to use as pivots.

    If many pivots came from one near-duplicate cluster, its members would get different signatures.
    """
    n_nodes = nodes.count()
    sample_size = min(ceil(settings.listed_under * sqrt(n_nodes)), settings.max_pivots)
    candidates = nodes.filter(pmod(xxhash64("node"), lit(n_nodes)) < 2 * sample_size)
    sample = l2_normalise(
        to_matrix(candidates.orderBy("node").limit(sample_size).toArrow()["vector"])
    )
    max_similarity = cos(1.5 * acos(threshold))
    is_selected = np.ones(len(sample), bool)
    for start in range(0, len(sample), _ROW_BATCH_SIZE):
        too_close = sample[start : start + _ROW_BATCH_SIZE] @ sample.T >= max_similarity
        for row, neighbours in enumerate(too_close, start):
            is_selected[row] = not (neighbours[:row] & is_selected[:row]).any()
    return sample[is_selected]


def _find_nearest_pivots(
    vectors: np.ndarray, pivots: np.ndarray, count: int
) -> np.ndarray:
    count = min(count, len(pivots))
    nearest = np.empty((len(vectors), count), np.int32)
    for start in range(0, len(vectors), _ROW_BATCH_SIZE):
        batch = slice(start, start + _ROW_BATCH_SIZE)
        distances = -vectors[batch] @ pivots.T
        top_k = np.argpartition(distances, count - 1, axis=1)[:, :count]
        order = np.argsort(np.take_along_axis(distances, top_k, axis=1), axis=1)
        nearest[batch] = np.take_along_axis(top_k, order, axis=1)
    return nearest


def _quantise_vectors(vectors: np.ndarray) -> pa.Array:
    """Scale each vector to fill the int8 range and round it."""
    scaled = vectors * (127 / np.abs(vectors).max(axis=1, keepdims=True))
    offsets = vectors.shape[1] * np.arange(len(vectors) + 1)
    return arrays.to_binary_array(np.rint(scaled).astype(np.int8).ravel(), offsets)


def _find_candidate_pairs(
    tile: pa.Table, settings: PivotSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices of the pairs that share enough pivots and are assigned to this tile."""
    pivot, low, high = (tile[name][0].as_py() for name in _TILE_COLUMNS)
    blocks = tile["block"].to_numpy()
    signatures = to_matrix(tile["description"]).astype(int)
    low_rows = np.flatnonzero(blocks == low)
    high_rows = np.flatnonzero(blocks == high)
    n_shared = _count_shared_pivots(signatures[low_rows], signatures[high_rows])
    # A pair can occur in several posting lists. Compare it only under the lowest pivot ID.
    posting_pivots = signatures[:, : settings.listed_under]
    n_lower = _count_shared_pivots(
        np.where(posting_pivots < pivot, posting_pivots, -1)[low_rows],
        posting_pivots[high_rows],
    )
    is_candidate = (n_shared >= min(settings.min_shared, signatures.shape[1])) & (
        n_lower == 0
    )
    cores = tile["core"].to_numpy()
    is_candidate &= (cores[low_rows, None] != cores[high_rows]) | (
        cores[high_rows] == _NO_CORE
    )
    low_idx, high_idx = np.nonzero(
        np.triu(is_candidate, 1) if low == high else is_candidate
    )
    return low_rows[low_idx], high_rows[high_idx]


def _prefilter_entries(
    tile: pa.Table, threshold: float, settings: PivotSettings
) -> pa.Table:
    """Keep entries with a candidate that may meet the threshold, allowing for quantisation error."""
    data, _ = arrays.raw_bytes(tile["rounded"].combine_chunks())
    quantised = data.view(np.int8).reshape(tile.num_rows, -1).astype(np.float64)
    # Rounding changes each element by at most 0.5, which bounds the angular error.
    max_angle_error = asin(
        min(sqrt(quantised.shape[1]) / 2 / np.linalg.norm(quantised, axis=1).min(), 1)
    )
    min_similarity = (
        cos(min(acos(threshold) + 2 * max_angle_error, pi)) - _ROUNDING_MARGIN
    )
    left_idx, right_idx = _find_candidate_pairs(tile, settings)
    may_link = _cosine_similarities(quantised, left_idx, right_idx) >= min_similarity
    return tile.select(_ENTRY_COLUMNS).take(
        np.union1d(left_idx[may_link], right_idx[may_link])
    )


def _find_links_in_tile(
    tile: pa.Table, threshold: float, settings: PivotSettings
) -> pa.Table:
    return _link_pairs(tile, *_find_candidate_pairs(tile, settings), threshold)


def _link_pairs(
    tile: pa.Table, left_idx: np.ndarray, right_idx: np.ndarray, threshold: float
) -> pa.Table:
    is_link = (
        _cosine_similarities(to_matrix(tile["vector"]), left_idx, right_idx)
        >= threshold
    )
    src = np.concatenate([left_idx[is_link], right_idx[is_link]])
    dst = np.roll(src, len(src) // 2)
    degrees = np.bincount(src, tile["copies"].to_numpy()[dst], len(tile)).astype(
        np.int64
    )
    roots = tile["node"].take(_find_component_roots(len(tile), src, dst))
    return pa.table({"node": tile["node"], "root": roots, "links": degrees}).filter(
        degrees > 0
    )


def _count_shared_pivots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the pivots that each signature in ``left`` shares with each signature in ``right``."""
    pivots, pivot_idx = np.unique(np.concatenate([left, right]), return_inverse=True)
    incidence = np.zeros((len(pivots), len(right)), np.uint8)
    incidence[pivot_idx[len(left) :], np.arange(len(right))[:, None]] = 1
    return sum(incidence[column] for column in pivot_idx[: len(left)].T)


def _cosine_similarities(
    vectors: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute each pair's cosine similarity with one matrix product over the referenced rows."""
    scaled = rescale_rows(vectors)
    squared_norms = np.einsum("ij,ij->i", scaled, scaled)
    left = np.unique_inverse(left_idx)
    right = np.unique_inverse(right_idx)
    products = scaled[left.values] @ scaled[right.values].T
    pair_products = products[left.inverse_indices, right.inverse_indices]
    return pair_products / np.sqrt(squared_norms[left_idx] * squared_norms[right_idx])


def _find_component_roots(size: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the lowest index in each row's component. Edges must be given in both directions."""
    roots = np.arange(size)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    return roots
