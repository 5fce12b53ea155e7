"""Estimate the recall of a pivot index for each number of inverted lists per vector.

A vector's signature is its ranked list of pivots, stored in the ``description`` column. A pair's
*depth* is the first position at which their signature prefixes share a pivot. The pair is a
candidate if the indexed prefix covers that position and the signatures share enough pivots, so one
histogram of pairs by depth and shared pivot count gives the recall of every configuration.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from pointsmith.llm.vectors import to_matrix, l2_normalise
from pointsmith.llm.workers import broadcast_object

# Bounds the data collected and broadcast: the probes, plus a small histogram for each.
MAX_PROBES = 1024

_ROW_BATCH_SIZE = 256


class Probes(NamedTuple):
    """Sampled unit vectors with their pivot signatures and core ids."""

    vectors: np.ndarray
    descriptions: np.ndarray
    cores: np.ndarray


def sample_probes(signatures_df: DataFrame) -> Probes:
    """Sample at most :data:`MAX_PROBES` vectors, independently of the pivots."""
    sample_hash = xxhash64(lit("probe"), "node")
    candidates = signatures_df.filter(
        pmod(sample_hash, lit(signatures_df.count())) < 2 * MAX_PROBES
    )
    sample = candidates.orderBy(sample_hash).limit(MAX_PROBES).toArrow()
    signatures = to_matrix(sample["description"]).astype(np.int32)
    return Probes(
        l2_normalise(to_matrix(sample["vector"])), signatures, sample["core"].to_numpy()
    )


def make_worst_case_neighbours(vectors: np.ndarray, threshold: float) -> np.ndarray:
    """Rotate each vector to cosine similarity ``threshold``, along the difference of two others."""
    tangents = np.roll(vectors, 1, axis=0) - np.roll(vectors, 2, axis=0)
    tangents -= np.einsum("ij,ij->i", tangents, vectors)[:, None] * vectors
    tangents /= np.maximum(
        np.linalg.norm(tangents, axis=1, keepdims=True), np.finfo(float).eps
    )
    return threshold * vectors + np.sqrt(1 - threshold**2) * tangents


def measure_recalls(
    signatures_df: DataFrame,
    probes: Probes,
    neighbour_signatures: np.ndarray,
    threshold: float,
    min_shared: int,
) -> np.ndarray:
    """Return recall indexed by ``[lists - 1, shared]``, for up to ``min_shared`` shared pivots.

    Takes the minimum of three estimates: the micro-average over all true links of the probes; the
    macro-average over linked probes, so dense clusters cannot mask missed isolated pairs; and the
    recall on ``neighbour_signatures``, which works even if links are too rare for any probe to
    have one.
    """
    num_probes, width = probes.descriptions.shape
    shape = (num_probes, width + 1, min_shared + 1)
    link_counts = _count_probe_links(signatures_df, probes, threshold, shape)
    per_probe = link_counts / np.maximum(link_counts.sum(axis=(1, 2), keepdims=True), 1)
    worst_case = _count_pairs(
        _get_pivot_positions(probes.descriptions),
        np.arange(num_probes),
        neighbour_signatures,
        shape,
    )
    return np.min(
        [
            _recalls_from_counts(counts.sum(0))
            for counts in (link_counts, per_probe, worst_case)
            if counts.any()
        ],
        0,
    )


def _count_probe_links(
    signatures_df: DataFrame,
    probes: Probes,
    threshold: float,
    shape: tuple[int, int, int],
) -> np.ndarray:
    """Count the probes' links by brute force, skipping same-core links, which need no index."""
    broadcast_probes = broadcast_object(signatures_df.sparkSession, probes)

    def count_partition_links(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vectors, signatures, cores = broadcast_probes.value
        positions = _get_pivot_positions(signatures)
        link_counts = np.zeros(shape, np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, _ROW_BATCH_SIZE):
                chunk = batch.slice(start, _ROW_BATCH_SIZE)
                cosines = vectors @ l2_normalise(to_matrix(chunk["vector"])).T
                probe_indices, rows = np.nonzero(cosines >= threshold)
                needs_index = (cores[probe_indices] < 0) | (
                    cores[probe_indices] != chunk["core"].to_numpy()[rows]
                )
                # Exclude self-matches, which must not count as recalled links.
                needs_index &= ~np.isclose(
                    cosines[probe_indices, rows], 1, rtol=0, atol=1e-12
                )
                chunk_signatures = to_matrix(chunk["description"]).astype(np.int32)
                link_counts += _count_pairs(
                    positions,
                    probe_indices[needs_index],
                    chunk_signatures[rows[needs_index]],
                    shape,
                )
        cells = np.flatnonzero(link_counts)
        yield pa.record_batch([cells, link_counts.ravel()[cells]], ["cell", "links"])

    input_df = signatures_df.select("vector", "description", "core")
    by_cell = input_df.mapInArrow(
        count_partition_links, "cell long, links long"
    ).groupBy("cell")
    totals = by_cell.agg(F.sum("links").alias("links")).toArrow()
    link_counts = np.zeros(shape, np.int64)
    link_counts.put(totals["cell"].to_numpy(), totals["links"].to_numpy())
    return link_counts


def _get_pivot_positions(signatures: np.ndarray) -> np.ndarray:
    """Return each pivot's position in each signature, or the signature length if it is absent.

    The last column is a sentinel that is absent from every signature.
    """
    num_signatures, width = signatures.shape
    positions = np.full(
        (num_signatures, signatures.max() + 2), width, np.min_scalar_type(width)
    )
    np.put_along_axis(positions, signatures, np.arange(width), axis=1)
    return positions


def _count_pairs(
    positions: np.ndarray,
    probe_indices: np.ndarray,
    signatures: np.ndarray,
    shape: tuple[int, int, int],
) -> np.ndarray:
    """Count (probe, signature) pairs by probe, depth and number of shared pivots."""
    width = signatures.shape[1]
    probe_positions = positions[
        probe_indices[:, None], np.minimum(signatures, positions.shape[1] - 1)
    ]
    depths = np.maximum(
        probe_positions, np.arange(width, dtype=probe_positions.dtype)
    ).min(axis=1)
    num_shared = np.minimum((probe_positions < width).sum(axis=1), shape[2] - 1)
    cells = np.ravel_multi_index((probe_indices, depths, num_shared), shape)
    return np.bincount(cells, minlength=np.prod(shape)).reshape(shape)


def _recalls_from_counts(pair_counts: np.ndarray) -> np.ndarray:
    """Return the fraction of pairs meeting each maximum depth and minimum shared pivot count."""
    cumulative = pair_counts.cumsum(axis=0)[:, ::-1].cumsum(axis=1)[:, ::-1]
    return cumulative[:-1] / cumulative[-1, 0]
