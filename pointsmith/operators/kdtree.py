"""A small k-d tree used within each task of the distributed nearest neighbour search."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_LEAF_SIZE = 96


class KdTree:
    """A k-d tree that splits at the median until each cell has at most ``leaf_size`` points."""

    def __init__(self, points: np.ndarray, leaf_size: int) -> None:
        self.cells: list[np.ndarray] = []
        self._root = self._grow(points, np.arange(len(points)), leaf_size)

    def visits(
        self, centres: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each cell with the queries whose radius may reach it. Radius 0 hits exactly one cell."""
        stack = [(self._root, np.arange(len(centres)))]
        while stack:
            node, query_indices = stack.pop()
            if not len(query_indices):
                continue
            if isinstance(node, int):
                yield node, query_indices
                continue
            axis, threshold, left, right = node
            offsets = centres[query_indices, axis] - threshold
            stack.append((left, query_indices[offsets < radii[query_indices]]))
            stack.append((right, query_indices[offsets >= -radii[query_indices]]))

    def _grow(
        self, points: np.ndarray, indices: np.ndarray, leaf_size: int
    ) -> int | tuple:
        """Build a subtree and return a leaf's cell index or ``(axis, threshold, left, right)``.

        Points below the threshold go left, and points at or above it go right.
        """
        node_points = points[indices]
        if (
            len(indices) <= leaf_size
            or not (spread := np.ptp(node_points, axis=0)).any()
        ):
            self.cells.append(indices)
            return len(self.cells) - 1
        axis = int(np.argmax(np.where(spread > 0, node_points.var(axis=0), -1)))
        values = node_points[:, axis]
        threshold = max(np.median(values), values[values > values.min()].min())
        halves = (indices[values < threshold], indices[values >= threshold])
        return (
            axis,
            threshold,
            *(self._grow(points, half, leaf_size) for half in halves),
        )


def find_k_nearest(
    points: np.ndarray, queries: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each query's ``count`` nearest points (all, if fewer)."""
    count = min(count, len(points))
    tree = KdTree(points, _LEAF_SIZE)
    indices = np.zeros((len(queries), count), dtype=np.int64)
    sq_dists = np.full((len(queries), count), np.inf)

    def search_cell(cell: int, query_indices: np.ndarray) -> None:
        members = tree.cells[cell]
        diffs = queries[query_indices, None, :] - points[None, members, :]
        candidate_sq_dists = np.hstack(
            [sq_dists[query_indices], np.einsum("qpd,qpd->qp", diffs, diffs)]
        )
        candidates = np.hstack(
            [indices[query_indices], np.broadcast_to(members, diffs.shape[:2])]
        )
        nearest = np.argpartition(candidate_sq_dists, count - 1, axis=1)[:, :count]
        sq_dists[query_indices] = np.take_along_axis(
            candidate_sq_dists, nearest, axis=1
        )
        indices[query_indices] = np.take_along_axis(candidates, nearest, axis=1)

    query_cells = np.empty(len(queries), dtype=np.int64)
    for cell, query_indices in tree.visits(queries, np.zeros(len(queries))):
        query_cells[query_indices] = cell
        search_cell(cell, query_indices)
    for cell, query_indices in tree.visits(queries, np.sqrt(sq_dists.max(axis=1))):
        search_cell(cell, query_indices[query_cells[query_indices] != cell])
    return indices, np.sqrt(sq_dists)
