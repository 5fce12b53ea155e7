"""A forest of random-projection trees (Dasgupta and Freund, 2008) for one shard of vectors."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log2

import numpy as np

from pointsmith.llm.vectors import l2_normalise


class ProjectionForest:
    """Balanced trees that split each node's rows at the median of a random projection.

    An extra coordinate gives all rows the same norm (Bachrach et al., 2014), which reduces maximum
    inner product search to cosine search. Within a tree, node n has children 2n and 2n+1.
    """

    def __init__(
        self,
        vectors: np.ndarray,
        num_trees: int,
        leaf_size: int,
        rng: np.random.Generator,
    ) -> None:
        depth = max(0, ceil(log2(len(vectors) / leaf_size)))
        num_leaves = 2**depth
        points = _lift_to_unit_sphere(vectors)
        self._normals = np.zeros((num_trees, num_leaves, vectors.shape[1]), np.float32)
        self._cuts = np.zeros((num_trees, num_leaves), np.float32)
        self._members = np.empty(
            (num_trees, num_leaves, ceil(len(points) / num_leaves)), np.int32
        )
        for tree in range(num_trees):
            # Pad with a few duplicate rows so that all nodes on a level have the same size.
            rows = np.resize(rng.permutation(len(points)), self._members[tree].size)
            for num_nodes in 2 ** np.arange(depth):
                rows, normals, thresholds = _split_nodes(
                    rows.reshape(num_nodes, -1), points, rng
                )
                self._normals[tree, num_nodes : 2 * num_nodes] = normals[:, :-1]
                self._cuts[tree, num_nodes : 2 * num_nodes] = thresholds
            self._members[tree] = rows.reshape(num_leaves, -1)

    @property
    def leaves_per_tree(self) -> int:
        return self._cuts.shape[1]

    def home_leaves(self, queries: np.ndarray) -> np.ndarray:
        """Return the leaf each query reaches in the first tree without backtracking."""
        points = l2_normalise(queries).astype(np.float32)
        nodes = np.ones(len(queries), np.int32)
        while nodes[0] < self.leaves_per_tree:
            margins = (
                np.einsum("ij,ij->i", self._normals[0, nodes], points)
                - self._cuts[0, nodes]
            )
            nodes = 2 * nodes + (margins > 0)
        return nodes - self.leaves_per_tree

    def visit(self, queries: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the row indices of each query's next unvisited leaf, in best-first order."""
        return (self._members[leaves] for leaves in self.best_leaves(queries))

    def best_leaves(
        self, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the tree and leaf index of each query's next leaf, in best-first order.

        Each query has one priority queue across all trees. A branch's cost is the sum of squared
        distances to the hyperplanes crossed to reach it. Each step pops the cheapest branch,
        descends to a leaf and enqueues the siblings along the path. Queries advance in lockstep.
        """
        points = l2_normalise(queries).astype(np.float32)
        query_indices = np.arange(len(queries))
        num_trees, num_leaves = self._cuts.shape
        costs = np.zeros((len(points), num_trees * num_leaves), np.float32)
        costs[:, num_trees:] = np.inf
        branches = np.zeros(costs.shape, np.int32)
        branches[:, :num_trees] = np.arange(num_trees) * 2 * num_leaves + 1
        queue_ends = np.full(len(points), num_trees)
        for _ in range(num_trees * num_leaves):
            cheapest = query_indices, costs[:, : queue_ends.max()].argmin(axis=1)
            cost, (tree, node) = costs[cheapest], np.divmod(
                branches[cheapest], 2 * num_leaves
            )
            costs[cheapest] = np.inf
            while len(active := np.flatnonzero(node < num_leaves)):
                node_index = tree[active], node[active]
                margins = (
                    np.einsum("ij,ij->i", self._normals[node_index], points[active])
                    - self._cuts[node_index]
                )
                node[active] = 2 * node[active] + (margins > 0)
                branches[active, queue_ends[active]] = tree[active] * 2 * num_leaves + (
                    node[active] ^ 1
                )
                costs[active, queue_ends[active]] = cost[active] + margins**2
                queue_ends[active] += 1
            yield tree, node - num_leaves


def _lift_to_unit_sphere(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max()
    squared_norms = np.einsum("ij,ij->i", scaled, scaled)
    lifted = np.column_stack([scaled, np.sqrt(squared_norms.max() - squared_norms)])
    return (lifted / np.sqrt(squared_norms.max())).astype(np.float32)


def _split_nodes(
    rows: np.ndarray, points: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort each node's rows by a random projection and return the rows, normals and medians.

    Each normal is a random combination of the node's centred rows, so it favours directions of
    high variance.
    """
    node_points = points[rows]
    weights = rng.standard_normal((len(rows), 1, rows.shape[1]), np.float32)
    normals = ((weights - weights.mean(axis=2, keepdims=True)) @ node_points)[:, 0]
    normals /= np.maximum(np.linalg.norm(normals, axis=1, keepdims=True), 1e-15)
    projections = (node_points @ normals[:, :, None])[:, :, 0]
    order = np.argsort(projections, axis=1)
    half = rows.shape[1] // 2
    medians = np.take_along_axis(
        projections, order[:, half - 1 : half + 1], axis=1
    ).mean(axis=1)
    return np.take_along_axis(rows, order, axis=1), normals, medians
