"""A bounding-box tree over non-negative vectors, for branch-and-bound dot product search (Ram and Gray, 2012).

A tree built on a sample routes queries to tiles, and a tree built on a tile drives the search within that tile.
Bounds are computed as matrix products, so bounding a box costs about as much as scoring three vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

from matinee.functions import arrays

# Weight of the norm's variance when choosing a split axis. The norm bounds every dot product, a component only some.
LENGTH_WEIGHT = 16
# Each search step computes bounds for the descendants this many levels below a node.
LEVELS_PER_STEP = 4
# A step skips straight to the leaves if there are at most this many.
LEAF_BATCH_SIZE = 64
LEAF, ANY_AXIS = 0, -1
# Tolerance for floating-point error in a squared bound.
BOUND_MARGIN = 1e-14


@dataclass(frozen=True)
class BoxTree:
    """An array-backed tree with parents before children. A vector's *point* is its components followed by its norm.

    Attributes:
        children: the index of the first of a node's two children, or ``LEAF``.
        axes, cuts: each node's split axis and threshold. Points above the threshold go to the second child.
        low, high: the corners of each node's bounding box.
    """

    children: np.ndarray
    axes: np.ndarray
    cuts: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def grow(cls, vectors: np.ndarray, leaf_size: int) -> BoxTree:
        """Build the tree level by level, until each leaf has at most ``leaf_size`` vectors or only identical ones."""
        points, sizes, levels, n_nodes = (
            _append_norms(vectors),
            np.array([len(vectors)]),
            [],
            1,
        )
        weights = np.append(np.ones(vectors.shape[1]), LENGTH_WEIGHT)
        while len(sizes):
            starts, nodes = arrays.start_offsets(sizes), arrays.owners(sizes)
            means, mean_squares = (
                np.add.reduceat(values, starts) / sizes[:, None]
                for values in (points, points * points)
            )
            axes = (weights * (mean_squares - means * means)).argmax(axis=1)
            cuts = means[np.arange(len(sizes)), axes]
            child_idx = 2 * nodes + (
                points[np.arange(len(points)), axes[nodes]] > cuts[nodes]
            )
            child_sizes = np.bincount(child_idx, minlength=2 * len(sizes)).reshape(
                -1, 2
            )
            is_split = (sizes > leaf_size) & child_sizes.all(axis=1)
            children = np.where(
                is_split, n_nodes + 2 * arrays.start_offsets(is_split), LEAF
            )
            corners = np.minimum.reduceat(points, starts), np.maximum.reduceat(
                points, starts
            )
            levels.append((children, axes, cuts, *corners))
            active = np.flatnonzero(is_split[nodes])
            points, sizes = (
                points[active[np.argsort(child_idx[active], kind="stable")]],
                child_sizes[is_split].ravel(),
            )
            n_nodes += len(sizes)
        return cls(*map(np.concatenate, zip(*levels)))

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf that each vector falls into."""
        points = _append_norms(vectors)
        nodes = np.zeros(len(vectors), int)
        while len(active := np.flatnonzero(self.children[nodes] != LEAF)):
            parents = nodes[active]
            nodes[active] = self.children[parents] + (
                points[active, self.axes[parents]] > self.cuts[parents]
            )
        return nodes

    def around(
        self,
        leaves: np.ndarray,
        axes: np.ndarray,
        min_values: np.ndarray,
        max_values: np.ndarray,
    ) -> BoxTree:
        """Return a tree with the same splits, with its boxes refitted to the given range for each leaf and axis."""
        low = np.zeros_like(self.low)
        high = np.zeros_like(self.high)
        low[leaves, axes], high[leaves, axes] = min_values, max_values
        for node in np.flatnonzero(self.children != LEAF)[::-1]:
            child_slice = slice(self.children[node], self.children[node] + 2)
            low[node], high[node] = low[child_slice].min(axis=0), high[child_slice].max(
                axis=0
            )
        return replace(self, low=low, high=high)

    def visits(
        self, queries: np.ndarray, thresholds: np.ndarray, required_axes: np.ndarray
    ) -> Iterator[dict[int, np.ndarray]]:
        """Yield batches of leaves, larger norms first, mapping each leaf to the queries whose threshold it may exceed.

        Only vectors that are positive on a query's required axis count. The caller may raise ``thresholds`` in place
        between batches.
        """
        stack = [(0, np.arange(len(queries)))]
        while stack:
            node, query_idx = stack.pop()
            nodes = self._below(node)
            is_candidate = self._squared_bounds(
                nodes, queries[query_idx]
            ) + BOUND_MARGIN > np.square(thresholds[query_idx])
            is_candidate &= (self.high[nodes] > 0)[:, required_axes[query_idx]]
            queries_by_node = {
                node_id: query_idx[mask]
                for node_id, mask in zip(nodes, is_candidate)
                if mask.any()
            }
            stack.extend(
                (node_id, idx)
                for node_id, idx in queries_by_node.items()
                if self.children[node_id] != LEAF
            )
            if leaves := {
                node_id: idx
                for node_id, idx in queries_by_node.items()
                if self.children[node_id] == LEAF
            }:
                yield leaves

    def _below(self, node: int) -> np.ndarray:
        """Return the descendants of ``node`` to bound in one search step, in ascending order of maximum norm."""
        levels = [np.array([node])]
        while (
            len(levels[-1]) <= LEAF_BATCH_SIZE
            and (children := self.children[levels[-1]]).any()
        ):
            left_children = children[children != LEAF]
            levels.append(
                np.concatenate(
                    [levels[-1][children == LEAF], left_children, left_children + 1]
                )
            )
        nodes = levels[-1 if len(levels[-1]) <= LEAF_BATCH_SIZE else LEVELS_PER_STEP]
        return nodes[np.argsort(self.high[nodes, -1])]

    def _squared_bounds(self, nodes: np.ndarray, queries: np.ndarray) -> np.ndarray:
        """Return squared upper bounds on the dot product, with a row per box and a column per query.

        Each bound is the smaller of the dot product with the upper corner and the product of the two norms. The norms
        cover only axes where both sides can be positive. A vector's usable norm therefore excludes the minimum it must
        have on axes where its box is above zero and the query is zero.
        """
        low = self.low[nodes, :-1]
        high = self.high[nodes, :-1]
        max_norm = self.high[nodes, -1:]
        usable_sq_norm = (
            np.square(max_norm) - np.square(low) @ (queries == 0).astype(float).T
        )
        return np.minimum(
            np.square(high @ queries.T),
            usable_sq_norm * (np.sign(high) @ np.square(queries).T),
        )


def _append_norms(vectors: np.ndarray) -> np.ndarray:
    return np.column_stack([vectors, np.linalg.norm(vectors, axis=1)])
