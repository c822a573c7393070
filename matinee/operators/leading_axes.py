"""Top-k search over a tile of dense vectors, pruned by partial dot products (Li, Chan, Yiu and Mamoulis, 2017).

Queries and candidates are rotated onto their principal axes, so the leading components account for most of each dot
product. The residuals contribute at most the product of their norms. A pair is pruned if this upper bound is below the
query's score threshold, and only the few remaining pairs are scored exactly, using the original vectors.
"""

from __future__ import annotations

import numpy as np

from matinee.functions import arrays
from matinee.operators.contest import TileTopK

# Fraction of an average vector's squared norm that the leading axes capture.
LEADING_ENERGY_FRACTION = 0.8
# Tolerance for the rounding error of each term. Bounds are computed in float32 on vectors with norm at most 1.
ROUNDING_ERROR_PER_AXIS = 1e-6
# Number of largest-norm candidates scored exactly per top-k slot, to initialise each query's score threshold.
INITIAL_CANDIDATES = 16
MEMBERS_AT_ONCE, QUERIES_AT_ONCE = 1024, 512


def search_by_leading_axes(contest: TileTopK) -> None:
    """Add every pair that could rank in the top k by ``offset`` plus dot product to ``contest``.

    Candidates are scanned in descending order of norm, in blocks of increasing size.
    """
    query_vectors, vectors = (
        arrays.as_matrix(side["vector"]) for side in (contest.queries, contest.members)
    )
    offsets = contest.per_query("offset", 0.0)
    query_norms, norms = (
        np.linalg.norm(matrix, axis=1) for matrix in (query_vectors, vectors)
    )
    query_sketches, sketches = _compute_sketches(
        arrays.normalize_rows(query_vectors), arrays.normalize_rows(vectors)
    )
    tolerance = ROUNDING_ERROR_PER_AXIS * sketches.shape[1]

    order = np.argsort(-norms, kind="stable")
    n_scanned = INITIAL_CANDIDATES * contest.usual_depth
    active_queries = np.flatnonzero(query_vectors.any(axis=1))
    zero_queries = np.flatnonzero(~query_vectors.any(axis=1))
    # All candidates tie for a zero query vector, so only the lowest ids matter.
    lowest_ids = np.arange(len(order))[: contest.n + contest.most_skips]
    for query_group, seeds in (
        (active_queries, order[:n_scanned]),
        (zero_queries, lowest_ids),
    ):
        for chunk in arrays.chunk_slices(
            len(query_group), QUERIES_AT_ONCE * MEMBERS_AT_ONCE // len(seeds)
        ):
            queries = query_group[chunk]
            contest.enter_block(
                queries,
                seeds,
                query_vectors[queries] @ vectors[seeds].T + offsets[queries, None],
            )
    while n_scanned < len(order) and len(active_queries):
        block = order[n_scanned : n_scanned + min(n_scanned, MEMBERS_AT_ONCE)]
        max_norm = norms[block[0]]
        n_scanned = n_scanned + len(block)
        scaled_sketches = (sketches[block].T * (norms[block] / (max_norm or 1))).astype(
            np.float32
        )
        with np.errstate(divide="ignore", over="ignore", invalid="ignore"):
            thresholds = (contest.floors - offsets) / (
                query_norms * max_norm
            ) - tolerance
        thresholds = np.nan_to_num(thresholds, nan=-2).clip(-2, 2).astype(np.float32)
        active_queries = active_queries[thresholds[active_queries] <= 1]
        for chunk in arrays.chunk_slices(len(active_queries), QUERIES_AT_ONCE):
            queries = active_queries[chunk]
            pair_indices = np.flatnonzero(
                query_sketches[queries] @ scaled_sketches >= thresholds[queries, None]
            )
            queries = queries[pair_indices // len(block)]
            candidates = block[pair_indices % len(block)]
            contest.enter(
                queries,
                candidates,
                _compute_dot_products(query_vectors, queries, vectors, candidates)
                + offsets[queries],
            )


def _compute_sketches(*matrices: np.ndarray) -> list[np.ndarray]:
    """Project each matrix of unit vectors onto the leading axes and append the residual norm as the last column."""
    eigenvalues, axes = np.linalg.eigh(
        sum(matrix.T @ matrix / len(matrix) for matrix in matrices)
    )
    n_trailing = np.searchsorted(
        np.cumsum(eigenvalues), (1 - LEADING_ENERGY_FRACTION) * eigenvalues.sum()
    )
    splits = (np.hsplit(matrix @ axes, [n_trailing]) for matrix in matrices)
    return [
        np.column_stack([leading, np.linalg.norm(residual, axis=1)]).astype(np.float32)
        for residual, leading in splits
    ]


def _compute_dot_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    products = np.empty(len(left_rows))
    for chunk in arrays.chunk_slices(
        len(products), arrays.CACHE_ELEMENTS // max(left.shape[1], 1)
    ):
        products[chunk] = np.einsum(
            "ij,ij->i", left.take(left_rows[chunk], 0), right.take(right_rows[chunk], 0)
        )
    return products
