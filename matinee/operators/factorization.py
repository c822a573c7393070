"""Truncated SVD and non-negative factorisation of the mean-centred rating matrix X.

Unrated pairs are treated as zeros and contribute to the loss. MLlib's ALS fits only the observed ratings, and its SVD
needs one side's factors in a single process. Here only factor-by-factor matrices are collected to the driver.
Both solvers return two DataFrames: (``user_id``, ``factors``) and (``item_id``, ``factors``).
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import TypeVar

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.arguments import require_positive
from matinee.functions import arrays
from matinee.operators.matrix import RatingMatrix
from matinee.operators.products import Block, Factors
from matinee.operators.streamed_products import Matrix, build_block_matrix
from matinee.runtime import run_in_parallel, materialize

log = logging.getLogger(__name__)
T = TypeVar("T")

# Squared singular values below this fraction of the largest are treated as rounding noise.
RANK_TOLERANCE = 1e-10
MIN_EXTRA_COLUMNS = 10
# Number of subspace iterations for the singular vectors that initialise the non-negative factors.
INIT_ITERATIONS = 3
COORDINATE_SWEEPS = 4
CACHE_CHUNK_ROWS = 2048
MOMENTUM = 0.7


@dataclass(frozen=True)
class _Subspace:
    """An item basis Z and its user projection X @ Z. ``rotation`` maps Z to orthonormal singular directions of X within
    Z's span, in descending order of their squared singular ``values``. Directions beyond the rank are zero columns.
    """

    users: Factors
    items: Factors
    values: np.ndarray
    rotation: np.ndarray


def truncated_svd(
    matrix: RatingMatrix,
    n_factors: int = 50,
    seed: int = 42,
    max_iterations: int = 200,
    tolerance: float = 2e-3,
) -> tuple[DataFrame, DataFrame]:
    """Compute user factors X @ V and orthonormal item factors V for the ``n_factors`` largest singular values of X.

    Uses randomised subspace iteration (Halko, Martinsson and Tropp, 2011) on twice the requested columns, with
    Chebyshev acceleration. Stops when the relative change in the captured sum of squares is within ``tolerance``.
    """
    require_positive(n_factors=n_factors, max_iterations=max_iterations)
    if not matrix.n_cells:
        return _empty_factor_tables(matrix)
    block_matrix, rank = _build_block_matrix(matrix, "centered", n_factors)
    iterations = (
        (subspace.values[:rank].sum(), subspace)
        for subspace in _subspace_iterations(block_matrix, rank, seed)
    )
    with block_matrix:
        subspace = _iterate_until_converged(iterations, max_iterations, tolerance)
    jobs = [
        partial(materialize, side.rotated(subspace.rotation[:, :rank]))
        for side in (subspace.users, subspace.items)
    ]
    return _to_factor_tables(*run_in_parallel(block_matrix.spark, jobs))


def nonnegative_factors(
    matrix: RatingMatrix,
    n_factors: int = 50,
    seed: int = 42,
    max_iterations: int = 200,
    tolerance: float = 5e-4,
) -> tuple[DataFrame, DataFrame]:
    """Fit non-negative user and item factors to the positive part of X by least squares.

    Initialises with NNDSVD (Boutsidis and Gallopoulos, 2008), then runs alternating coordinate descent (Cichocki and
    Phan, 2009) with extrapolation (Ang and Gillis, 2019). Stops when the relative change in the explained sum of
    squares is within ``tolerance``.
    """
    require_positive(n_factors=n_factors, max_iterations=max_iterations)
    if not matrix.n_cells:
        return _empty_factor_tables(matrix)
    block_matrix, rank = _build_block_matrix(matrix, "positive_part", n_factors)
    with block_matrix:
        sides = _iterate_until_converged(
            _nonnegative_iterations(block_matrix, rank, seed), max_iterations, tolerance
        )
    return _to_factor_tables(*(side.vectors for side in sides))


def _nonnegative_iterations(
    block_matrix: Matrix, rank: int, seed: int
) -> Iterator[tuple[float, tuple[Factors, Factors]]]:
    *_, subspace = islice(
        _subspace_iterations(block_matrix, rank, seed), INIT_ITERATIONS
    )
    rotation = subspace.rotation[:, :rank] * _dominant_signs(subspace, rank)

    def init_item_factors(block: Block) -> tuple[np.ndarray, np.ndarray]:
        factors = np.maximum(block.factors @ rotation, 0)
        return factors, factors

    def init_user_factors(block: Block, gram: np.ndarray) -> tuple[np.ndarray, None]:
        return (
            _coordinate_descent(
                np.maximum(block.factors @ rotation, 0), block.product, gram
            ),
            None,
        )

    items = block_matrix.multiply(
        "item", subspace.users, init_item_factors, subspace.items
    )
    users = block_matrix.multiply(
        "user", items, partial(init_user_factors, gram=items.gram), subspace.users
    )
    while True:
        # Each user vector is optimally scaled, so this equals the explained sum of squares.
        yield np.vdot(users.gram, items.gram), (users, items)
        items = block_matrix.multiply(
            "item", users, partial(_update_item_factors, gram=users.gram), items
        )
        users = block_matrix.multiply(
            "user", items, partial(_update_user_factors, gram=items.gram), users
        )


def _build_block_matrix(
    matrix: RatingMatrix, value_col: str, n_factors: int
) -> tuple[Matrix, int]:
    rank = min(n_factors, matrix.count("user"), matrix.count("item"))
    cells = matrix.centered().select(
        "user_id", "item_id", F.col(value_col).alias("value")
    )
    return build_block_matrix(matrix, cells, _subspace_width(rank)), rank


def _subspace_width(rank: int) -> int:
    return rank + max(rank, MIN_EXTRA_COLUMNS)


def _iterate_until_converged(
    iterations: Iterator[tuple[float, T]], max_iterations: int, tolerance: float
) -> T:
    """Return the state once the objective's relative change is within ``tolerance``, or after ``max_iterations``."""
    prev_objective = np.inf
    for iteration, (objective, state) in enumerate(iterations, start=1):
        if (
            iteration == max_iterations
            or abs(objective - prev_objective) <= tolerance * objective
        ):
            break
        prev_objective = objective
    log.info(
        "Factors capture a sum of squares of %.6g after %d iterations",
        objective,
        iteration,
    )
    return state


def _to_factor_tables(
    users: DataFrame, items: DataFrame
) -> tuple[DataFrame, DataFrame]:
    factors = F.col("factors").cast("array<double>").alias("factors")
    return users.select(F.col("id").alias("user_id"), factors), items.select(
        F.col("id").alias("item_id"), factors
    )


def _empty_factor_tables(matrix: RatingMatrix) -> tuple[DataFrame, DataFrame]:
    empty_factors = F.array().cast("array<double>").alias("factors")
    return matrix.users.select("user_id", empty_factors), matrix.items.select(
        "item_id", empty_factors
    )


def _subspace_iterations(
    block_matrix: Matrix, rank: int, seed: int
) -> Iterator[_Subspace]:
    """Yield successive approximations of the subspace spanned by the leading right singular vectors."""
    items = block_matrix.multiply(
        "item", block_matrix.random("user", _subspace_width(rank), seed)
    )
    while True:
        users = block_matrix.multiply("user", items)
        eigenvalues, rotation = _singular_directions(users.gram, items.gram)
        yield _Subspace(users, items, eigenvalues, rotation)
        items = block_matrix.multiply(
            "item",
            users,
            partial(_refine, weakest=eigenvalues[-1], rotation=rotation),
            items,
        )


def _refine(
    block: Block, weakest: float, rotation: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Apply one Chebyshev step, damping directions with eigenvalues below ``weakest``, the smallest in the subspace."""
    next_factors = block.product - weakest / 2 * block.factors
    if block.memory.size:
        next_factors -= (weakest / 4) ** 2 * block.memory
    return next_factors @ rotation, block.factors @ rotation


def _singular_directions(
    user_gram: np.ndarray, item_gram: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the ``values`` and ``rotation`` of a ``_Subspace`` using the Rayleigh-Ritz method."""
    norms = np.sqrt(np.diag(item_gram))
    inv_norms = np.divide(1, norms, out=np.zeros_like(norms), where=norms > 0)
    gram_eigenvalues, gram_eigenvectors = np.linalg.eigh(
        item_gram * np.outer(inv_norms, inv_norms)
    )
    whitening_scale = np.zeros_like(gram_eigenvalues)
    is_significant = gram_eigenvalues > RANK_TOLERANCE * gram_eigenvalues[-1]
    whitening_scale[is_significant] = gram_eigenvalues[is_significant] ** -0.5
    whitening = inv_norms[:, None] * gram_eigenvectors * whitening_scale
    eigenvalues, eigenvectors = np.linalg.eigh(whitening.T @ user_gram @ whitening)
    is_significant = eigenvalues > RANK_TOLERANCE * eigenvalues[-1]
    rotation = whitening @ eigenvectors * is_significant
    # Use a deterministic sign convention so reruns produce the same factors.
    max_abs_rows = np.abs(rotation * norms[:, None]).argmax(axis=0)
    rotation *= np.sign(rotation[max_abs_rows, np.arange(len(eigenvalues))])
    return (eigenvalues * is_significant)[::-1], rotation[:, ::-1]


def _dominant_signs(subspace: _Subspace, rank: int) -> np.ndarray:
    """Return, for each pair of singular vectors, the sign that maximises the product of their positive parts' norms."""
    sides = [
        factors.rotated(subspace.rotation[:, :rank]).select(
            F.lit(side).alias("side"), F.posexplode("factors")
        )
        for side, factors in enumerate((subspace.users, subspace.items))
    ]
    grouped = (
        sides[0].union(sides[1]).groupBy((F.col("col") > 0).cast("int"), "side", "pos")
    )
    squared_norms = np.zeros((2, 2, rank))
    for positive, side, factor, squared_norm in grouped.agg(
        F.sum(F.col("col") * F.col("col"))
    ).collect():
        squared_norms[positive, side, factor] = squared_norm
    negative, positive = squared_norms.prod(axis=1)
    return np.where(positive >= negative, 1.0, -1.0)


def _update_user_factors(block: Block, gram: np.ndarray) -> tuple[np.ndarray, None]:
    return _coordinate_descent(block.factors, block.product, gram), None


def _update_item_factors(
    block: Block, gram: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    updated = _coordinate_descent(block.factors, block.product, gram)
    return np.maximum(updated + MOMENTUM * (updated - block.memory), 0), updated


def _coordinate_descent(
    initial_factors: np.ndarray, product: np.ndarray, gram: np.ndarray
) -> np.ndarray:
    """Reduce each row's loss one factor at a time with the other side fixed, then rescale the row optimally.

    Every step reads all factors of the rows, so rows are processed in chunks that fit in the CPU cache.
    """
    updated = np.empty(initial_factors.shape)
    for chunk in arrays.chunk_slices(len(initial_factors), CACHE_CHUNK_ROWS):
        updated[chunk] = _coordinate_descent_chunk(
            initial_factors[chunk], product[chunk], gram
        )
    return updated


def _coordinate_descent_chunk(
    initial_factors: np.ndarray, product: np.ndarray, gram: np.ndarray
) -> np.ndarray:
    target = np.ascontiguousarray(product.T)
    columns = initial_factors.T.copy()
    is_active = np.diag(gram) > 0
    columns[~is_active] = 0
    for factor in np.tile(np.flatnonzero(is_active), COORDINATE_SWEEPS):
        step = (target[factor] - gram[factor] @ columns) / gram[factor, factor]
        columns[factor] = np.maximum(columns[factor] + step, 0)
    cross_term = (target * columns).sum(axis=0)
    squared_norm = (gram @ columns * columns).sum(axis=0)
    return (
        columns
        * np.divide(
            cross_term,
            squared_norm,
            out=np.zeros_like(cross_term),
            where=squared_norm > 0,
        )
    ).T
