"""Tests that the NumPy helpers match full sorts and dense arithmetic. These do not require Spark."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from matinee.functions import arrays
from tests import brute_force

SEEDS = st.integers(0, 2**32)


def generate_tied_scores(rng: np.random.Generator, shape: tuple) -> np.ndarray:
    """Generate scores with many ties, adding noise below the ninth decimal place that must not break them."""
    return rng.integers(1, 30, shape) / 8 + rng.uniform(-1e-12, 1e-12, shape)


@settings(deadline=None)
@given(
    SEEDS,
    st.integers(1, 400),
    st.integers(1, 12),
    st.sampled_from([-np.inf, 3.01]),
    st.sampled_from([0, 0.97]),
)
def test_top_n_per_column_matches_full_sort(
    seed, n_rows, n, threshold, masked_fraction
):
    rng = np.random.default_rng(seed)
    scores = generate_tied_scores(rng, (n_rows, 3))
    scores[rng.random(scores.shape) < masked_fraction] = -np.inf
    rows, columns = arrays.top_n_per_column(scores, n, np.full(3, threshold))
    for column, values in enumerate(scores.T):
        expected = [
            row
            for row, score in brute_force.select_top_n(range(n_rows), values, n)
            if score > threshold
        ]
        assert list(rows[columns == column]) == expected


@settings(deadline=None)
@given(SEEDS, st.integers(0, 60), st.integers(1, 12))
def test_top_n_breaks_ties_by_position(seed, length, n):
    rng = np.random.default_rng(seed)
    scores = generate_tied_scores(rng, (length,))
    positions = rng.permutation(length)
    assert set(positions[arrays.best(scores, positions, n)]) == set(
        dict(brute_force.select_top_n(positions, scores, n))
    )


@settings(deadline=None)
@given(SEEDS, st.floats(0, 1))
def test_sparse_matmul_matches_dense(seed, density):
    rng = np.random.default_rng(seed)
    left = rng.random((20, 9)) * (rng.random((20, 9)) < density)
    right = rng.random((9, 4))
    rows, columns = np.nonzero(left)
    sparse = arrays.SparseRows(
        np.bincount(rows, minlength=20), columns, left[rows, columns], 4
    )
    np.testing.assert_allclose(sparse @ right, left @ right)
