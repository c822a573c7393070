"""Tests that coordinate descent processes a large block in small chunks and matches row-by-row results."""

import tracemalloc

import numpy as np

from matinee.operators.factorization import _coordinate_descent


def test_chunking_limits_peak_memory_and_matches_per_row_results():
    rng = np.random.default_rng(0)
    fixed_factors = rng.random((40, 8))
    initial = rng.random((50_000, 8))
    product = 20 * rng.random((50_000, 8))
    gram = fixed_factors.T @ fixed_factors
    tracemalloc.start()
    try:
        updated = _coordinate_descent(initial, product, gram)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    for row in (0, 2047, 2048, 49_999):
        np.testing.assert_allclose(
            updated[row],
            _coordinate_descent(initial[[row]], product[[row]], gram)[0],
            atol=1e-12,
        )
    assert peak_bytes < 1.5 * initial.nbytes
