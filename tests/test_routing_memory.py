"""Test that shard routing uses little more memory than its output."""

import tracemalloc

import numpy as np
import pyarrow as pa

from matinee.operators.impacts import ImpactOrderedPostings, QueryProbes, SparseVectors
from matinee.operators.term_index import _select_candidate_shards


def measure_routing_memory(n_queries: int, n_shards: int) -> tuple[pa.ListArray, int]:
    """Route queries whose two terms occur in every shard, and return the candidate shards and peak memory in bytes."""
    shards = np.tile(np.arange(n_shards), 2)
    shard_index = ImpactOrderedPostings(
        np.repeat([0, 1], n_shards), 2.0 - shards / n_shards, shards
    )
    queries = SparseVectors.of(
        pa.array([[0, 1]] * n_queries), pa.array([[0.6, 0.8]] * n_queries)
    )
    probes = QueryProbes.by_ratio(queries, np.ones(3), np.ones(n_queries))
    tracemalloc.start()
    try:
        candidates = _select_candidate_shards(
            probes, np.zeros(n_queries), shard_index, np.zeros(2 * n_queries, bool)
        )
        return candidates, tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_routing_memory_is_bounded_with_many_shards():
    candidates, peak_bytes = measure_routing_memory(10_000, 200)
    np.testing.assert_array_equal(candidates.flatten(), np.tile(np.arange(200), 10_000))
    assert candidates.value_lengths().to_pylist() == [200] * 10_000
    assert peak_bytes < 48 << 20
