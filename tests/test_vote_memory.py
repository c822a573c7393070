"""Tests that a tile stores its votes compactly, with at most two copies in memory."""

import tracemalloc

import numpy as np
import pyarrow as pa

from matinee.functions import arrays
from matinee.operators.gathering import GatheredTile, pack_lists
from matinee.operators.votes import best_pairs

N_USERS, N_MOVIES, N_PARTS = 2000, 500, 20


def test_peak_memory_is_under_fifty_bytes_per_vote():
    user_ids, movie_ids = np.divmod(np.arange(N_USERS * N_MOVIES), N_MOVIES)
    constant_columns = {
        "norm": 100.0,
        "mean_rating": 3.0,
        "band": 0,
        "depth": 2,
        "by_default": True,
        "draw": 0,
    }
    entries = pa.table(
        {
            "id": user_ids,
            "feature": movie_ids,
            "rating": np.where(np.isin(movie_ids, [7, 9]), 4.5, 3.0),
        }
        | {"hub_marks": arrays.to_list_array(np.zeros(len(user_ids), int), np.zeros(0))}
        | {
            name: np.full(len(user_ids), value)
            for name, value in constant_columns.items()
        }
    )
    partitions = [
        pack_lists(entries.filter(user_ids % N_PARTS == partition_id))
        for partition_id in range(N_PARTS)
    ]
    query_row = {
        "id": -1,
        "feature": 0,
        "rating": 3.0,
        "norm": 3.0,
        "mean_rating": 3.0,
        "room": N_USERS,
        "depth": 2,
    }
    requests = pa.Table.from_pylist(
        [query_row | {"need": 0, "by_default": True, "shard": 0, "n_shards": 1}]
    )
    tracemalloc.start()
    try:
        results = best_pairs(
            GatheredTile(requests, iter(partitions), [], 1), 50, True, True
        )
        current_bytes, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    (top_pairs,) = results
    assert top_pairs["feature"].tolist() == [7, 9]
    np.testing.assert_allclose(top_pairs["score"], 4.5)
    assert current_bytes < 20 * len(user_ids)
    assert peak_bytes < 50 * len(user_ids)
