"""Test that content search uses little memory even when the score threshold prunes nothing."""

import tracemalloc

import numpy as np
import pyarrow as pa

from matinee.operators.contest import TileTopK
from matinee.operators.impacts import counts_to_scales, search_listed


def test_search_memory_is_bounded_when_all_scores_tie():
    def make_vectors(count: int) -> dict[str, list]:
        return {"terms": [[0]] * count, "weights": [[1.0]] * count}

    queries = {
        "query_id": np.arange(8000),
        "item_id": pa.nulls(8000, pa.int64()),
        "floor": np.zeros(8000),
    }
    items = {"item_id": np.arange(900), "shard": [0] * 900, "shards": [[0]] * 900}
    top_k = TileTopK(
        pa.table(queries | make_vectors(8000)), pa.table(items | make_vectors(900)), 2
    )
    tracemalloc.start()
    try:
        search_listed(top_k, counts_to_scales(np.array([900])))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert top_k.winners()["item_id"].tolist() == [0, 1] * 8000
    assert peak_bytes < 128 << 20
