"""Test that content search releases each dense query chunk before materialising the next."""

import weakref

import numpy as np
import pyarrow as pa

from matinee.operators import impacts
from matinee.operators.contest import TileTopK


def test_only_one_dense_query_chunk_is_held_in_memory(monkeypatch):
    def make_vectors(count: int) -> dict[str, list]:
        return {"terms": [[0]] * count, "weights": [[1.0]] * count}

    def spy_to_dense(vectors, *args):
        assert all(ref() is None for ref in chunk_refs)
        chunk_refs.append(weakref.ref(dense := original_to_dense(vectors, *args)))
        return dense

    chunk_refs = []
    original_to_dense = impacts.SparseVectors.spelled_out
    queries = {
        "query_id": np.arange(6),
        "item_id": pa.nulls(6, pa.int64()),
        "floor": np.zeros(6),
    }
    items = {"item_id": np.arange(4), "shard": [0] * 4, "shards": [[0]] * 4}
    top_k = TileTopK(
        pa.table(queries | make_vectors(6)), pa.table(items | make_vectors(4)), 2
    )
    monkeypatch.setattr(impacts, "DENSE_CELLS", 2)
    monkeypatch.setattr(impacts.SparseVectors, "spelled_out", spy_to_dense)
    impacts.search_listed(top_k, impacts.counts_to_scales(np.array([4])))
    assert len(chunk_refs) == 3
    assert top_k.winners()["item_id"].tolist() == [0, 1] * 6
