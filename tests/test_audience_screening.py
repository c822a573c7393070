"""Tests that pair scoring in a large tile scales with the movie's term count, not the profile's much larger one."""

import numpy as np
import pyarrow as pa

from matinee.functions import arrays
from matinee.operators.contest import TopKAccumulator
from matinee.operators.impacts import SparseVectors, search_longer_vectors


def as_columns(vectors: np.ndarray) -> dict[str, pa.Array]:
    lengths = np.count_nonzero(vectors, axis=1)
    nonzero = np.nonzero(vectors)
    return {
        "terms": arrays.to_list_array(lengths, nonzero[1]),
        "weights": arrays.to_list_array(lengths, vectors[nonzero]),
    }


def test_audience_search_is_exact_without_per_pair_profile_scans(monkeypatch):
    rng = np.random.default_rng(0)
    entries_read = []
    original_products = SparseVectors.products
    movies, profiles = (
        arrays.normalize_rows(
            rng.random((count, 200)) * (rng.random((count, 200)) < density)
        )
        for count, density in ((1100, 0.02), (6000, 0.3))
    )
    profiles[::7] = profiles[0]
    query_columns = {
        "query_id": np.arange(1100),
        "item_id": pa.nulls(1100, pa.int64()),
        "floor": np.zeros(1100),
    }
    accumulator = TopKAccumulator(pa.table(query_columns | as_columns(movies)), 20)

    def spy_on_products(vectors, indices, *args):
        entries_read.append(vectors.lengths[indices].sum())
        return original_products(vectors, indices, *args)

    monkeypatch.setattr(SparseVectors, "products", spy_on_products)
    for shard in np.split(rng.permutation(6000), 3):
        shard_search = accumulator.contest_with(
            pa.table({"item_id": shard} | as_columns(profiles[shard]))
        )
        search_longer_vectors(shard_search)
        accumulator.record(shard_search.winners())

    scores = movies @ profiles.T
    actual = accumulator.winners()
    top_users = np.argsort(-scores.round(9), axis=1, kind="stable")[:, :20]
    expected = [
        (movie, user)
        for movie, users in enumerate(top_users)
        for user in users
        if scores[movie, user] > 0
    ]
    assert list(zip(actual["query_id"], actual["item_id"])) == expected
    np.testing.assert_allclose(
        actual["score"], scores[actual["query_id"], actual["item_id"]], atol=1e-12
    )
    assert sum(entries_read) < scores.size
