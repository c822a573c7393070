"""Tests that a packed block of requests serialises to a few bytes per request."""

import numpy as np
import pyarrow as pa

from matinee.operators.gathering import pack_requests, unpack_requests
from matinee.operators.grid import to_bytes


def test_request_packing_is_compact_and_lossless():
    rng = np.random.default_rng(0)
    vector_ids, features = np.divmod(
        np.sort(rng.choice(2000 * 20_000, 60_000, replace=False)), 20_000
    )
    is_unrated = rng.random(len(vector_ids)) < 0.1
    rating_columns = {
        "rating": rng.integers(1, 6, len(vector_ids)).astype(float),
        "norm": rng.random(2000)[vector_ids] + 1,
        "mean_rating": rng.random(2000)[vector_ids] + 1,
    }
    key_columns = {
        "id": vector_ids * 2**33,
        "feature": features * 7 - 2**40,
        "room": features % 50,
    }
    requests = pa.table(
        key_columns
        | {
            name: pa.array(values, mask=is_unrated)
            for name, values in rating_columns.items()
        }
    )

    packed = pack_requests(requests)
    assert len(to_bytes(packed, "zstd")) < len(to_bytes(requests)) / 2
    unpacked = unpack_requests(packed).sort_by(
        [("id", "ascending"), ("feature", "ascending")]
    )
    for name, values in key_columns.items():
        np.testing.assert_array_equal(unpacked[name], values)
    for name, values in rating_columns.items():
        np.testing.assert_array_equal(
            unpacked[name].to_numpy()[~is_unrated], values[~is_unrated]
        )
    assert np.isnan(unpacked["rating"].to_numpy()[is_unrated]).all()
