"""Tests that users who rated a hub item get exact recommendations without an all-pairs comparison."""

import numpy as np
import pyarrow as pa
import pytest

from matinee.operators.gathering import GatheredTile, pack_lists
from matinee.operators.overlaps import HUB_STRIDE, IndexTile
from matinee.operators.votes import best_pairs
from tests import brute_force
from tests.comparing import assert_rows_equal
from tests.test_neighbor_growth import to_ratings_table, sample_ratings


def build_full_tile(ratings: pa.Table, n_hubs: int, depth: int) -> IndexTile:
    """Build a tile in which every user queries every movie except the first ``n_hubs``, which are hubs."""
    df = brute_force.valid(ratings).rename(
        columns={"user_id": "id", "item_id": "feature"}
    )
    ratings_by_user = df.groupby("id").rating
    hub_ratings_df = df[df.feature < n_hubs]
    encoded_hub_ratings = (
        (HUB_STRIDE * hub_ratings_df.feature + hub_ratings_df.rating)
        .groupby(hub_ratings_df.id)
        .agg(list)
    )
    df = df[["id", "feature", "rating"]].assign(
        depth=depth, by_default=True, mean_rating=ratings_by_user.transform("mean")
    )
    df = df.assign(
        norm=ratings_by_user.transform(np.linalg.norm),
        room=df.groupby("feature").id.transform("size"),
    )
    postings_df = df.assign(
        hub_marks=[encoded_hub_ratings.get(user, []) for user in df.id], band=0, draw=0
    )[df.feature >= n_hubs]
    requests = pa.table(df.assign(need=0, shard=0, n_shards=1))
    return GatheredTile(
        requests, iter([pack_lists(pa.table(postings_df))]), list(range(n_hubs)), 1
    )


@pytest.mark.parametrize("exclude_seen", [True, False])
@pytest.mark.parametrize(
    ("n_hubs", "k", "depth"), [(1, 1, 3), (1, 3, 5), (1, 20, 4), (2, 4, 6), (1, 3, 200)]
)
@pytest.mark.parametrize("stars", [[1, 2, 3, 4, 5], [3, 4]])
def test_shared_hub_neighbors_give_exact_recommendations(
    monkeypatch, stars, n_hubs, k, depth, exclude_seen
):
    probabilities = np.append([0.6] * n_hubs, 0.3 / np.arange(1, 151) ** 0.7)
    ratings = to_ratings_table(
        *sample_ratings(np.ones((300, 1)) * probabilities, stars)
    )
    captured_queries = []
    original_nearest_first = IndexTile.nearest_first
    monkeypatch.setattr(
        IndexTile,
        "nearest_first",
        lambda *args: captured_queries.append(args[1]) or original_nearest_first(*args),
    )
    actual = pa.concat_tables(
        map(
            pa.table,
            best_pairs(build_full_tile(ratings, n_hubs, depth), k, True, exclude_seen),
        )
    )

    dense = brute_force.DenseRatingMatrix(brute_force.valid(ratings))
    seen_by_user = brute_force.valid(ratings).groupby("user_id").item_id
    item_ids, expected = np.asarray(dense.items), []
    for user, scores in zip(dense.users, dense.neighbor_scores("user", k)):
        is_candidate = (item_ids >= n_hubs) & ~(
            exclude_seen & np.isin(item_ids, seen_by_user.get_group(user))
        )
        expected += [
            (int(user), *entry)
            for entry in brute_force.select_top_n(
                item_ids[is_candidate], scores[is_candidate], depth
            )
        ]
    assert_rows_equal(actual, expected)
    assert all(np.count_nonzero(query.hub_ratings) != 1 for query in captured_queries)
