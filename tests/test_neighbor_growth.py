"""Tests for how neighbour search cost scales with data size, and that pruning never changes the results."""

from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from matinee import NeighborModel
from matinee.operators import neighbor_lists, neighbors
from matinee.operators.box_tree import ANY_AXIS, BoxTree
from tests import brute_force, samples
from tests.comparing import assert_rows_equal


def to_ratings_table(
    user_ids: np.ndarray, item_ids: np.ndarray, rating_values: np.ndarray
) -> pa.Table:
    return samples.create_ratings_table(
        list(
            zip(
                user_ids.tolist(),
                item_ids.tolist(),
                rating_values.astype(float).tolist(),
            )
        )
    )


def sample_ratings(
    probabilities: np.ndarray, rating_choices: list[float], seed: int = 0
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sample user-item pairs using the ``probabilities`` matrix and return their user ids, item ids and random ratings."""
    rng = np.random.default_rng(seed)
    user_ids, item_ids = np.nonzero(rng.random(probabilities.shape) < probabilities)
    return user_ids, item_ids, rng.choice(rating_choices, len(user_ids))


def assert_exact_lists(
    spark, ratings: pa.Table, side: str, n: int = 5, exclude_seen: bool = True
) -> None:
    dense = brute_force.DenseRatingMatrix(brute_force.valid(ratings))
    ratings_df = spark.createDataFrame(ratings)
    recs_df = (
        NeighborModel(f"{side}_based", k_neighbors=3)
        .fit(ratings_df)
        .recommend(ratings_df, n, exclude_seen)
    )
    expected = dense.lists(dense.neighbor_scores(side, 3), dense.users, n, exclude_seen)
    assert_rows_equal(recs_df.drop("source"), brute_force.to_ranked_rows(expected))


@pytest.mark.parametrize("side", ["user", "item"])
def test_tile_bytes_scale_near_linearly_with_disjoint_copies(
    spark, task_sizes, work, side
):
    task_sizes(tile_entries=2400, list_piece=100)
    # Each copy has a hub item. No prediction reaches the maximum rating, which would allow early termination for that user.
    user_ids, item_ids, rating_values = sample_ratings(
        np.ones((400, 1)) * np.append(0.4, np.full(399, 0.015)), [2.5, 3, 3.5, 4]
    )
    tile_bytes = {}
    for n_copies in (1, 4):
        copy_offsets = np.arange(n_copies)[:, None]
        remapped_ids = (
            (n_copies * ids + copy_offsets).ravel() for ids in (user_ids, item_ids)
        )
        assert_exact_lists(
            spark,
            to_ratings_table(*remapped_ids, np.tile(rating_values, n_copies)),
            side,
        )
        tile_bytes[n_copies] = work()["tile_bytes"]
    assert tile_bytes[4] <= 5 * tile_bytes[1]


def test_upper_bound_pruning_reduces_tile_bytes(spark, task_sizes, work, monkeypatch):
    task_sizes(tile_entries=24_000, list_piece=200, tile_side=100)
    # Every user rates movie 0, so all users are neighbours. Only every tenth movie has ratings above three stars.
    user_ids, item_ids, rating_values = sample_ratings(
        np.ones((600, 1)) * np.append(1, np.full(4999, 0.005)), [2, 2.5, 3]
    )
    ratings = to_ratings_table(
        user_ids, item_ids, rating_values + 1.5 * (item_ids % 10 == 1)
    )
    assert_exact_lists(spark, ratings, "user")
    bytes_with_pruning = work()["tile_bytes"]
    original_band_of = neighbor_lists.band_of
    monkeypatch.setattr(
        neighbor_lists, "band_of", lambda gain: original_band_of(0 * gain)
    )
    assert_exact_lists(spark, ratings, "user")
    assert bytes_with_pruning < 0.8 * work()["tile_bytes"]


def test_search_terminates_early_for_users_with_max_scores(
    spark, task_sizes, monkeypatch
):
    task_sizes(tile_entries=8000)
    monkeypatch.delattr(neighbor_lists.Ballots, "count_where_heard")
    assert_exact_lists(
        spark,
        to_ratings_table(*sample_ratings(np.full((300, 1000), 0.02), [5])),
        "user",
    )


@pytest.mark.parametrize("side", ["user", "item"])
def test_items_without_neighbor_ratings_are_candidates_in_every_id_range(
    spark, task_sizes, side
):
    task_sizes(tile_entries=800)
    # The first user has rated all movies with low ids, and n exceeds the size of the first range of movies scanned.
    user_ids, item_ids, rating_values = sample_ratings(
        np.vstack([np.arange(300) < 60, np.full((149, 300), 0.01)]), [1, 2, 3, 4, 5]
    )
    assert_exact_lists(
        spark, to_ratings_table(user_ids, item_ids, rating_values), side, n=120
    )


@pytest.mark.parametrize("side", ["user", "item"])
def test_tiles_apply_per_user_recommendation_limits(spark, task_sizes, work, side):
    task_sizes(tile_entries=40_000)
    ratings = to_ratings_table(
        *sample_ratings(np.full((200, 1500), 0.025), [2, 3, 3.5, 4])
    )
    dense = brute_force.DenseRatingMatrix(brute_force.valid(ratings))
    ratings_df = spark.createDataFrame(ratings)
    model = NeighborModel(f"{side}_based", k_neighbors=3).fit(ratings_df)
    expected_top_100 = brute_force.to_ranked_rows(
        dense.lists(dense.neighbor_scores(side, 3), dense.users, 100)
    )
    expected = [
        row for row in expected_top_100 if row[0] == 0 or row[1] <= 1 + row[0] % 3
    ]
    assert_rows_equal(
        model.recommend_each(
            ratings_df, F.expr("IF(user_id = 0, 100, 1 + user_id % 3)")
        ).drop("source"),
        expected,
    )
    n_rows_with_limits = work()["rows_returned"]
    assert_rows_equal(model.recommend(ratings_df, 100).drop("source"), expected_top_100)
    assert n_rows_with_limits < work()["rows_returned"] / 10


@pytest.mark.parametrize("needed", [ANY_AXIS, 2])
def test_tree_visits_every_leaf_with_inner_product_above_threshold(needed):
    rng = np.random.default_rng(0)
    vectors, queries = (
        rng.random((count, 6)) * (rng.random((count, 6)) < 0.5) / 3
        for count in (3000, 200)
    )
    vectors[:500] = vectors[0]
    inner_products = (
        queries @ vectors.T * (vectors[:, needed] > 0 if needed != ANY_AXIS else 1)
    )
    thresholds = np.sort(inner_products)[:, -10]
    tree = BoxTree.grow(vectors, 16)
    leaves = tree.leaves_of(vectors)
    visited = np.zeros(inner_products.shape, bool)
    for queries_by_leaf in tree.visits(
        queries, thresholds, np.full(len(queries), needed)
    ):
        for leaf, query_indices in queries_by_leaf.items():
            visited[np.ix_(query_indices, leaves == leaf)] = True
    assert visited[inner_products > thresholds[:, None]].all() and visited.mean() < 0.2


def add_popular_movies(input_dir: str, n_movies: int = 16) -> pa.Table:
    """Return the ratings in ``input_dir`` plus synthetic ones for ``n_movies`` new movies, each rated by about 40% of users."""
    base_ratings = pq.read_table(
        f"{input_dir}/ratings.parquet", columns=list(samples.RATING_COLUMNS)
    )
    user_ids = np.unique(base_ratings["user_id"].drop_null())
    user_indices, item_indices, rating_values = sample_ratings(
        np.full((len(user_ids), n_movies), 0.4), [2, 3, 4, 5]
    )
    return pa.concat_tables(
        [
            base_ratings,
            to_ratings_table(user_ids[user_indices], -1 - item_indices, rating_values),
        ],
        promote_options="default",
    )
