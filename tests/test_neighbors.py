"""Tests for similarities and neighbour-based predictions on every code path that data skew can trigger."""

from itertools import product

import numpy as np
import pytest

from matinee import NeighborModel, RatingMatrix
from matinee.operators.inverted_index import InvertedIndex, RatingVectors
from tests import brute_force, samples
from tests.comparing import assert_rows_equal
from tests.samples import create_df, create_ratings_df

LAYOUTS = {
    "one tile": {},
    "one hub": {"list_piece": 97},
    "many hubs": {"list_piece": 8},
    "shards": {"list_piece": 60, "tile_entries": 2000},
    "oversized": {
        "list_piece": 97,
        "tile_entries": 120,
        "hot_key_rows": 60,
        "broadcast_rows": 0,
    },
}
THREE_USER_RATINGS = [
    (1, 1, 5.0),
    (1, 2, 4.0),
    (1, 3, 3.0),
    (2, 1, 4.0),
    (2, 2, 5.0),
    (2, 4, 2.0),
]
THREE_USER_RATINGS += [(3, 2, 3.0), (3, 3, 5.0), (3, 4, 4.0)]


@pytest.fixture(scope="module")
def matrix(spark):
    return RatingMatrix.of(spark.createDataFrame(samples.ratings()))


@pytest.fixture(scope="module")
def dense():
    return brute_force.DenseRatingMatrix(brute_force.valid(samples.ratings()))


def test_layouts_produce_hubs_and_wide_vectors(matrix, task_sizes):
    task_sizes(**LAYOUTS["one hub"])
    assert RatingVectors.of(matrix, "user").hubs == [samples.BLOCKBUSTER]
    task_sizes(**LAYOUTS["shards"])
    assert RatingVectors.of(matrix, "item").hubs == [samples.HEAVY_USER]
    vectors = RatingVectors.of(matrix, "user")
    assert vectors.hubs == [samples.BLOCKBUSTER, samples.SECOND_HIT]
    blocks = InvertedIndex.of(vectors).blocks(vectors.entries)
    assert not blocks.whole_index and 0 < blocks.wide.count() < matrix.count("user")


@pytest.mark.parametrize(
    ("side", "layout", "min_common", "exclude_seen"),
    [
        *(("user", layout, 1, True) for layout in LAYOUTS),
        ("user", "many hubs", 3, False),
        ("item", "many hubs", 1, False),
        ("item", "shards", 3, True),
        ("item", "oversized", 1, True),
    ],
)
def test_predictions_and_recommendations_match_brute_force(
    spark, matrix, dense, task_sizes, side, layout, min_common, exclude_seen
):
    task_sizes(**LAYOUTS[layout])
    model = NeighborModel(f"{side}_based", k_neighbors=3, min_common=min_common).fit(
        matrix
    )
    scores = dense.neighbor_scores(side, 3, min_common)
    user_ids = [*dense.users, samples.NEWCOMER]
    pairs = list(product(user_ids, [*dense.items, samples.UNRATED_MOVIE]))
    pairs_df = create_df(
        spark, "user_id item_id", [*pairs, *pairs[:5], (None, 2), (3, None)]
    )

    expected = [
        (*pair, score)
        for pair, score in zip(pairs, dense.predict(scores, *zip(*pairs)))
    ]
    assert_rows_equal(model.predict(pairs_df), expected)
    expected = brute_force.to_ranked_rows(
        dense.lists(scores, user_ids, 7, exclude_seen)
    )
    assert_rows_equal(
        model.recommend(pairs_df, 7, exclude_seen).drop("source"), expected
    )


def test_predicts_for_multiple_k_values_in_one_pass(spark, matrix, dense, task_sizes):
    task_sizes(**LAYOUTS["shards"])
    pairs = list(product(dense.users, [samples.BLOCKBUSTER, *samples.ITEMS[:3]]))
    expected = [
        (*pair, k, score)
        for k in (1, 6)
        for pair, score in zip(
            pairs, dense.predict(dense.neighbor_scores("user", k), *zip(*pairs))
        )
    ]
    assert_rows_equal(
        NeighborModel()
        .fit(matrix)
        .predict_for_each(create_df(spark, "user_id item_id", pairs), (1, 6)),
        expected,
    )


@pytest.mark.parametrize(
    ("method", "scores"),
    [
        ("user_based", [2.983964, 3.396825, 4.684593]),
        ("item_based", [3.475639, 3.381716, 3.625197]),
    ],
)
def test_recommendations_match_worked_example(spark, method, scores):
    model = NeighborModel(method, k_neighbors=2).fit(
        create_ratings_df(spark, THREE_USER_RATINGS)
    )
    model_rows = [
        (user, 1, item, score, "model")
        for user, item, score in zip((1, 2, 3), (4, 3, 1), scores)
    ]
    popular_rows = [(999, 1, 2, 4.0, "popular"), (999, 2, 1, 3.0, "popular")]
    assert_rows_equal(
        model.recommend(create_df(spark, "user_id", [(1,), (2,), (3,), (999,)]), 2),
        model_rows + popular_rows,
        1e-6,
    )
