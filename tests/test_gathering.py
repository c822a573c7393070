"""Tests that neighbour searches on a streamed index are exact and shuffle no replicated posting lists."""

from itertools import product

import numpy as np
import pytest

from matinee import NeighborModel, RatingMatrix
from matinee.operators.inverted_index import InvertedIndex
from tests import brute_force
from tests.comparing import assert_rows_equal
from tests.samples import create_df
from tests.test_neighbor_growth import to_ratings_table, sample_ratings

# Synthetic data: movie 0 is a hub in user-based search, and its vector is too large for one task in item-based search.
RATINGS = to_ratings_table(
    *sample_ratings(
        np.ones((200, 1)) * np.append(0.9, np.full(119, 0.06)), [1, 2, 10 / 3, 4, 4.5]
    )
)
STREAMING_SETTINGS = {"routed_products": 0, "tile_entries": 2400, "list_piece": 100}


@pytest.fixture
def dense(task_sizes, monkeypatch):
    task_sizes(**STREAMING_SETTINGS)
    original_send = InvertedIndex.send

    def send_and_check_replication(index, blocks):
        replicated_df = original_send(index, blocks)
        assert (replicated_df.selectExpr("sum(size(id))").first()[0] or 0) <= 2 * len(
            RATINGS
        )
        return replicated_df

    monkeypatch.setattr(InvertedIndex, "send", send_and_check_replication)
    return brute_force.DenseRatingMatrix(brute_force.valid(RATINGS))


@pytest.fixture(scope="module")
def matrix(spark):
    return RatingMatrix.of(spark.createDataFrame(RATINGS))


@pytest.mark.parametrize("side", ["user", "item"])
def test_predictions_do_not_replicate_posting_lists(spark, matrix, dense, side):
    pairs = list(product(range(0, 200, 2), range(0, 120, 3)))
    expected_scores = dense.predict(dense.neighbor_scores(side, 3), *zip(*pairs))
    predictions_df = (
        NeighborModel(f"{side}_based", 3)
        .fit(matrix)
        .predict(create_df(spark, "user_id item_id", pairs))
    )
    assert_rows_equal(
        predictions_df, [(*pair, score) for pair, score in zip(pairs, expected_scores)]
    )
