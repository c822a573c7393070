"""Tests that wide vectors read a streamed index in place, without shuffling its posting lists."""

import numpy as np

from matinee import NeighborModel, RatingMatrix
from matinee.operators.inverted_index import InvertedIndex, RatingVectors
from tests import brute_force
from tests.comparing import assert_rows_equal
from tests.samples import create_df
from tests.test_neighbor_growth import to_ratings_table, sample_ratings

# Synthetic data: three movie vectors are too wide for one task and have too many raters to fit in one group.
RATINGS = to_ratings_table(
    *sample_ratings(
        np.ones((200, 1)) * np.append([0.9] * 3, np.full(117, 0.06)),
        [1, 2, 10 / 3, 4, 4.5],
    )
)


def test_posting_lists_are_not_shuffled_to_wide_vectors(spark, task_sizes, monkeypatch):
    task_sizes(routed_products=0, tile_entries=1600)
    monkeypatch.delattr(InvertedIndex, "with_members")
    matrix = RatingMatrix.of(spark.createDataFrame(RATINGS))
    dense_matrix = brute_force.DenseRatingMatrix(brute_force.valid(RATINGS))
    index = InvertedIndex.of(RatingVectors.of(matrix, "item"))
    assert_rows_equal(index.blocks(index.members).wide, [(0,), (1,), (2,)])

    pairs = [(user_id, item_id) for user_id in range(0, 200, 2) for item_id in range(6)]
    expected_scores = dense_matrix.predict(
        dense_matrix.neighbor_scores("item", 3), *zip(*pairs)
    )
    predictions_df = (
        NeighborModel("item_based", 3)
        .fit(matrix)
        .predict(create_df(spark, "user_id item_id", pairs))
    )
    assert_rows_equal(
        predictions_df, [(*pair, score) for pair, score in zip(pairs, expected_scores)]
    )
