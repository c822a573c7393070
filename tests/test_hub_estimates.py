"""Tests that a task emits one row per hub prediction rather than one row per contributing neighbour."""

import numpy as np
import pytest

from matinee import NeighborModel, RatingMatrix
from tests import brute_force
from tests.comparing import assert_rows_equal
from tests.samples import create_df
from tests.test_neighbor_growth import to_ratings_table, sample_ratings


@pytest.mark.parametrize("n_hubs", [1, 2])
def test_hub_predictions_are_aggregated_within_each_task(
    spark, task_sizes, work, n_hubs
):
    task_sizes(routed_products=0, list_piece=100)
    # Synthetic data: most users rate the hubs, and some rate nothing else.
    ratings = to_ratings_table(
        *sample_ratings(
            np.ones((200, 1)) * np.append([0.8] * n_hubs, np.full(60, 0.04)),
            [1, 2, 4, 4.5],
        )
    )
    dense = brute_force.DenseRatingMatrix(brute_force.valid(ratings))
    model = NeighborModel("user_based").fit(
        RatingMatrix.of(spark.createDataFrame(ratings))
    )
    assert sorted(model.state()["hubs"]) == list(range(n_hubs))

    pairs = [(user, hub) for user in dense.users.tolist() for hub in range(n_hubs)]
    expected = []
    for k in (2, 9):
        scores = dense.predict(dense.neighbor_scores("user", k), *zip(*pairs))
        expected += [(*pair, k, score) for pair, score in zip(pairs, scores)]
    assert_rows_equal(
        model.predict_for_each(create_df(spark, "user_id item_id", pairs), [2, 9]),
        expected,
    )
    assert work()["rows_returned"] <= len(expected)
