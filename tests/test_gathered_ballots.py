"""Tests that kNN recommendations from a streamed index are exact and shuffle no replicated neighbour ratings."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from matinee import NeighborModel
from matinee.operators.ballots import Ballots
from tests import brute_force
from tests.comparing import assert_rows_equal
from tests.test_gathering import RATINGS, STREAMING_SETTINGS
from tests.test_neighbor_growth import (
    to_ratings_table,
    assert_exact_lists,
    sample_ratings,
)


@pytest.fixture(autouse=True)
def without_copies(task_sizes, monkeypatch):
    task_sizes(**STREAMING_SETTINGS)
    monkeypatch.delattr(Ballots, "_count")


@pytest.mark.parametrize("side", ["user", "item"])
def test_recommendations_with_a_hub_item_are_exact(spark, side):
    assert_exact_lists(spark, RATINGS, side)


@pytest.mark.parametrize("side", ["user", "item"])
def test_items_without_neighbor_ratings_fill_variable_length_lists_across_shards(
    spark, task_sizes, side
):
    task_sizes(tile_entries=300)
    ratings = to_ratings_table(
        *sample_ratings(np.full((150, 300), 0.01), [1, 2, 3, 4, 5])
    )
    dense = brute_force.DenseRatingMatrix(brute_force.valid(ratings))
    ratings_df = spark.createDataFrame(ratings)
    expected_top_60 = brute_force.to_ranked_rows(
        dense.lists(dense.neighbor_scores(side, 3), dense.users, 60)
    )
    model = NeighborModel(f"{side}_based", k_neighbors=3).fit(ratings_df)
    recs_df = model.recommend_each(ratings_df, F.expr("IF(user_id % 2 = 0, 60, 2)"))
    assert_rows_equal(
        recs_df.drop("source"),
        [row for row in expected_top_60 if row[0] % 2 == 0 or row[1] <= 2],
    )
