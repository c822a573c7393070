"""Test that bulk factor predictions do not copy a vector for each user-item pair."""

import numpy as np

from matinee import FactorModel
from matinee.operators.factor_scoring import FactorPredictor


def test_streamed_predictions_match_join_based_predictions(
    spark, task_sizes, monkeypatch
):
    vectors = np.random.default_rng(0).normal(size=(50, 4)).tolist()
    users = spark.createDataFrame(
        list(enumerate(vectors[:20])), "user_id long, factors array<double>"
    )
    movies = spark.createDataFrame(
        list(enumerate(vectors[20:])), "item_id long, factors array<double>"
    )
    # Users 0 and 1 have no ratings; user ids >= 20 and movie ids >= 30 have no factor vector.
    ratings = spark.range(2, 22).selectExpr(
        "id AS user_id", "id AS item_id", "1D + id % 5 AS rating"
    )
    pairs = spark.range(24 * 33).selectExpr(
        "id div 33 AS user_id", "id % 33 AS item_id"
    )
    model = FactorModel.from_vectors(ratings, users, movies, n_factors=4)
    expected = sorted(model.predict(pairs).collect())
    assert {row.source for row in expected} == {"model", "user_mean", "global_mean"}

    task_sizes(routed_products=0, tile_entries=100)
    monkeypatch.delattr(FactorPredictor, "with_predictions")
    assert sorted(model.predict(pairs).collect()) == expected
