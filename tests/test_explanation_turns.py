"""Tests that the two explanation types are computed sequentially when the rating matrix is large."""

from matinee import NeighborModel
from matinee.models import combined
from tests.turns import ConcurrencyTracker, create_large_matrix


def test_explanations_are_computed_sequentially(spark, task_sizes, monkeypatch):
    model = NeighborModel().fit_on_demand(create_large_matrix(spark, task_sizes))
    tracker = ConcurrencyTracker()
    pairs = spark.range(1).selectExpr("id AS user_id", "id AS item_id")
    monkeypatch.setattr(
        model,
        "predict",
        tracker.returning(pairs.selectExpr("*", "4.5D AS predicted_rating")),
    )
    liked_movies = pairs.selectExpr(
        "*", "7L AS liked_item_id", "0.5D AS liked_similarity"
    )
    monkeypatch.setattr(
        combined, "similar_liked_movies", tracker.returning(liked_movies)
    )
    assert len(combined.explain(pairs, model, None).first().reasons) == 2
    assert tracker.at_once == [1, 1]
