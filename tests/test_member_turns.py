"""Tests that the members of a hybrid model generate recommendations sequentially on a large matrix."""

from matinee import HybridModel
from matinee.models.base import Recommender
from tests.turns import ConcurrencyTracker, create_large_matrix


def test_hybrid_members_recommend_sequentially(spark, task_sizes, monkeypatch):
    matrix = create_large_matrix(spark, task_sizes)
    model = HybridModel()
    tracker = ConcurrencyTracker()
    recs_df = spark.range(1).selectExpr(
        "id AS user_id", "1 AS rank", "id AS item_id", "1D AS score"
    )
    for member in model.members.values():
        monkeypatch.setattr(
            Recommender.restore(member, matrix), "recommend", tracker.returning(recs_df)
        )
    assert model.member_lists(recs_df, 1).count() == 3
    assert tracker.at_once == [1, 1, 1]
