"""Tests that hub and non-hub features of a large matrix are scored sequentially to limit peak disk usage."""

from matinee.operators.inverted_index import RatingVectors
from matinee.operators.neighbors import union_hub_scores
from tests.turns import ConcurrencyTracker, create_large_matrix


def test_hub_and_non_hub_features_are_scored_sequentially(spark, task_sizes):
    matrix = create_large_matrix(spark, task_sizes)
    tracker = ConcurrencyTracker()
    vectors = RatingVectors(matrix, "user", matrix.cells, [1], 0.0, 1)
    assert (
        union_hub_scores(
            vectors,
            tracker.returning(spark.range(2)),
            tracker.returning(spark.range(3)),
        ).count()
        == 5
    )
    assert tracker.at_once == [1, 1]
