"""Tests that cross-validation on large folds needs disk space for only one step of one fold at a time."""

import numpy as np

from matinee import NeighborModel, RatingMatrix
from matinee.operators.inverted_index import RatingVectors
from matinee.operators.neighbor_lists import _CandidateScan
from matinee.plans import evaluation
from tests.test_neighbor_growth import to_ratings_table, sample_ratings
from tests.turns import ConcurrencyTracker, create_large_matrix


def test_prediction_and_recommendation_metrics_run_sequentially(
    spark, task_sizes, monkeypatch
):
    matrix = create_large_matrix(spark, task_sizes)
    tracker = ConcurrencyTracker()
    monkeypatch.setattr(
        evaluation, "prediction_error", tracker.returning({"rmse": 1.0})
    )
    monkeypatch.setattr(
        evaluation.Evaluator, "_list_quality", tracker.returning({"coverage": 0.5})
    )
    result = evaluation.evaluate(
        NeighborModel().fit_on_demand(matrix),
        evaluation.Holdout(matrix, matrix.cells, 1),
    )
    assert (result["rmse"], result["coverage"]) == (1.0, 0.5)
    assert tracker.at_once == [1, 1]


def test_item_block_count_is_limited_by_user_shard_count(spark, task_sizes):
    matrix = RatingMatrix.of(
        spark.createDataFrame(
            to_ratings_table(
                *sample_ratings(np.full((600, 120), 0.05), [1, 2, 3, 4, 5])
            )
        )
    )
    task_sizes(routed_products=0, tile_entries=1000)
    scan = _CandidateScan(
        RatingVectors.of(matrix, "item"), k=5, n=1, exclude_seen=False
    )
    query_users_df = matrix.users.selectExpr(
        "user_id", "mean_rating", "n_cells", "1 AS depth"
    )
    scores_df = scan._on_head(query_users_df, matrix.items.orderBy("item_id").limit(6))
    rows_per_user = [
        row["count"] for row in scores_df.groupBy("feature").count().collect()
    ]
    assert len(rows_per_user) == matrix.count("user")
    assert max(rows_per_user) <= 2
