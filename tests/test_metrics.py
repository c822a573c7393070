"""Tests for evaluation metrics, using recommendation lists small enough to verify by hand."""

import pytest

from matinee import NeighborModel, TextIndex
from matinee.operators import metrics
from matinee.plans.evaluation import Holdout, evaluate
from tests.comparing import assert_rows_equal
from tests.samples import create_df, create_ratings_df


@pytest.fixture(scope="module")
def lists(spark):
    rows = [
        ("a", 1, 1, 10),
        ("a", 1, 2, 11),
        ("a", 1, 3, 12),
        ("a", 2, 1, 10),
        ("b", 3, 1, 99),
    ]
    return create_df(spark, "model_name user_id rank item_id", rows)


def test_users_without_relevant_movies_are_skipped(spark, lists):
    test_df = create_ratings_df(
        spark,
        [
            (1, 11, 4.0),
            (1, 11, 5.0),
            (1, 50, 5.0),
            (1, 10, 3.5),
            (2, 10, 9.0),
            (4, 10, 5.0),
        ],
    )
    metrics_df = metrics.compute_ranking_metrics(
        lists, metrics.get_relevant_items(test_df), (1, 4)
    ).drop("n_hits")
    zero_hit_rows = [
        ("a", 1, 1, 0.0, 0.0, 0.0),
        ("b", 1, 0, 0.0, 0.0, 0.0),
        ("b", 4, 0, 0.0, 0.0, 0.0),
    ]
    assert_rows_equal(metrics_df, [("a", 4, 1, 1 / 4, 1 / 2, 1 / 3), *zero_hit_rows])


def test_unrated_movies_count_for_coverage_and_have_novelty_ten(spark, lists):
    item_counts_df = metrics.count_ratings_per_item(
        create_ratings_df(spark, [*[(1, 10, 3.0)] * 4, (1, 11, 3.0)])
    )
    metrics_df = metrics.compute_coverage_and_novelty(lists, item_counts_df).select(
        "model_name", "n_users", "coverage", "avg_novelty", "n_evaluated"
    )
    assert_rows_equal(
        metrics_df, [("a", 2, 1.5, (0 + 2 + 10 + 0) / 4, 4), ("b", 1, 0.5, 10.0, 1)]
    )


def test_diversity_requires_two_catalogued_movies(spark, lists):
    index = TextIndex.of(
        create_df(spark, "item_id genres", [(10, "War"), (11, "War"), (12, None)]), []
    )
    assert_rows_equal(
        metrics.intra_list_diversity(lists, index), [("a", 1, 2 / 3), ("b", 0, 0.0)]
    )


def test_evaluate_matches_worked_example(spark):
    train_df = create_ratings_df(
        spark,
        [(1, 1, 5.0), (1, 2, 4.0), (2, 1, 3.0), (2, 3, 5.0), (3, 2, 4.0), (3, 3, 3.0)],
    )
    holdout = Holdout.given(
        train_df,
        create_ratings_df(spark, [(1, 3, 4.0), (2, 2, 4.0), (3, 1, 5.0), (3, 1, None)]),
    )
    result = evaluate(NeighborModel().fit(holdout.train), holdout, k_values=(2,))
    error_metrics = {
        "n_train": 6,
        "n_test": 3,
        "n_predictions": 3,
        "rmse": 1.088026,
        "mae": 0.830297,
    }
    ranking_metrics = {"precision_at_2": 0.5, "recall_at_2": 1, "f1_at_2": 2 / 3}
    coverage_metrics = {
        "coverage": 1,
        "unique_items": 3,
        "avg_novelty": 0,
        "n_evaluated": 3,
    }
    assert result == pytest.approx(
        error_metrics | ranking_metrics | coverage_metrics, abs=1e-6
    )
