"""Tests for rating filters, normalisation, train/test splits and the rating matrix."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from matinee.operators import ratings as preparing
from matinee.operators.matrix import RatingMatrix
from matinee.operators.splits import kfold_split, train_test_split
from tests import brute_force, samples
from tests.comparing import assert_rows_equal
from tests.samples import create_ratings_df

KEY_COLUMNS = ["user_id", "item_id", "rating"]


@pytest.fixture(params=["plain", "every key is hot"])
def history(request, spark, task_sizes):
    if request.param != "plain":
        task_sizes(hot_key_rows=25, broadcast_rows=0)
    return preparing.filter_valid_ratings(
        spark.createDataFrame(samples.ratings())
    ).repartition(3)


def to_key_tuples(df: pd.DataFrame, *extra_values) -> list[tuple]:
    return [(*row, *extra_values) for row in df[KEY_COLUMNS].itertuples(index=False)]


def test_min_ratings_filter_runs_once_per_side(history):
    expected = brute_force.filter_by_min_count(brute_force.valid(samples.ratings()), 20)
    assert expected.user_id.value_counts().min() < 20
    assert_rows_equal(
        preparing.filter_min_ratings(history, 20).select(KEY_COLUMNS),
        to_key_tuples(expected),
    )


def test_k_core_is_fixed_point_of_min_ratings_filter(history):
    expected = brute_force.valid(samples.ratings())
    while len(filtered := brute_force.filter_by_min_count(expected, 19)) < len(
        expected
    ):
        expected = filtered
    assert len(expected)
    assert_rows_equal(
        preparing.filter_rating_core(history, 19).select(KEY_COLUMNS),
        to_key_tuples(expected),
    )


@pytest.mark.parametrize("sizes", [{}, {"broadcast_rows": 0, "hot_key_rows": 5}])
def test_k_core_drops_pruned_pairs_and_scans_the_rest_once_per_iteration(
    spark, monkeypatch, task_sizes, sizes
):
    task_sizes(**sizes)
    core_rows = [(user, item, 3.0) for user in (100, 101) for item in (0, 100)]
    chain_rows = [(user, user + offset, 3.0) for user in range(2) for offset in (0, 1)]
    single_rating_rows = [(user, 0, 3.0) for user in range(200, 240)]
    materialized_dfs = []
    original_materialize = preparing.materialize
    iteration_dfs = []
    original_written = preparing.written
    monkeypatch.setattr(
        preparing,
        "materialize",
        lambda df: materialized_dfs.append(original_materialize(df))
        or materialized_dfs[-1],
    )
    monkeypatch.setattr(
        preparing,
        "written",
        lambda df, name: iteration_dfs.append(df) or original_written(df, name),
    )
    core_df = preparing.filter_rating_core(
        create_ratings_df(spark, core_rows + chain_rows + single_rating_rows), 2
    )
    assert_rows_equal(core_df.select("user_id", "item_id", "rating"), core_rows)
    assert [pairs_df.count() for pairs_df in materialized_dfs] == [48, 7]
    for df in iteration_dfs:
        scans = (
            df._jdf.queryExecution()
            .optimizedPlan()
            .collectLeaves()
            .mkString("|")
            .split("|")
        )
        assert sum("user_id" in scan and "item_id" in scan for scan in scans) == 1


def test_k_core_of_a_chain_is_empty(spark):
    chain_df = create_ratings_df(
        spark, [(user, user + offset, 3.0) for user in range(4) for offset in (0, 1)]
    )
    assert preparing.filter_rating_core(chain_df, 2).isEmpty()


def test_split_holds_out_20_percent_of_ratings_per_user(history):
    train, test = brute_force.split(brute_force.valid(samples.ratings()))
    assert_rows_equal(
        train_test_split(history).select(*KEY_COLUMNS, "split"),
        to_key_tuples(train, "train") + to_key_tuples(test, "test"),
    )


def test_folds_follow_one_global_order(history):
    folds = brute_force.folds(brute_force.valid(samples.ratings()))
    expected = [
        row
        for fold, (_, test) in enumerate(folds, start=1)
        for row in to_key_tuples(test, fold)
    ]
    assert_rows_equal(kfold_split(history).select(*KEY_COLUMNS, "fold"), expected)


@pytest.mark.parametrize(
    ("n_rows", "sizes"), [(11, [(1, 3), (2, 3), (3, 5)]), (2, [(3, 2)])]
)
def test_last_fold_gets_remainder_even_with_duplicate_rows(spark, n_rows, sizes):
    assert_rows_equal(
        kfold_split(create_ratings_df(spark, [(1, 1, 4.0)] * n_rows), 3)
        .groupBy("fold")
        .count(),
        sizes,
    )


def test_split_keeps_at_least_one_training_row_per_user(spark):
    ratings_df = create_ratings_df(spark, [(1, 1, 4.0), (2, 1, 4.0), (2, 2, 4.0)])
    split_df = train_test_split(ratings_df, test_size=0.9).select("user_id", "split")
    assert_rows_equal(split_df, [(1, "train"), (2, "train"), (2, "test")])


def test_normalize_handles_single_rating_and_zero_variance_users(spark):
    ratings_df = create_ratings_df(
        spark, [(1, 1, 2.0), (1, 2, 4.0), (2, 1, 5.0), *[(3, 1, 3.3)] * 3]
    )
    centered_df, zscore_df = (
        preparing.normalize_ratings(ratings_df, method) for method in ("mean", "zscore")
    )
    zero_variance_rows = [(3, 0.0)] * 3
    assert_rows_equal(
        centered_df.select("user_id", "rating_normalized"),
        [(1, -1.0), (1, 1.0), (2, 0.0), *zero_variance_rows],
    )
    expected = [(1, -(0.5**0.5)), (1, 0.5**0.5), (2, None), *zero_variance_rows]
    assert_rows_equal(
        zscore_df.select("user_id", "rating_normalized"), expected, tolerance=1e-7
    )


def test_implicit_feedback_keeps_every_row(spark):
    ratings_df = create_ratings_df(
        spark,
        [(1, 1, 3.5), (2, 1, 3.0), (3, 1, None), (4, 1, float("nan")), (None, 1, 99.0)],
    )
    feedback_df = preparing.to_implicit_feedback(ratings_df).select(
        "user_id", "feedback"
    )
    assert_rows_equal(feedback_df, [(1, 1), (2, 0), (3, 0), (4, 0), (None, 1)])


def test_duplicate_ratings_are_averaged_in_cells_but_counted_individually_in_means(
    spark,
):
    matrix = RatingMatrix.of(
        create_ratings_df(
            spark, [(1, 1, 5.0), (1, 1, 4.0), (1, 2, 3.0), (2, 2, 2.0), (2, 1, 0.0)]
        )
    )
    assert (matrix.n_cells, matrix.n_ratings, matrix.global_mean) == (3, 4, 3.5)
    assert_rows_equal(
        matrix.centered(), [(1, 1, 0.5, 0.5), (1, 2, -1.0, 0.0), (2, 2, 0.0, 0.0)]
    )
    assert_rows_equal(matrix.pivot([1, 2]), [(1, 4.5, 3.0), (2, 0.0, 2.0)])


def test_summaries_return_rows_for_empty_input(spark):
    empty_df = create_ratings_df(spark, [])
    assert_rows_equal(
        preparing.compute_rating_means(empty_df), [("global", 0, 0, None)]
    )
    assert_rows_equal(
        preparing.summarize_dataset(empty_df, (0, 5)),
        [(min_ratings, 0, 0, 0, 0, None, None) for min_ratings in (0, 5)],
    )


def test_validity_filter_and_column_pruning_are_pushed_down_to_scan(
    spark, sample_folder, capsys
):
    valid_df = preparing.filter_valid_ratings(
        spark.read.parquet(f"{sample_folder}/ratings.parquet")
    )
    preparing.compute_rating_means(valid_df).where(F.col("level") != "global").explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(rating,1.0)" in plan and "rated_at" not in plan


@pytest.mark.parametrize(
    "call",
    [
        lambda df: preparing.normalize_ratings(df, "median"),
        lambda df: train_test_split(df, test_size=1),
        lambda df: kfold_split(df, n_folds=1),
    ],
)
def test_invalid_options_raise_value_error(spark, call):
    with pytest.raises(ValueError):
        call(create_ratings_df(spark, []))
