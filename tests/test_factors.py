"""Tests for matrix factorisation and for serving predictions and recommendations from factors."""

import logging

import numpy as np
import pytest
from pyspark import TaskContext

from matinee import FactorModel, RatingMatrix
from matinee.functions import arrays
from matinee.operators import products
from matinee.operators.factor_scoring import fold_in
from matinee.operators.factor_search import top_n_by_inner_product
from tests import brute_force, samples
from tests.comparing import assert_rows_equal
from tests.samples import create_df, create_ratings_df


@pytest.fixture(scope="module")
def matrix(spark):
    return RatingMatrix.of(spark.createDataFrame(samples.ratings()))


@pytest.fixture(scope="module")
def dense():
    return brute_force.DenseRatingMatrix(brute_force.valid(samples.ratings()))


@pytest.fixture(scope="module")
def svd(matrix):
    return FactorModel("svd", n_factors=4).fit(matrix)


def collect_factor_matrices(model: FactorModel) -> list[np.ndarray]:
    return [
        np.array([row.factors for row in sorted(factors_df.collect())])
        for factors_df in model.state().values()
    ]


def test_svd_finds_the_largest_singular_values(svd, dense):
    user_factors, _ = collect_factor_matrices(svd)
    np.testing.assert_allclose(
        np.linalg.norm(user_factors, axis=0),
        np.linalg.svdvals(dense.centered)[:4],
        rtol=2e-3,
    )


def test_factors_are_independent_of_block_size_and_hot_key_splitting(
    matrix, svd, task_sizes
):
    task_sizes(tile_entries=700, hot_key_rows=50, broadcast_rows=0)
    for actual, expected in zip(
        collect_factor_matrices(FactorModel("svd", n_factors=4).fit(matrix)),
        collect_factor_matrices(svd),
    ):
        np.testing.assert_allclose(actual, expected, atol=1e-4)


def test_task_retries_after_late_failures_do_not_double_count(
    matrix, svd, monkeypatch, tmp_path
):
    original_vector_column = arrays.vector_column

    def fail_on_first_attempt(values):
        context = TaskContext.get()
        if context.partitionId() == context.attemptNumber() == 0:
            (tmp_path / str(context.stageId())).touch()
            raise OSError("lost by the test")
        return original_vector_column(values)

    monkeypatch.setattr(arrays, "vector_column", fail_on_first_attempt)
    for actual, expected in zip(
        collect_factor_matrices(FactorModel("svd", n_factors=4).fit(matrix)),
        collect_factor_matrices(svd),
    ):
        np.testing.assert_allclose(actual, expected, atol=1e-9)
    assert len(list(tmp_path.iterdir())) >= 4


def test_fit_is_deterministic_and_stops_at_max_iterations(matrix, caplog):
    with caplog.at_level(logging.INFO, "matinee"):
        first_run, second_run = (
            collect_factor_matrices(
                FactorModel("nmf", n_factors=3, max_iterations=2).fit(matrix)
            )
            for _ in range(2)
        )
    assert "after 2 iterations" in caplog.text
    for first_factors, second_factors in zip(first_run, second_run):
        np.testing.assert_allclose(first_factors, second_factors, atol=1e-9)


@pytest.mark.parametrize("method", ["svd", "nmf"])
def test_zero_matrix_gives_zero_vectors_and_mean_predictions(spark, method):
    model = FactorModel(method).fit(
        create_ratings_df(spark, [(1, 1, 4.0), (1, 2, 4.0), (2, 3, 2.0)])
    )
    assert [factors.tolist() for factors in collect_factor_matrices(model)] == [
        [[0, 0]] * 2,
        [[0, 0]] * 3,
    ]
    assert_rows_equal(
        model.predict(create_df(spark, "user_id item_id", [(1, 3)])),
        [(1, 3, 4.0, "model")],
    )


@pytest.mark.parametrize("tile_entries", [4_000_000, 400])
def test_fold_in_reproduces_fitted_user_factors(matrix, svd, task_sizes, tile_entries):
    task_sizes(tile_entries=tile_entries)
    assert_rows_equal(
        fold_in(matrix, svd.item_factors, 4).select("user_id", "factors"),
        svd.user_factors,
        tolerance=1e-5,
    )


def test_truncating_keeps_the_leading_factors(svd):
    np.testing.assert_array_equal(
        collect_factor_matrices(svd.truncated(2))[1],
        collect_factor_matrices(svd)[1][:, :2],
    )
    with pytest.raises(ValueError):
        svd.truncated(5)


@pytest.mark.parametrize(
    ("tile_side", "exclude_seen"), [(16_384, False), (24, True), (24, False)]
)
def test_pruned_search_matches_brute_force(
    spark, svd, dense, task_sizes, tile_side, exclude_seen
):
    task_sizes(tile_side=tile_side, hot_key_rows=60)
    user_vectors, item_vectors = collect_factor_matrices(svd)
    user_ids = [*dense.users, samples.NEWCOMER]
    expected = dense.lists(
        dense.user_means + user_vectors @ item_vectors.T, user_ids, 5, exclude_seen
    )
    recs_df = svd.recommend(
        create_df(spark, "user_id", [(user,) for user in user_ids]), 5, exclude_seen
    )
    assert_rows_equal(recs_df.drop("source"), brute_force.to_ranked_rows(expected))


@pytest.mark.parametrize("recall", [1.0, 0.95])
def test_search_prunes_equal_norm_items_by_direction(spark, task_sizes, work, recall):
    task_sizes(tile_side=400)
    rng = np.random.default_rng(0)
    user_vectors, item_vectors = (
        brute_force.unit_rows(rng.normal(size=(count, 3))) for count in (3000, 5000)
    )
    queries_df = create_df(
        spark, "user_id factors", list(enumerate(user_vectors.tolist()))
    ).toDF("query_id", "vector")
    items_df = create_df(
        spark, "item_id factors", list(enumerate(item_vectors.tolist()))
    ).toDF("item_id", "vector")
    actual = top_n_by_inner_product(
        queries_df.selectExpr("*", "0D AS offset"), items_df, 3, recall=recall
    ).toPandas()
    third_best = np.partition(user_vectors @ item_vectors.T, -3)[:, -3]
    assert (
        len(actual) == 9000
        and (actual.score >= third_best[actual.query_id] - 1e-9).mean()
        >= 2 * recall - 1
    )
    assert work()["pairs_met"] < 0.4 * len(user_vectors) * len(item_vectors)


def test_iteration_shuffles_vectors_but_not_matrix_cells(matrix, monkeypatch):
    captured_dfs = []
    original_materialize = products.materialize
    with products.BlockedMatrix(
        matrix, matrix.cells.withColumnRenamed("rating", "value"), 4
    ) as block_matrix:
        user_vectors = block_matrix.multiply(
            "user", block_matrix.random("item", 4, seed=0)
        )
        monkeypatch.setattr(
            products,
            "materialize",
            lambda df: captured_dfs.append(df) or original_materialize(df),
        )
        block_matrix.multiply("item", user_vectors)
    cells_plan, vectors_plan = (
        captured_dfs[0]
        ._jdf.queryExecution()
        .executedPlan()
        .initialPlan()
        .children()
        .apply(i)
        for i in (0, 1)
    )

    def has_shuffle(node) -> bool:
        return (
            node.nodeName() == "Exchange"
            or node.children().nonEmpty()
            and has_shuffle(node.children().head())
        )

    assert has_shuffle(vectors_plan) and not has_shuffle(cells_plan)


def test_predictions_clip_and_fall_back_but_recommendations_do_not_clip(spark):
    ratings_df = create_ratings_df(spark, [(1, 1, 4.0), (2, 1, 1.0)])
    user_factors_df = create_df(
        spark,
        "user_id factors",
        [(1, [2.0, 0.0]), (2, [float("nan"), 1.0]), (3, [1.0, 1.0])],
    )
    item_factors_df = create_df(
        spark, "item_id factors", [(1, [0.0, 0.0]), (2, [3.0, 1.0]), (3, [1.0])]
    )
    model = FactorModel.from_vectors(
        ratings_df, user_factors_df, item_factors_df, n_factors=2
    )
    assert_rows_equal(
        model.predict(
            create_df(
                spark, "user_id item_id", [(1, 1), (1, 2), (1, 3), (2, 2), (3, 2)]
            )
        ),
        [
            (1, 1, 4.0, "model"),
            (1, 2, 5.0, "model"),
            (1, 3, 4.0, "user_mean"),
            (2, 2, 2.5, "global_mean"),
            (3, 2, 2.5, "global_mean"),
        ],
    )
    popular_rows = [(user, 1, 1, 2.5, "popular") for user in (2, 3)]
    assert_rows_equal(
        model.recommend(user_factors_df), [(1, 1, 2, 10.0, "model"), *popular_rows]
    )
