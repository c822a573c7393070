"""Compare factorisation and approximate queries, which SQL cannot express, with exact dense reference models."""

from __future__ import annotations

import logging
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from matinee import FactorModel
from matinee.plans.evaluation import Holdout, evaluate, create_metrics_df
from matinee.queries import training
from tests import brute_force
from tests.brute_force import DenseCatalogue, RankedLists, DenseRatingMatrix
from tests.comparing import assert_rows_equal

EXACT_METRICS = ("n_train", "n_test", "n_evaluated", "n_predictions")
# Relative tolerances for (rating errors, ranking metrics) against an exact SVD or fully converged factors.
TOLERANCES = {
    **dict.fromkeys(("user_knn", "item_knn", "content"), (1e-9, 1e-9)),
    **dict.fromkeys(("svd", "hybrid"), (0.01, 0.2)),
    **dict.fromkeys(("nmf", "ensemble"), (0.03, 0.3)),
}
MIN_LIST_TOLERANCE = 0.005


class ReferenceModels:
    """Exact reference implementations of the seven standard models, fitted on ``train``."""

    def __init__(self, train: pd.DataFrame, catalogue: DenseCatalogue):
        self.ratings = DenseRatingMatrix(train)
        self.catalogue = catalogue
        self.scores = cache(self._scores)

    def lists(self, name: str, users, n: int, n_factors: int = 50) -> RankedLists:
        if name == "hybrid":
            return brute_force.fuse_weighted(
                [self.lists(m, users, 3 * n) for m in ("user_knn", "svd", "content")], n
            )
        if name == "ensemble":
            members = ("user_knn", "item_knn", "svd", "nmf", "content")
            return brute_force.fuse_borda(
                [self.lists(member, users, 2 * n) for member in members], n
            )
        if name == "content":
            return self.ratings.content_lists(self.catalogue, users, n)
        return self.ratings.lists(self.scores(name, n_factors), users, n)

    def metrics(self, name: str, test: pd.DataFrame, n_factors: int = 50) -> dict:
        top_20, top_10 = (
            self.lists(name, test.user_id.unique(), n, n_factors) for n in (20, 10)
        )
        metrics = brute_force.compute_list_metrics(
            top_20, top_10, self.ratings.rows, test, self.catalogue
        )
        if name in ("content", "hybrid", "ensemble"):
            return metrics | {"rmse": None, "mae": None}
        return metrics | self.ratings.errors(self.scores(name, n_factors), test)

    def _scores(self, name: str, n_factors: int) -> np.ndarray:
        if name.endswith("_knn"):
            return self.ratings.neighbor_scores(name.removesuffix("_knn"))
        return (
            self.ratings.svd_scores(n_factors)
            if name == "svd"
            else self.ratings.nmf_scores(n_factors)
        )


@pytest.fixture(scope="module")
def history(sample_folder) -> pd.DataFrame:
    return brute_force.valid(pq.read_table(f"{sample_folder}/ratings.parquet"))


@pytest.fixture(scope="module")
def catalogue(sample_folder) -> DenseCatalogue:
    stop_words = pq.read_table(f"{sample_folder}/stop_words.parquet")[
        "word"
    ].to_pylist()
    return DenseCatalogue(pq.read_table(f"{sample_folder}/movies.parquet"), stop_words)


@pytest.fixture(scope="module")
def exact(history, catalogue) -> ReferenceModels:
    return ReferenceModels(history, catalogue)


@pytest.fixture(scope="module")
def asking(sample_folder) -> list[int]:
    return (
        pq.read_table(f"{sample_folder}/rec_requests.parquet")["user_id"]
        .drop_null()
        .unique()
        .to_pylist()
    )


@pytest.fixture(scope="module")
def standard_split(history, catalogue) -> tuple[ReferenceModels, pd.DataFrame]:
    train, test = brute_force.split(brute_force.filter_by_min_count(history, 20))
    return ReferenceModels(train, catalogue), test


def collect_ranked_lists(result: DataFrame | pd.DataFrame) -> RankedLists:
    """Collect the first four columns (key, rank, entry, score) as ranked lists, checking that ranks follow the scores."""
    rows = (result.toPandas() if isinstance(result, DataFrame) else result).iloc[:, :4]
    ranked_lists = {
        key: brute_force.select_top_n(
            entries.iloc[:, 2], entries.iloc[:, 3], len(entries)
        )
        for key, entries in rows.groupby(rows.columns[0])
    }
    assert_rows_equal(
        rows.itertuples(index=False), brute_force.to_ranked_rows(ranked_lists)
    )
    assert not rows.duplicated(list(rows.columns[[0, 2]])).any()
    return ranked_lists


def compute_score_recall(actual: RankedLists, expected: RankedLists) -> float:
    """Return the number of entries that reach the exact top-n cutoff score, as a fraction of the expected entries."""
    hits = sum(
        score >= expected[key][-1][1] - 1e-9
        for key, entries in actual.items()
        for _, score in entries
    )
    return hits / sum(map(len, expected.values()))


def compute_overlap(actual: RankedLists, expected: RankedLists) -> float:
    assert {user: len(entries) for user, entries in actual.items()} == {
        u: len(e) for u, e in expected.items() if e
    }
    return np.mean(
        [
            item in dict(expected[user])
            for user, entries in actual.items()
            for item, _ in entries
        ]
    )


def assert_scores_match(
    actual: RankedLists, expected: np.ndarray, row_index: pd.Index, col_index: pd.Index
) -> None:
    keys, _, entries, scores = zip(*brute_force.to_ranked_rows(actual))
    np.testing.assert_allclose(
        scores,
        expected[row_index.get_indexer(keys), col_index.get_indexer(entries)],
        atol=1e-9,
    )


def assert_metrics_match(row, expected_metrics: dict, name: str) -> None:
    error_tol, ranking_tol = TOLERANCES[name]
    for metric in row.asDict().keys() & expected_metrics.keys():
        if metric in EXACT_METRICS or expected_metrics[metric] is None:
            expected = expected_metrics[metric]
        elif metric in ("rmse", "mae"):
            expected = pytest.approx(expected_metrics[metric], rel=error_tol)
        else:
            expected = pytest.approx(
                expected_metrics[metric],
                rel=ranking_tol,
                abs=min(ranking_tol, MIN_LIST_TOLERANCE),
            )
        assert row[metric] == expected, f"{metric} of {name}"


def extract_factor_matrices(
    result: DataFrame, ratings: DenseRatingMatrix
) -> list[np.ndarray]:
    factors = result.toPandas().set_index(["side", "entity_id"]).sort_index().factors
    assert list(factors["user"].index) == list(ratings.users) and list(
        factors["item"].index
    ) == list(ratings.items)
    matrices = [np.stack(factors[side]) for side in ("user", "item")]
    assert {matrix.shape[1] for matrix in matrices} == {min(50, *ratings.cells.shape)}
    return matrices


def compute_optimal_sum_of_squares(matrix: np.ndarray) -> float:
    return np.linalg.eigvalsh(matrix.T @ matrix)[-50:].sum()


@pytest.mark.parametrize("name", ["svd", "nmf", "hybrid", "ensemble"])
def test_training(spark, sample_folder, standard_split, name):
    models, test = standard_split
    (row,) = getattr(training, f"train_{name}")(spark, sample_folder).collect()
    assert_metrics_match(row, models.metrics(name, test), name)


def test_training_all_models(spark, sample_folder, standard_split, catalogue):
    models, test = standard_split
    rows = training.train_all_models(spark, sample_folder).collect()
    assert sorted(row.model_name for row in rows) == sorted(TOLERANCES)
    for row in rows:
        expected = models.metrics(row.model_name, test)
        if row.model_name == "content":
            expected["coverage"] = expected["unique_items"] / len(catalogue.ids)
        assert_metrics_match(row, expected, row.model_name)


@pytest.mark.parametrize(
    ("query", "name"),
    [
        (training.cross_validate_factors, "svd"),
        (training.cross_validate_hybrid, "hybrid"),
    ],
)
def test_cross_validation(spark, sample_folder, history, catalogue, query, name):
    rows = sorted(query(spark, sample_folder).collect())
    for row, (train, test) in zip(
        rows,
        brute_force.folds(brute_force.filter_by_min_count(history, 20)),
        strict=True,
    ):
        assert_metrics_match(
            row, ReferenceModels(train, catalogue).metrics(name, test), name
        )


def test_cross_validates_multiple_models_on_same_folds(
    spark, sample_folder, history, catalogue
):
    rows = {
        row[:2]: row
        for row in training.cross_validate_models(spark, sample_folder).collect()
    }
    assert len(rows) == 15
    for fold, (train, test) in enumerate(
        brute_force.folds(brute_force.filter_by_min_count(history, 20)), start=1
    ):
        models = ReferenceModels(train, catalogue)
        for name in ("user_knn", "nmf", "hybrid"):
            expected = models.metrics(name, test) | (
                {} if name == "hybrid" else {"intra_list_diversity": None}
            )
            if name == "nmf" and test.user_id.nunique() < 200:
                # With about as many factors as users, unseen movies all score nearly 0, so their ranking is noise.
                expected = {
                    metric: expected[metric]
                    for metric in ("n_train", "n_test", "n_evaluated", "rmse", "mae")
                }
            assert_metrics_match(rows[name, fold], expected, name)


def test_nmf_ranking_metrics_on_fold_with_enough_users(spark, folder_of):
    ratings, movies = (
        pq.read_table(f"{folder_of('sf0.01')}/{name}.parquet")
        for name in ("ratings", "movies")
    )
    train, test = brute_force.folds(
        brute_force.filter_by_min_count(brute_force.valid(ratings), 20)
    )[0]
    assert test.user_id.nunique() >= 200
    holdout = Holdout.given(
        *(spark.createDataFrame(pa.Table.from_pandas(split)) for split in (train, test))
    )
    (row,) = create_metrics_df(
        spark, [evaluate(FactorModel("nmf").fit(holdout.train), holdout)]
    ).collect()
    assert_metrics_match(
        row,
        ReferenceModels(train, DenseCatalogue(movies, [])).metrics("nmf", test),
        "nmf",
    )


def test_model_comparison(spark, sample_folder, history, catalogue):
    train, test = brute_force.split(brute_force.filter_by_min_count(history, 10))
    models = ReferenceModels(train, catalogue)
    rows = training.compare_models(spark, sample_folder).collect()
    assert [row.model_name for row in rows] == [
        "user_knn",
        "item_knn",
        "svd",
        "content",
        "hybrid",
    ]
    for row in rows:
        assert_metrics_match(
            row,
            models.metrics(row.model_name, test, 30 if row.model_name == "svd" else 50),
            row.model_name,
        )
    assert [row for row in rows if row.best_rmse] == [
        min(rows[:3], key=lambda row: row.rmse)
    ]
    assert [row for row in rows if row.best_precision] == [
        max(rows, key=lambda row: row.precision_at_10)
    ]


def test_factor_comparison(spark, sample_folder, history, catalogue):
    train, test = brute_force.split(brute_force.filter_by_min_count(history, 5))
    models = ReferenceModels(train, catalogue)
    rows = training.compare_factor_settings(spark, sample_folder).collect()
    assert sorted(row[:2] for row in rows) == [
        (method, count) for method in ("nmf", "svd") for count in (20, 30, 50)
    ]
    baseline = models.ratings.errors(
        models.ratings.user_means + 0 * models.ratings.cells, test
    )["rmse"]
    for row in rows:
        errors = models.ratings.errors(models.scores(row.method, row.n_factors), test)
        assert_metrics_match(row, errors | {"n_predictions": len(test)}, row.method)
        assert row.baseline_rmse == pytest.approx(baseline)
