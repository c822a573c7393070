"""Queries that train, cross-validate and compare models on the rating history.

Each ``train_`` query drops users and movies with fewer than 20 ratings, holds out 20% of each user's rows,
fits and evaluates the model, saves it with its metrics, and returns the metrics as one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matinee.models import FactorModel, NeighborModel, Recommender, build_model
from matinee.plans import comparison
from matinee.plans.cross_validation import (
    cross_validate,
    cross_validate_all,
    cross_validate_means,
    summarize_folds,
)
from matinee.plans.evaluation import Holdout, create_metrics_df
from matinee.plans.training import train, train_all
from matinee.runtime import scratch_folder
from matinee.sources.tables import read_stop_words, read_table

SUMMARY_COLUMNS = (
    "model_name",
    "n_train",
    "n_test",
    "rmse",
    "mae",
    "precision_at_10",
    "recall_at_10",
)


def train_user_knn(spark: SparkSession, folder: str) -> DataFrame:
    """Train the user-based KNN model."""
    return _train(NeighborModel("user_based"), spark, folder)


def train_item_knn(spark: SparkSession, folder: str) -> DataFrame:
    """Train the item-based KNN model."""
    return _train(NeighborModel("item_based"), spark, folder)


def train_svd(spark: SparkSession, folder: str) -> DataFrame:
    """Train the truncated SVD model."""
    return _train(FactorModel("svd"), spark, folder)


def train_nmf(spark: SparkSession, folder: str) -> DataFrame:
    """Train the non-negative matrix factorization (NMF) model."""
    return _train(FactorModel("nmf"), spark, folder)


def train_content(spark: SparkSession, folder: str) -> DataFrame:
    """Train the content model. It does not predict ratings, and coverage is measured against the full catalogue."""
    return _train(
        _build_model_with_stop_words("content", spark, folder),
        spark,
        folder,
        read_table(spark, folder, "movies"),
    )


def train_hybrid(spark: SparkSession, folder: str) -> DataFrame:
    """Train the weighted hybrid of the user-based KNN, SVD and content models."""
    return _train(
        _build_model_with_stop_words("hybrid", spark, folder),
        spark,
        folder,
        read_table(spark, folder, "movies"),
    )


def train_ensemble(spark: SparkSession, folder: str) -> DataFrame:
    """Train the rank-voting ensemble of all five base models."""
    return _train(
        _build_model_with_stop_words("ensemble", spark, folder),
        spark,
        folder,
        read_table(spark, folder, "movies"),
    )


def train_all_models(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save all seven models on one split in a resumable run, returning one summary row per model."""
    ratings, movies = (
        read_table(spark, folder, name) for name in ("ratings", "movies")
    )
    metrics_by_model = train_all(
        ratings, movies, scratch_folder(spark, "models"), read_stop_words(spark, folder)
    )
    rows = [
        {"model_name": name} | metrics for name, metrics in metrics_by_model.items()
    ]
    return create_metrics_df(spark, rows).select(*SUMMARY_COLUMNS, "coverage")


def cross_validate_baselines(spark: SparkSession, folder: str) -> DataFrame:
    """Compute rating errors for the global, user and movie mean baselines on the same five folds as the models."""
    return cross_validate_means(read_table(spark, folder, "ratings"))


def cross_validate_user_knn(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validate user-based KNN on five folds and return all metrics per fold."""
    return _cross_validate(NeighborModel("user_based"), spark, folder)


def cross_validate_item_knn_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validate item-based KNN on five folds and return summary statistics for each metric."""
    return summarize_folds(_cross_validate(NeighborModel("item_based"), spark, folder))


def cross_validate_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validate truncated SVD on five folds and return all metrics per fold."""
    return _cross_validate(FactorModel("svd"), spark, folder)


def cross_validate_hybrid(spark: SparkSession, folder: str) -> DataFrame:
    """Return all metrics for the weighted hybrid on each of five folds, refitting its base models per fold."""
    return _cross_validate(
        _build_model_with_stop_words("hybrid", spark, folder),
        spark,
        folder,
        read_table(spark, folder, "movies"),
    )


def cross_validate_models(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validate user-based KNN, NMF and the weighted hybrid on the same five folds and return all metrics."""
    models = {
        "user_knn": NeighborModel(),
        "nmf": FactorModel("nmf"),
        "hybrid": _build_model_with_stop_words("hybrid", spark, folder),
    }
    ratings, movies = (
        read_table(spark, folder, name) for name in ("ratings", "movies")
    )
    return cross_validate_all(models, ratings, scratch_folder(spark, "folds"), movies)


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    """Compare both KNN models, a 30-factor SVD, the content model and the hybrid on one split, flagging the best."""
    holdout = Holdout.of(read_table(spark, folder, "ratings"), min_ratings=10)
    movies = read_table(spark, folder, "movies")
    stop_words = read_stop_words(spark, folder)
    return comparison.compare_standard_models(holdout, movies, stop_words).select(
        *SUMMARY_COLUMNS,
        "f1_at_10",
        "coverage",
        "intra_list_diversity",
        "best_rmse",
        "best_precision",
    )


def compare_knn_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Compare rating errors for both KNN methods with 20 or 50 neighbours and a minimum overlap of 1 or 5."""
    return comparison.compare_neighbor_settings(
        Holdout.of(read_table(spark, folder, "ratings"), min_ratings=5)
    )


def compare_factor_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Compare rating errors for SVD and NMF with 20, 30 and 50 factors against the user-mean baseline."""
    return comparison.compare_factor_settings(
        Holdout.of(read_table(spark, folder, "ratings"), min_ratings=5)
    )


def _build_model_with_stop_words(
    kind: str, spark: SparkSession, folder: str
) -> Recommender:
    return build_model(kind, stop_words=read_stop_words(spark, folder))


def _train(
    model: Recommender,
    spark: SparkSession,
    folder: str,
    movies: DataFrame | None = None,
) -> DataFrame:
    metrics = train(
        model,
        read_table(spark, folder, "ratings"),
        scratch_folder(spark, model.kind),
        movies,
    )
    return create_metrics_df(spark, [metrics]).drop("n_predictions", "n_invalid")


def _cross_validate(
    model: Recommender,
    spark: SparkSession,
    folder: str,
    movies: DataFrame | None = None,
) -> DataFrame:
    return cross_validate(
        model,
        read_table(spark, folder, "ratings"),
        scratch_folder(spark, "folds"),
        movies,
    )
