"""Queries that prepare the rating history for modelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matinee.operators import ratings, splits
from matinee.operators.matrix import aggregate_rating_cells
from matinee.queries.inputs import read_rating_history, build_history_matrix
from matinee.sources.tables import read_table


def filter_min_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Drop users, then movies, with fewer than 20 ratings, as they are too sparse to train on."""
    return ratings.filter_min_ratings(read_rating_history(spark, folder))


def filter_rating_core(spark: SparkSession, folder: str) -> DataFrame:
    """Return the k-core: the largest subset in which every user and every movie has at least 20 ratings."""
    return ratings.filter_rating_core(read_rating_history(spark, folder))


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Label each rating 'train' or 'test', deterministically holding out 20% of each user's rows."""
    return splits.train_test_split(read_rating_history(spark, folder))


def kfold_split(spark: SparkSession, folder: str) -> DataFrame:
    """Deterministically assign each rating to one of five folds, with exact fold sizes."""
    return splits.kfold_split(read_rating_history(spark, folder))


def user_item_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Build the sparse rating matrix, with the mean rating and rating count for each user-movie pair."""
    return aggregate_rating_cells(read_rating_history(spark, folder)).select(
        "user_id", "item_id", "rating", "n_ratings"
    )


def normalize_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Add a column of ratings centered on each user's mean to remove user bias."""
    return ratings.normalize_ratings(read_rating_history(spark, folder), "mean")


def normalize_zscore(spark: SparkSession, folder: str) -> DataFrame:
    """Add a column of rating z-scores, using each user's mean and standard deviation."""
    return ratings.normalize_ratings(read_rating_history(spark, folder), "zscore")


def implicit_feedback(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the rating history, including invalid rows, to binary feedback (positive at 3.5 stars or more)."""
    return ratings.to_implicit_feedback(read_table(spark, folder, "ratings"))


def rating_means(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the user, movie and global means used as fallback predictions."""
    return ratings.compute_rating_means(read_rating_history(spark, folder))


def centered_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Build the factor models' input matrices: ratings centered on the user's mean, and their positive part."""
    return build_history_matrix(spark, folder).centered()


def dataset_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Report matrix size and density at minimum rating counts of 0, 5, 10 and 20, to help choose a threshold."""
    return ratings.summarize_dataset(read_rating_history(spark, folder))
