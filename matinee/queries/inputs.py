"""Input loaders shared by multiple queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from matinee.models import FactorModel
from matinee.operators.factor_scoring import FactorPredictor, filter_valid_vectors
from matinee.operators.matrix import RatingMatrix
from matinee.operators.ratings import filter_valid_ratings
from matinee.operators.text import TextIndex
from matinee.sources.tables import read_stop_words, read_table

N_STORED_FACTORS = 50


def read_rating_history(spark: SparkSession, folder: str) -> DataFrame:
    """Read the rating history, dropping invalid rows."""
    return filter_valid_ratings(read_table(spark, folder, "ratings"))


def read_recent_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ratings that arrived after the history, dropping invalid rows."""
    return filter_valid_ratings(read_table(spark, folder, "recent_ratings"))


def build_history_matrix(spark: SparkSession, folder: str) -> RatingMatrix:
    return RatingMatrix.of(read_rating_history(spark, folder))


def build_catalogue_index(
    spark: SparkSession, folder: str, extra_columns: Sequence[str] = ()
) -> TextIndex:
    movies = read_table(spark, folder, "movies")
    return TextIndex.of(
        movies, read_stop_words(spark, folder), extra_columns=extra_columns
    )


def load_factor_model(spark: SparkSession, folder: str) -> FactorModel:
    """Load a model from externally trained factors, taking means and seen movies from the rating history."""
    return FactorModel.from_vectors(
        read_rating_history(spark, folder),
        *_read_factor_tables(spark, folder),
        N_STORED_FACTORS,
    )


def load_factor_predictor(spark: SparkSession, folder: str) -> FactorPredictor:
    """Load only what rating prediction needs: the externally trained factors and the historical rating means."""
    vectors = (
        filter_valid_vectors(table, N_STORED_FACTORS)
        for table in _read_factor_tables(spark, folder)
    )
    return FactorPredictor.of(read_rating_history(spark, folder), *vectors)


def _read_factor_tables(spark: SparkSession, folder: str) -> list[DataFrame]:
    return [
        read_table(spark, folder, name) for name in ("user_factors", "movie_factors")
    ]
