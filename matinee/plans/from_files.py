"""End-to-end jobs that run directly on a folder of raw input files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from matinee.models import NeighborModel, Recommender
from matinee.operators.ratings import filter_min_ratings
from matinee.plans.evaluation import Metrics
from matinee.plans.ingest import load_feed, deduplicate_movies
from matinee.plans.training import train
from matinee.runtime import run_in_parallel
from matinee.sources.feeds import MOVIES, RATINGS, VIEWERS


def load_input_data(
    spark: SparkSession, data_folder: str
) -> tuple[DataFrame, DataFrame, Metrics]:
    """Return the ratings, catalogue and input record counts for ``data_folder``. All three feeds are required."""
    jobs = [
        partial(load_feed, spark, data_folder, feed)
        for feed in (RATINGS, MOVIES, VIEWERS)
    ]
    ratings, movies, viewers = run_in_parallel(spark, jobs)
    catalogue = deduplicate_movies(
        movies.rows.select("item_id", "title", "genres", "line_order"), latest=False
    )
    counts = {
        "n_ratings": ratings.n_accepted,
        "n_movies": catalogue.count(),
        "n_viewers": viewers.n_accepted,
        "n_rejected_lines": ratings.n_rejected + movies.n_rejected + viewers.n_rejected,
    }
    return ratings.rows, catalogue, counts


def train_from_files(
    spark: SparkSession,
    data_folder: str,
    model: Recommender,
    output: str,
    min_ratings: int = 20,
    test_size: float = 0.2,
    seed: int = 42,
) -> Metrics:
    """Train ``model`` on the input files, publish it to ``output``, and return input counts followed by metrics."""
    ratings, catalogue, counts = load_input_data(spark, data_folder)
    return train(
        model, ratings, output, catalogue, min_ratings, test_size, seed, notes=counts
    )


def recommend_from_files(
    spark: SparkSession, data_folder: str, min_ratings: int = 20, n: int = 10
) -> DataFrame:
    """Quick start: recommend ``n`` movies to every user in the rating files with a user-based neighbour model.

    Users and movies with fewer than ``min_ratings`` are excluded from the model; those users get popular movies.
    """
    ratings = load_feed(spark, data_folder, RATINGS).rows
    return (
        NeighborModel()
        .fit(filter_min_ratings(ratings, min_ratings))
        .recommend(ratings, n)
    )
