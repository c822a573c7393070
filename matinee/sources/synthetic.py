"""Synthetic data for trying out the models when real ratings, a catalogue or demographics are unavailable.

Readers never silently fall back to this data. Every value is derived from a hash of the seed and the row, so the
output is deterministic regardless of partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.functions.hashing import seeded_md5, uniform
from matinee.functions.scale import clip_rating
from matinee.operators.ratings import select_distinct_ids
from matinee.operators.skew import lookup, with_row_positions
from matinee.runtime import counted, run_in_parallel

# Value ranges and distribution parameters for synthetic movies, viewers and ratings.
GENRES = (
    "Action",
    "Comedy",
    "Drama",
    "Horror",
    "Romance",
    "Thriller",
    "Sci-Fi",
    "Documentary",
    "Animation",
)
OCCUPATIONS = (
    "student",
    "engineer",
    "teacher",
    "doctor",
    "artist",
    "writer",
    "manager",
    "programmer",
    "retired",
    "other",
)
GENDERS = ("M", "F")
GENRES_PER_MOVIE = range(1, 4)
RELEASE_YEARS = range(1970, 2024)
AGES = range(18, 70)
RATING_TIMES = range(880_000_000, 893_000_000)
BASE_RATING_SHARES = {3: 0.3, 4: 0.5, 5: 0.2}
RATING_NOISE = 0.5
PARETO_SHAPES = {"user_id": 0.5, "item_id": 1.0}


def generate_tables(
    spark: SparkSession,
    n_users: int = 100,
    n_movies: int = 500,
    n_ratings: int = 10_000,
    seed: int = 42,
) -> dict[str, DataFrame]:
    """Generate the 'ratings', 'movies' and 'viewers' tables, with ids starting at 1."""
    users = spark.range(1, n_users + 1).toDF("user_id")
    movies = spark.range(1, n_movies + 1).toDF("item_id")
    return {
        "ratings": generate_ratings(users, movies, n_ratings, seed),
        "movies": generate_movies(movies, seed),
        "viewers": generate_viewers(users, seed),
    }


def generate_movies(ids: DataFrame, seed: int = 42) -> DataFrame:
    """Generate a catalogue row for each distinct ``item_id`` in ``ids``."""
    genre_draws = [
        F.struct(
            uniform(seed, genre, "item_id").alias("draw"), F.lit(genre).alias("name")
        )
        for genre in GENRES
    ]
    n_genres = _sample_from_range(
        GENRES_PER_MOVIE, uniform(seed, "genres", "item_id")
    ).cast("int")
    return select_distinct_ids(ids, "item_id").select(
        "item_id",
        F.format_string("Movie_%d", "item_id").alias("title"),
        F.array_join(
            F.slice(F.sort_array(F.array(*genre_draws)), 1, n_genres)["name"], "|"
        ).alias("genres"),
        _sample_from_range(RELEASE_YEARS, uniform(seed, "year", "item_id"))
        .cast("int")
        .alias("release_year"),
    )


def generate_viewers(ids: DataFrame, seed: int = 42) -> DataFrame:
    """Generate demographics for each distinct ``user_id`` in ``ids``."""
    return select_distinct_ids(ids, "user_id").select(
        "user_id",
        _sample_from_range(AGES, uniform(seed, "age", "user_id"))
        .cast("int")
        .alias("age"),
        _sample_from_values(GENDERS, uniform(seed, "gender", "user_id")).alias(
            "gender"
        ),
        _sample_from_values(OCCUPATIONS, uniform(seed, "occupation", "user_id")).alias(
            "occupation"
        ),
    )


def generate_ratings(
    users: DataFrame, movies: DataFrame, n_ratings: int, seed: int = 42
) -> DataFrame:
    """Generate ``n_ratings`` ratings, sampling users and movies with replacement using heavy-tailed weights."""
    spark = users.sparkSession
    tables = {"user_id": users, "item_id": movies}

    def permute_ids(key: str) -> tuple[DataFrame, int]:
        ids, n_ids = counted(select_distinct_ids(tables[key], key))
        return (
            with_row_positions(ids, seeded_md5(seed, key), [key], n_rows=n_ids).drop(
                "group_size"
            ),
            n_ids,
        )

    df = spark.range(n_ratings)
    for key, (indexed_ids, n_ids) in zip(
        tables, run_in_parallel(spark, [partial(permute_ids, key) for key in tables])
    ):
        sampled_df = df.withColumn(
            "position",
            _sample_pareto_index(uniform(seed, key, "id"), n_ids, PARETO_SHAPES[key]),
        )
        df = lookup(sampled_df, indexed_ids, "position", table_rows=n_ids).drop(
            "position"
        )
    base_ratings = [
        rating
        for rating, share in BASE_RATING_SHARES.items()
        for _ in range(round(10 * share))
    ]
    gaussian_noise = F.sqrt(-2 * F.log(uniform(seed, "radius", "id"))) * F.cos(
        2 * math.pi * uniform(seed, "angle", "id")
    )
    return df.select(
        "user_id",
        "item_id",
        F.rint(
            clip_rating(
                _sample_from_values(base_ratings, uniform(seed, "base", "id"))
                + RATING_NOISE * gaussian_noise
            )
        ).alias("rating"),
        _sample_from_range(RATING_TIMES, uniform(seed, "time", "id")).alias("rated_at"),
    )


def _sample_pareto_index(uniform_draw: Column, n_ids: int, shape: float) -> Column:
    """Sample an index below ``n_ids`` by inverse transform sampling. The k-th largest of many Pareto weights decays as
    ``k ** (-1 / shape)``, so the CDF has a closed-form inverse and no table of cumulative weights is needed.
    """
    exponent = 1 - 1 / shape
    rank = (
        F.pow(1 + uniform_draw * ((n_ids + 1) ** exponent - 1), 1 / exponent)
        if exponent
        else F.pow(F.lit(n_ids + 1), uniform_draw)
    )
    return F.least(F.floor(rank), F.lit(n_ids)) - 1


def _sample_from_range(values: range, uniform_draw: Column) -> Column:
    return values.start + F.floor(uniform_draw * len(values))


def _sample_from_values(values: Sequence, uniform_draw: Column) -> Column:
    return F.lit(list(values))[F.floor(uniform_draw * len(values)).cast("int")]
