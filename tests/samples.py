"""A small synthetic movie ratings dataset for tests, with realistic skew and edge-case rows."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

LONG = pa.int64()
DOUBLE = pa.float64()
TEXT = pa.string()
COLUMN_TYPES = {
    **dict.fromkeys(
        ("user_id", "item_id", "rated_at", "request_id", "page_item_id"), LONG
    ),
    **dict.fromkeys(("release_year", "age", "list_size", "rank"), pa.int32()),
    **dict.fromkeys(("rating", "score"), DOUBLE),
    "exclude_seen": pa.bool_(),
    "factors": pa.list_(DOUBLE),
}
RATING_COLUMNS = ("user_id", "item_id", "rating", "rated_at")

USERS = [0, *range(3, 240, 3), 2**40]
ITEMS = [0, *range(2, 140, 2), 2**41]
BLOCKBUSTER = ITEMS[7]
SECOND_HIT = ITEMS[30]
HEAVY_USER = USERS[5]
LONER = 1001
LONERS_MOVIE = 1002
STEADY_USER = 1003
NEWCOMER = 1004
UNRATED_MOVIE = 1005
STOP_WORDS = ["and", "of", "the"]
GENRES = ["Action", "Comedy", "Drama", "Horror", "Sci-Fi", "Western"]
TITLE_WORDS = [
    "night",
    "river",
    "Été",
    "of",
    "the",
    "last",
    "garden",
    "iron",
    "winter",
    "city",
    "and",
    "moon",
]


def table(columns: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table with space-separated ``columns``. Types come from ``COLUMN_TYPES``, defaulting to string."""
    schema = pa.schema(
        [(name, COLUMN_TYPES.get(name, TEXT)) for name in columns.split()]
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_df(spark: SparkSession, columns: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(table(columns, rows))


def create_ratings_table(rows: list[tuple]) -> pa.Table:
    """Build an Arrow ratings table. Rows with only three values get a null ``rated_at``."""
    return table(" ".join(RATING_COLUMNS), rows)


def create_ratings_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(create_ratings_table(rows))


def ratings() -> pa.Table:
    """Generate ratings from latent factors, with two popular movies, one heavy user, duplicates and invalid rows."""
    rng = np.random.default_rng(7)
    affinity = 3.4 + 0.7 * rng.standard_normal((len(USERS), 3)) @ rng.standard_normal(
        (3, len(ITEMS))
    )
    rating_probability = np.outer(
        rng.uniform(0.1, 1, len(USERS)), rng.uniform(0.3, 1, len(ITEMS))
    )
    rating_probability[:, [ITEMS.index(BLOCKBUSTER), ITEMS.index(SECOND_HIT)]] = (
        0.95,
        0.85,
    )
    rating_probability[USERS.index(HEAVY_USER)] = 1
    rows = [
        (
            USERS[user],
            ITEMS[item],
            float(np.clip(np.rint(affinity[user, item]), 1, 5)),
            int(rng.integers(4_000_000)),
        )
        for user, item in np.argwhere(
            rng.random(rating_probability.shape) < rating_probability
        )
    ]
    popular_only_rows = [(2000 + i, BLOCKBUSTER, 1.0 + i % 5, i) for i in range(40)]
    popular_only_rows += [(2000 + i, SECOND_HIT, 5.0 - i % 2, i) for i in range(25, 50)]
    duplicate_rows = [
        *rows[:30],
        *((user, item, 2.5, None) for user, item, *_ in rows[40:60]),
    ]
    duplicate_rows += [(USERS[9], BLOCKBUSTER, 5.0, 17)] * 60
    edge_case_rows = [
        (LONER, LONERS_MOVIE, 2.0, 0),
        *((STEADY_USER, item, 3.0, -5) for item in ITEMS[:4]),
    ]
    edge_case_rows += [(HEAVY_USER, 4000 + i, 1.0 + i % 5, i) for i in range(25)]
    invalid_rows = [(None, 2, 4.0, 1), (3, None, 4.0, 1), (NEWCOMER, 2, None, 1)]
    invalid_rows += [
        (3, 4, rating, 1) for rating in (0.5, 6.0, -1.0, float("nan"), float("inf"))
    ]
    return create_ratings_table(
        rows + popular_only_rows + duplicate_rows + edge_case_rows + invalid_rows
    )


def movies() -> pa.Table:
    """Generate a catalogue with duplicate metadata, incomplete rows and unrated movies, omitting some rated movies."""
    rng = np.random.default_rng(11)

    def generate_movie(item_id: int) -> tuple:
        year = int(rng.integers(1990, 1998))
        genres = rng.choice(GENRES, rng.integers(1, 4), replace=False)
        return (
            item_id,
            f"{' '.join(rng.choice(TITLE_WORDS, 3))} ({year})",
            "|".join(genres),
            year,
        )

    rows = [generate_movie(item_id) for item_id in [*ITEMS[3:], UNRATED_MOVIE]]
    duplicate_rows = [(3000 + i, *rows[0][1:]) for i in range(13)]
    incomplete_rows = [
        (1, None, None, None),
        (3100, "The", "", None),
        (3101, "Unique", None, None),
    ]
    return table(
        "item_id title genres release_year", rows + duplicate_rows + incomplete_rows
    )


def vectors(key: str, ids: list[int], width: int = 50) -> pa.Table:
    """Generate factor vectors with varying norms, including zero, duplicate and invalid vectors."""
    rng = np.random.default_rng(len(ids))
    values = rng.standard_normal((len(ids), width)) * rng.lognormal(
        -2, 0.5, (len(ids), 1)
    )
    values[1], values[2] = 0, values[3]
    factors = values.tolist()
    factors[4], factors[6], factors[8] = [1.0], [float("nan")] * width, [None] * width
    return table(f"{key} factors", list(zip(ids, factors)))


def write_tables(output_dir: Path) -> str:
    """Write the input tables for the model queries as Parquet files."""
    request_user_ids = [
        *USERS[::2],
        USERS[0],
        HEAVY_USER,
        LONER,
        STEADY_USER,
        NEWCOMER,
        2003,
        None,
    ]
    tables = {
        "ratings": ratings(),
        "movies": movies(),
        "viewers": table("user_id", [(user,) for user in [*USERS, NEWCOMER]]),
        "stop_words": table("word", [(word,) for word in STOP_WORDS]),
        "rec_requests": table("request_id user_id", list(enumerate(request_user_ids))),
        "user_factors": vectors("user_id", [*USERS, NEWCOMER]),
        "movie_factors": vectors("item_id", [*ITEMS, *range(5000, 5900)]),
    }
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)
