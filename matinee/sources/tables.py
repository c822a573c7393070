"""Schemas and readers for the rating service's Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RATINGS_SCHEMA = "user_id long, item_id long, rating double, rated_at long"
SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "recent_ratings": RATINGS_SCHEMA,
    "movies": "item_id long, title string, genres string, release_year int, director string, cast_names string, "
    "plot string",
    "viewers": "user_id long, age int, gender string, occupation string, zip_code string",
    "raw_lines": "line_id long, feed string, file_name string, line_bytes binary",
    "rec_requests": "request_id long, user_id long, list_size int, exclude_seen boolean, requested_at timestamp",
    "pair_requests": "request_id long, user_id long, item_id long, page_item_id long, requested_at timestamp",
    "member_lists": "user_id long, model_name string, item_id long, score double",
    "user_factors": "user_id long, factors array<double>",
    "movie_factors": "item_id long, factors array<double>",
    "stop_words": "word string",
}
# Stop words are embedded in the query plan, so the list size is capped.
MAX_STOP_WORDS = 20_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_stop_words(spark: SparkSession, data_dir: str) -> list[str]:
    rows = (
        read_table(spark, data_dir, "stop_words")
        .dropna()
        .limit(MAX_STOP_WORDS + 1)
        .collect()
    )
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(f"A stop word list may hold at most {MAX_STOP_WORDS} words")
    return sorted(row.word for row in rows)


def stream_table(
    spark: SparkSession, path: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files arriving in ``path``, using the schema of table ``name``."""
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )
