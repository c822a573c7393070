"""Idempotent batch merges into stored tables. A batch is skipped if its id has already been merged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.operators.ratings import filter_valid_ratings
from matinee.plans.ingest import deduplicate_movies, get_quarantine_table
from matinee.runtime import run_in_parallel
from matinee.sources import feeds
from matinee.sources.tables import SCHEMAS
from matinee.sources.versions import Table, oldest

CELL_KEY = ("user_id", "item_id")
CELL_SCHEMA = (
    "user_id long, item_id long, rating_sum double, n_ratings long, last_rated_at long"
)
CELL_MERGE_AGGREGATES = {
    "rating_sum": F.sum,
    "n_ratings": F.sum,
    "last_rated_at": F.max,
}
# Catalogue columns that are not included in the movies feed.
NON_FEED_COLUMNS = ("director", "cast_names", "plot")


class RatingCellStore:
    """The user-item rating matrix at ``path``. Cells store sums and counts so that means stay exact across batches."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, CELL_SCHEMA, CELL_KEY, CELL_MERGE_AGGREGATES)

    def merge(self, ratings: DataFrame, batch_id: str) -> None:
        """Merge the valid ``ratings`` into the matrix, writing only the affected cells."""
        cells = (
            filter_valid_ratings(ratings)
            .groupBy(*CELL_KEY)
            .agg(F.sum("rating"), F.count("*"), F.max("rated_at"))
        )
        self.table.apply(cells.toDF(*self.table.schema.names), batch_id)

    def read(self, after: str | None = None) -> DataFrame:
        """Read the current cells, or the snapshot as of batch ``after`` with an additional ``status`` column."""
        cells, status_cols = (
            (self.table.read(), [])
            if after is None
            else (self.table.after(after), ["status"])
        )
        mean = F.col("rating_sum") / F.col("n_ratings")
        return cells.select(
            *CELL_KEY, mean.alias("rating"), "n_ratings", "last_rated_at", *status_cols
        )


class CatalogueStore:
    """The movie catalogue and its quarantine table of rejected feed lines, stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(
            spark,
            f"{path}/movies",
            SCHEMAS["movies"],
            ["item_id"],
            dict.fromkeys(NON_FEED_COLUMNS, oldest),
        )
        self.quarantine = get_quarantine_table(spark, path)

    def merge(self, lines: DataFrame, batch_id: str) -> None:
        """Upsert title, genres and year from raw catalogue ``lines``, using the last accepted line for each movie.

        Credits and plots are not in the feed, so their stored values are preserved.
        """
        parsed = feeds.parse_lines(lines, feeds.MOVIES)
        changes = extract_catalogue_changes(parsed).withColumns(
            dict.fromkeys(NON_FEED_COLUMNS, F.lit(None))
        )
        jobs = [
            lambda: self.quarantine.apply(feeds.filter_rejected(parsed), batch_id),
            lambda: self.table.apply(changes, batch_id),
        ]
        run_in_parallel(lines.sparkSession, jobs)


def extract_catalogue_changes(parsed: DataFrame) -> DataFrame:
    """Extract each movie's title, genres and year from its last accepted catalogue line."""
    accepted = feeds.filter_accepted(parsed).select(
        "item_id",
        "title",
        feeds.genres_from_flags(feeds.GENRE_NAMES).alias("genres"),
        F.regexp_extract("release_date", r"([0-9]{4})\z", 1)
        .try_cast("int")
        .alias("release_year"),
        "line_order",
    )
    return deduplicate_movies(accepted, latest=True)
