"""Ingestion and validation of raw text feeds."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.operators.ratings import explode_by_level
from matinee.runtime import run_in_parallel, materialize, measured
from matinee.sources import feeds
from matinee.sources.feeds import MOVIES, RATINGS, VIEWERS, Feed
from matinee.sources.versions import Table, VersionedFolder

log = logging.getLogger(__name__)

QUARANTINE_SCHEMA = "file_name string, line string, reason string"


@dataclass(frozen=True)
class LoadedFeed:
    """A feed's accepted ``rows`` with its accepted and rejected line counts. Movie rows include ``line_order``."""

    rows: DataFrame
    n_accepted: int
    n_rejected: int


def ingest(spark: SparkSession, data_folder: str, feed: Feed, output: str) -> DataFrame:
    """Publish a feed's accepted lines as a typed table, quarantine its rejected lines, and return the typed table.

    Both outputs are published together, and a rerun replaces both.
    """
    parsed = feeds.parse_lines(feeds.read_lines(spark, data_folder, feed), feed)
    # Materialize so lines are parsed once for both outputs. Keep the raw text only for rejected lines.
    parsed = materialize(
        parsed.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
    )
    accepted = (
        feeds.filter_accepted(parsed).select(*_typed_columns(feed)).drop("line_order")
    )
    with VersionedFolder(spark, output).publish() as folder:
        outputs = {
            f"{folder}/rows": accepted,
            f"{folder}/quarantine": feeds.filter_rejected(parsed),
        }
        run_in_parallel(
            spark, [partial(df.write.parquet, path) for path, df in outputs.items()]
        )
    return spark.read.schema(accepted.schema).parquet(f"{folder}/rows")


def read_ingested(
    spark: SparkSession, output: str, table_name: str = "rows"
) -> DataFrame:
    """Read the latest 'rows' or 'quarantine' table that ``ingest`` published to ``output``."""
    return spark.read.parquet(f"{VersionedFolder(spark, output).latest()}/{table_name}")


def get_quarantine_table(spark: SparkSession, output: str) -> Table:
    """Return the table under ``output`` that stores the lines rejected by an incremental job."""
    return Table(spark, f"{output}/quarantine", QUARANTINE_SCHEMA)


def load_feed(spark: SparkSession, data_folder: str, feed: Feed) -> LoadedFeed:
    """Parse a feed without publishing it, and log the number of rejected lines."""
    parsed = feeds.parse_lines(feeds.read_lines(spark, data_folder, feed), feed)
    materialized, counts = measured(
        parsed.select("verdict", *_typed_columns(feed)),
        n_accepted=F.count_if(F.col("verdict") == feeds.ACCEPTED),
        n_rejected=F.count_if(F.col("verdict").isin(feeds.BAD_SHAPE, feeds.BAD_VALUE)),
    )
    level = logging.WARNING if counts["n_rejected"] else logging.INFO
    log.log(level, "Leaving out %d invalid %s lines", counts["n_rejected"], feed.name)
    return LoadedFeed(feeds.filter_accepted(materialized).drop("verdict"), **counts)


def deduplicate_movies(movies: DataFrame, latest: bool) -> DataFrame:
    """Keep one row per ``item_id``: the last by ``line_order`` if ``latest`` is true, otherwise the first."""
    agg_func = F.max_by if latest else F.min_by
    values = F.struct(
        *(name for name in movies.columns if name not in ("item_id", "line_order"))
    )
    return (
        movies.groupBy("item_id")
        .agg(agg_func(values, "line_order").alias("values"))
        .select("item_id", "values.*")
    )


def validate_feed_files(lines_by_feed: Mapping[str, DataFrame]) -> DataFrame:
    """For each file in the three feeds, count lines by validation result and ratings of unknown users or movies."""
    parsed = {
        name: feeds.parse_lines(lines_by_feed[name], feed)
        for name, feed in feeds.FEEDS.items()
    }
    validation_results = reduce(
        DataFrame.unionByName,
        (
            df.select(F.lit(name).alias("feed"), "file_name", "verdict")
            for name, df in parsed.items()
        ),
    )
    line_counts = validation_results.groupBy("feed", "file_name").agg(
        F.count("*").alias("n_lines"),
        *(
            F.count_if(F.col("verdict") == verdict).alias(f"n_{verdict}")
            for verdict in feeds.VERDICTS
        ),
    )
    known_ids = [
        feeds.filter_accepted(parsed[feed.name]).select(
            F.lit(level).alias("level"), F.col(f"{level}_id").alias("entity_id")
        )
        for feed, level in ((VIEWERS, "user"), (MOVIES, "item"))
    ]
    orphan_cols = {"n_unknown_user": "user", "n_unknown_movie": "item"}
    orphan_counts = (
        explode_by_level(feeds.filter_accepted(parsed[RATINGS.name]))
        .groupBy("file_name", "level", "entity_id")
        .count()
        .join(
            reduce(DataFrame.unionByName, known_ids).distinct(),
            ["level", "entity_id"],
            "left_anti",
        )
        .groupBy(F.lit(RATINGS.name).alias("feed"), "file_name")
        .agg(
            *(
                F.sum(F.when(F.col("level") == level, F.col("count"))).alias(name)
                for name, level in orphan_cols.items()
            )
        )
    )
    return line_counts.join(orphan_counts, ["feed", "file_name"], "left").fillna(
        0, list(orphan_cols)
    )


def _typed_columns(feed: Feed) -> list[str | Column]:
    extra_cols = (
        [feeds.genres_from_flags().alias("genres"), "line_order"]
        if feed is MOVIES
        else []
    )
    return [*feed.columns, *extra_cols]
