"""Cleaning, filtering, normalising and summarising rating rows.

Rating rows have ``user_id``, ``item_id``, ``rating`` and usually ``rated_at``. A user may rate a movie many times;
every row counts unless a function states that it works on matrix cells (distinct user-item pairs).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.arguments import require_choice
from matinee.functions.scale import NEUTRAL_RATING, is_valid_rating
from matinee.operators.skew import lookup
from matinee.runtime import counted, materialize, measured, written

NORMALIZATION_METHODS = ("mean", "zscore")
# Added to the standard deviation, so that a user who always gives the same rating gets a z-score of 0.
ZSCORE_EPSILON = 1e-8


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Keep rows with non-null user and item ids and a rating within the rating scale."""
    return ratings.where(is_valid_rating())


def select_distinct_ids(rows: DataFrame, *ids: str) -> DataFrame:
    """Return the distinct combinations of the ``ids`` columns, dropping any that contain a null."""
    return rows.select(*(F.col(name).cast("long") for name in ids)).dropna().distinct()


def filter_min_ratings(ratings: DataFrame, min_ratings: int = 20) -> DataFrame:
    """Keep users with at least ``min_ratings`` rows, then movies with at least ``min_ratings`` remaining rows.

    Each filter runs once, so a user can end up below the minimum; ``filter_rating_core`` enforces it for both.
    """
    if min_ratings <= 1:
        return ratings
    filtered = ratings
    for key in ("user_id", "item_id"):
        counts, size_stats = _materialize_with_size_stats(
            filtered.groupBy(key).count().where(F.col("count") >= min_ratings)
        )
        filtered = lookup(filtered, counts.select(key), key, "left_semi", **size_stats)
    return filtered.select(*ratings.columns)


def filter_rating_core(ratings: DataFrame, min_ratings: int = 20) -> DataFrame:
    """Return the k-core: the largest subset in which every user and every movie has at least ``min_ratings`` rows.

    Users and movies below the minimum are pruned until none remain. Each iteration scans the user-item pairs once and
    subtracts the pruned entities' rows from their neighbours' counts. The pairs are rewritten only once half of their
    rows have been pruned, so the total number of rewritten rows never exceeds the input size.
    """
    is_below_min = F.col("count") < min_ratings
    total_count = F.sum("count").alias("count")
    metrics = {
        "n_alive": F.count("*"),
        "n_weak": F.count_if(is_below_min),
        "busiest": F.max("count"),
        "rows": total_count,
    }
    pairs = materialize(ratings.groupBy("user_id", "item_id").count())
    active, stats = measured(
        explode_by_level(pairs).groupBy("level", "entity_id").agg(total_count),
        **metrics,
    )
    degrees = active
    n_materialized = stats["rows"]
    max_degree = stats["busiest"] or 0

    def select_level(entities: DataFrame, level: str) -> DataFrame:
        return entities.where(F.col("level") == level).select(
            F.col("entity_id").alias(f"{level}_id"), "count"
        )

    def join_entities(
        rows: DataFrame, entities: DataFrame, n_entities: int, how: str
    ) -> DataFrame:
        for level in ("user", "item"):
            level_counts = select_level(entities, level).withColumnRenamed(
                "count", f"{level}_count"
            )
            size_stats = {
                "busiest": max_degree,
                "table_rows": n_entities,
                "counts": select_level(degrees, level),
            }
            rows = lookup(rows, level_counts, f"{level}_id", how, **size_stats)
        return rows

    while stats["n_weak"]:
        if 2 * stats["rows"] <= n_materialized:
            pairs = materialize(
                join_entities(pairs, active, stats["n_alive"], "left_semi")
            )
            n_materialized = stats["rows"]
        flagged = join_entities(
            pairs, active.where(is_below_min), stats["n_weak"], "left"
        )
        pruned = explode_by_level(
            flagged.where("coalesce(user_count, item_count) IS NOT NULL")
        )
        changes = active.withColumn("alive", ~is_below_min).union(
            pruned.selectExpr("level", "entity_id", "-count", "false")
        )
        counts = changes.groupBy("level", "entity_id").agg(
            total_count, F.some("alive").alias("alive")
        )
        active, stats = measured(
            counts.where("alive").drop("alive"),
            partial(written, name="core"),
            **metrics,
        )
    return join_entities(ratings, active, stats["n_alive"], "left_semi").select(
        *ratings.columns
    )


def normalize_ratings(ratings: DataFrame, method: str = "mean") -> DataFrame:
    """Add ``rating_normalized``: the rating minus the user's mean, divided by their standard deviation for ``zscore``.

    The z-score of a user with a single rating is null.
    """
    require_choice("normalisation method", method, NORMALIZATION_METHODS)
    scale = (
        F.stddev_samp("rating") + ZSCORE_EPSILON if method == "zscore" else F.lit(1.0)
    )
    mean = F.when(F.min("rating") == F.max("rating"), F.min("rating")).otherwise(
        F.avg("rating")
    )
    user_stats, size_stats = _materialize_with_size_stats(
        ratings.groupBy("user_id").agg(
            F.count("*").alias("count"), mean.alias("mean"), scale.alias("spread")
        )
    )
    return lookup(ratings, user_stats, "user_id", **size_stats).select(
        *ratings.columns,
        ((F.col("rating") - F.col("mean")) / F.col("spread")).alias(
            "rating_normalized"
        ),
    )


def to_implicit_feedback(
    ratings: DataFrame, threshold: float = NEUTRAL_RATING
) -> DataFrame:
    """Replace ``rating`` with binary ``feedback``: 1 at or above ``threshold``, otherwise 0. No rows are dropped."""
    is_positive = (F.col("rating") >= threshold) & ~F.isnan("rating")
    return ratings.withColumn("feedback", F.when(is_positive, 1).otherwise(0)).drop(
        "rating"
    )


def explode_by_level(rows: DataFrame, overall: bool = False) -> DataFrame:
    """Explode each row into one per (``level``, ``entity_id``): user, item and, if ``overall`` is set, global.

    One aggregation over the result covers all levels in a single scan and shuffle.
    """
    levels = {"user": F.col("user_id"), "item": F.col("item_id")} | (
        {"global": F.lit(0)} if overall else {}
    )
    keys = [
        F.struct(F.lit(name).alias("level"), key.cast("long").alias("entity_id"))
        for name, key in levels.items()
    ]
    return rows.select("*", F.inline(F.array(*keys)))


def compute_rating_means(ratings: DataFrame) -> DataFrame:
    """Compute ``n_ratings`` and ``mean_rating`` per user, per movie and globally. The global row is always present."""
    aggregations = [
        F.count("*").alias("n_ratings"),
        F.avg("rating").alias("mean_rating"),
    ]
    overall = ratings.agg(
        F.lit("global").alias("level"),
        F.lit(0).cast("long").alias("entity_id"),
        *aggregations,
    )
    return (
        explode_by_level(ratings)
        .groupBy("level", "entity_id")
        .agg(*aggregations)
        .unionByName(overall)
    )


def summarize_dataset(
    ratings: DataFrame, min_counts: Sequence[int] = (0, 5, 10, 20)
) -> DataFrame:
    """Compute the size, density and mean rating after ``filter_min_ratings`` for each of ``min_counts``."""
    min_ratings_col = F.explode(F.lit(list(min_counts))).alias("min_ratings")
    pairs = materialize(
        ratings.groupBy("user_id", "item_id").agg(
            F.count("*").alias("rows"), F.sum("rating").alias("total")
        )
    )
    user_counts, size_stats = _materialize_with_size_stats(
        ratings.groupBy("user_id").count()
    )
    pairs_with_users = lookup(
        pairs,
        user_counts.withColumnRenamed("count", "user_rows"),
        "user_id",
        **size_stats,
    )
    eligible_items, n_eligible_items = counted(
        pairs_with_users.select("*", min_ratings_col)
        .where(F.col("user_rows") >= F.col("min_ratings"))
        .groupBy("item_id", "min_ratings")
        .agg(F.sum("rows").alias("item_rows"))
        .where(F.col("item_rows") >= F.col("min_ratings"))
        .groupBy("item_id")
        .agg(F.max("min_ratings").alias("strictest_passed"))
    )
    filtered_pairs = (
        lookup(pairs_with_users, eligible_items, "item_id", table_rows=n_eligible_items)
        .select("*", min_ratings_col)
        .where(F.col("min_ratings") <= F.least("user_rows", "strictest_passed"))
    )
    is_user = F.col("level") == "user"
    summary = (
        explode_by_level(filtered_pairs)
        .groupBy("min_ratings", "level", "entity_id")
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("total").alias("total"),
            F.count("*").alias("cells"),
        )
        .groupBy("min_ratings")
        .agg(
            F.sum(F.when(is_user, F.col("rows"))).alias("n_ratings"),
            F.count_if(is_user).alias("n_users"),
            F.count_if(~is_user).alias("n_movies"),
            F.sum(F.when(is_user, F.col("cells"))).alias("n_cells"),
            F.sum(F.when(is_user, F.col("total"))).alias("total"),
        )
    )
    count_columns = ["n_ratings", "n_users", "n_movies", "n_cells"]
    return (
        ratings.sparkSession.range(1, numPartitions=1)
        .select(min_ratings_col)
        .join(summary, "min_ratings", "left")
        .select(
            "min_ratings",
            *count_columns,
            (F.col("n_cells") / F.col("n_users") / F.col("n_movies")).alias("density"),
            (F.col("total") / F.col("n_ratings")).alias("mean_rating"),
        )
        .fillna(0, count_columns)
    )


def _materialize_with_size_stats(table: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Materialise a table of per-key ``count`` values and collect the stats ``lookup`` uses to pick a join strategy."""
    return measured(table, busiest=F.max("count"), table_rows=F.count("*"))
