"""Non-personalised recommendations, used for cold-start users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions.hashing import seeded_md5
from matinee.functions.ranking import (
    score_desc_order,
    depth_limit,
    round_score,
    top_n_items,
    top_n,
    with_top_n_items,
)
from matinee.functions.scale import NEUTRAL_RATING
from matinee.operators.matrix import RatingMatrix
from matinee.operators.skew import lookup, with_row_positions, with_running_total
from matinee.runtime import TaskSizes, counted

TOP_RATED_MIN_RATINGS = 5


def compute_popularity(matrix: RatingMatrix) -> DataFrame:
    """Score each movie by its mean matrix value over all users, treating missing ratings as 0."""
    n_users = max(matrix.count("user"), 1)
    return matrix.items.select("item_id", (F.col("cell_sum") / n_users).alias("score"))


def recommend_popular_items(
    users: DataFrame, matrix: RatingMatrix, n: int = 10
) -> DataFrame:
    """Add ``rank``, ``item_id`` and ``score`` of the ``n`` most popular movies to every row of ``users``."""
    return with_top_n_items(users, compute_popularity(matrix), n)


def with_popular_fallback(
    recommendations: DataFrame,
    cold_start_users: DataFrame,
    matrix: RatingMatrix,
    n: int,
) -> DataFrame:
    """Union model ``recommendations`` with popular movies for ``cold_start_users``, labelling each row's ``source``."""
    popular = recommend_popular_items(
        cold_start_users.select("user_id"), matrix, n
    ).withColumn("source", F.lit("popular"))
    return popular.unionByName(recommendations.withColumn("source", F.lit("model")))


def top_rated(items: DataFrame, min_ratings: int = TOP_RATED_MIN_RATINGS) -> DataFrame:
    """Return the movies with at least ``min_ratings`` ratings, scored by their ``mean_rating``."""
    eligible = items.where(F.col("n_ratings") >= min_ratings)
    return eligible.select("item_id", F.col("mean_rating").alias("score"), "n_ratings")


def recommend_top_rated_items(
    users: DataFrame, matrix: RatingMatrix, n: int = 10, exclude_seen: bool = True
) -> DataFrame:
    """Return the top ``n`` movies from ``top_rated`` for each of the distinct ``users``."""
    return recommend_from_global_ranking(
        users, top_rated(matrix.items).drop("n_ratings"), matrix, n, exclude_seen
    )


def recommend_from_global_ranking(
    users: DataFrame,
    scores: DataFrame,
    matrix: RatingMatrix,
    n: int,
    exclude_seen: bool,
) -> DataFrame:
    """Return the top ``n`` movies by global ``scores`` for each of the distinct ``users``.

    For a user who has seen m movies, the top ``n`` + m contain ``n`` unseen ones, so only those are considered.
    """
    if not exclude_seen:
        return with_top_n_items(users.select("user_id"), scores, n)
    max_depth = n + matrix.longest("user")
    user_depth = (depth_limit(users, n) + F.zeroifnull("n_cells")).cast("int")
    user_ranks = users.join(matrix.users, "user_id", "left").withColumn(
        "rank", F.explode(F.sequence(F.lit(1), user_depth))
    )
    candidates = lookup(
        user_ranks.select("user_id", "rank"),
        _rank_top_items(scores, max_depth),
        "rank",
        table_rows=max_depth,
    )
    return top_n(
        candidates.join(matrix.cells_of(users), ["user_id", "item_id"], "left_anti"),
        ["user_id"],
        score_desc_order(),
        n,
    )


def _rank_top_items(scores: DataFrame, depth: int) -> DataFrame:
    """Rank the top ``depth`` items as ``top_n_items`` does, using range partitioning if they do not fit in one task."""
    if depth <= TaskSizes.of(scores.sparkSession).broadcast_rows:
        return top_n_items(scores, depth)
    ranked = with_running_total(
        scores.withColumn("order", -round_score("score")),
        ["order", "item_id"],
        F.lit(1),
        "ahead",
    )
    return ranked.where(F.col("ahead") < depth).selectExpr(
        "int(ahead + 1) AS rank", *scores.columns
    )


def recommend_random_items(
    users: DataFrame, movies: DataFrame, n: int = 10, seed: int = 42
) -> DataFrame:
    """Sample ``n`` different movies uniformly and independently for each of the distinct ``users``.

    Movies are indexed once. Floyd's algorithm then samples ``n`` indices per user without replacement, so the
    cost is ``n`` rows per user regardless of catalogue size.
    """
    indexed_movies, n_movies = counted(
        with_row_positions(
            movies.select("item_id"), seeded_md5(seed, "item_id"), ["item_id"]
        )
    )
    sample_size = min(n, n_movies)

    def sample_next(acc: Column, step: Column) -> Column:
        upper_bound = step.cast("long") + (n_movies - sample_size)
        candidate = F.pmod(F.xxhash64(F.lit(seed), "user_id", step), upper_bound)
        return F.array_append(
            acc,
            F.when(F.array_contains(acc, candidate), upper_bound - 1).otherwise(
                candidate
            ),
        )

    def with_random_sort_key(position: Column) -> Column:
        return F.struct(
            F.xxhash64("user_id", position, F.lit(seed)).alias("order"),
            position.alias("position"),
        )

    steps = F.slice(F.sequence(F.lit(1), F.lit(n)), 1, sample_size)
    sampled = F.aggregate(steps, F.array().cast("array<long>"), sample_next)
    positions = F.sort_array(F.transform(sampled, with_random_sort_key))["position"]
    return (
        users.select("user_id", F.posexplode(positions).alias("place", "position"))
        .join(indexed_movies, "position")
        .select(
            "user_id",
            (F.col("place") + 1).alias("rank"),
            "item_id",
            F.lit(NEUTRAL_RATING).alias("score"),
        )
    )
