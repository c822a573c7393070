"""User-facing explanations for movie recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.ranking import round_score, top_n
from matinee.functions.scale import NEUTRAL_RATING, is_liked
from matinee.functions.vectors import sparse_dot
from matinee.operators.content import similar_items
from matinee.operators.matrix import RatingMatrix
from matinee.operators.skew import lookup
from matinee.operators.text import TextIndex
from matinee.runtime import counted, materialize

# How many liked movies to check per user, and how many similar movies to consider for each.
MAX_LIKED_MOVIES = 3
MAX_SIMILAR_MOVIES = 20
NEIGHBOR_REASON = (
    "Similar users rated this movie highly: we expect %.2f out of 5 from you."
)
CONTENT_REASON = "It resembles movie %d, which you liked (similarity %.2f)."


def similarity_cutoffs(index: TextIndex) -> DataFrame:
    """Return each movie's text ``vector`` as a map, with the ``last_item_id`` and ``last_similarity`` of its similar movies.

    These are sufficient to check whether any other movie is on that list.
    """
    last_rank = min(MAX_SIMILAR_MOVIES, index.n_movies - 1)
    cutoffs = similar_items(index, MAX_SIMILAR_MOVIES).where(F.col("rank") == last_rank)
    cutoffs = cutoffs.selectExpr(
        "query_item_id AS item_id",
        "item_id AS last_item_id",
        "similarity AS last_similarity",
    )
    vectors = index.vectors.select(
        "item_id", F.map_from_arrays("terms", "weights").alias("vector")
    )
    return materialize(vectors.join(cutoffs, "item_id"))


def similar_liked_movies(
    pairs: DataFrame, n_pairs: int, matrix: RatingMatrix, cutoffs: DataFrame
) -> DataFrame:
    """For each of the distinct ``pairs``, find the first liked movie (by id) whose similar movies include the pair's item.

    Pairs with no such movie are dropped. Instead of searching or reading the lists, this computes the similarity of
    the two movies and compares it with the liked movie's ``similarity_cutoffs``.
    """
    cells = matrix.cells_of(pairs.select("user_id").distinct()).where(is_liked())
    liked = top_n(cells, ["user_id"], ["item_id"], MAX_LIKED_MOVIES).selectExpr(
        "user_id", "item_id AS liked_item_id"
    )
    candidates, n_candidates = counted(
        lookup(pairs, liked, "user_id", busiest=n_pairs).where(
            "item_id != liked_item_id"
        )
    )
    with_vectors = lookup(
        candidates,
        cutoffs.selectExpr("item_id", "vector AS own_vector"),
        "item_id",
        busiest=n_candidates,
    )
    liked_cutoffs = cutoffs.withColumnRenamed("item_id", "liked_item_id")
    similarity = round_score("liked_similarity")
    cutoff = round_score("last_similarity")
    ranks_above_cutoff = (similarity > cutoff) | (similarity == cutoff) & F.expr(
        "item_id < last_item_id"
    )
    return (
        lookup(
            with_vectors,
            liked_cutoffs,
            "liked_item_id",
            busiest=n_candidates,
            keys_from=candidates,
        )
        .withColumn(
            "liked_similarity", F.least(sparse_dot("own_vector", "vector"), F.lit(1.0))
        )
        .where(ranks_above_cutoff | F.expr("item_id = last_item_id"))
        .groupBy("user_id", "item_id")
        .agg(
            F.min("liked_item_id").alias("liked_item_id"),
            F.min_by("liked_similarity", "liked_item_id").alias("liked_similarity"),
        )
    )


def build_explanations(predictions: DataFrame, liked_movies: DataFrame) -> DataFrame:
    """Combine neighbour ``predictions`` and ``similar_liked_movies`` into typed columns and ``reasons`` sentences."""
    neighbor_reason = F.format_string(NEIGHBOR_REASON, round_score("cf_score"))
    content_reason = F.format_string(
        CONTENT_REASON, "liked_item_id", round_score("liked_similarity")
    )
    reasons = F.array(
        F.when(F.col("cf_reason"), neighbor_reason),
        F.when(F.col("liked_item_id").isNotNull(), content_reason),
    )
    return (
        predictions.select(
            "user_id", "item_id", F.col("predicted_rating").alias("cf_score")
        )
        .withColumn(
            "cf_reason",
            F.coalesce(round_score("cf_score") > NEUTRAL_RATING, F.lit(False)),
        )
        .join(liked_movies, ["user_id", "item_id"], "left")
        .withColumn("reasons", F.array_compact(reasons))
    )
