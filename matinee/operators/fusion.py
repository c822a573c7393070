"""Rank fusion methods that combine several models' recommendations into one list per user.

The ensemble members' lists have ``model_name``, ``user_id``, ``rank``, ``item_id`` and ``score``. Every method first
truncates them to a fixed depth to bound the rows per user; aggregation and ranking then share one shuffle by user.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matinee.functions.ranking import score_desc_order, round_score, top_n
from matinee.functions.vectors import is_finite

# Number of candidates taken from each member's list, as a multiple of the fused list's length.
WEIGHTED_DEPTH = 3
VOTING_DEPTH = 2
# Minimum number of distinct rated items for a user to switch from the content-based model to the factor model.
SWITCH_THRESHOLD = 10


def rank_candidates(candidates: DataFrame, depth: int) -> DataFrame:
    """Drop duplicate rows and non-finite scores, then return the top ``depth`` candidates per model and user."""
    valid = candidates.where(is_finite(F.col("score"))).select(
        "model_name", "user_id", "item_id", "score"
    )
    deduplicated = valid.repartition("user_id").distinct()
    return top_n(
        deduplicated, ["model_name", "user_id"], [F.desc("score"), "item_id"], depth
    )


def pivot_member_scores(
    lists: DataFrame, members: Sequence[str], depth: int
) -> DataFrame:
    """Pivot to one row per user and item, with ``<member>_score`` null outside that member's top ``depth``."""
    member_lists = lists.where(F.col("model_name").isin(*members))
    return (
        _truncate_lists(member_lists, depth)
        .groupBy("user_id", "item_id")
        .agg(*_member_score_columns(members))
    )


def weighted_score(weights: Mapping[str, float | Column]) -> Column:
    """Return the weighted sum of the score columns from ``pivot_member_scores``, treating null as 0."""
    return sum(
        F.coalesce(f"{name}_score", F.lit(0.0)) * weight
        for name, weight in weights.items()
    )


def fuse_weighted(
    lists: DataFrame, weights: Mapping[str, float], n: int = 10
) -> DataFrame:
    """Return the top ``n`` items per user by weighted sum of member scores, along with each member's score."""
    scores = pivot_member_scores(lists, list(weights), WEIGHTED_DEPTH * n).withColumn(
        "score", weighted_score(weights)
    )
    fused = top_n(scores, ["user_id"], score_desc_order(), n)
    return fused.select(
        "user_id", "rank", "item_id", "score", *(f"{name}_score" for name in weights)
    )


def fuse_switching(
    lists: DataFrame,
    rating_counts: DataFrame,
    warm_model: str,
    cold_start_model: str,
    n: int = 10,
    threshold: int = SWITCH_THRESHOLD,
) -> DataFrame:
    """Use ``warm_model`` for users whose ``n_rated`` is at least ``threshold``, and ``cold_start_model`` otherwise."""
    candidates = lists.where(
        F.col("model_name").isin(warm_model, cold_start_model) & (F.col("rank") <= n)
    )
    selected_model = F.when(F.col("n_rated") >= threshold, warm_model).otherwise(
        cold_start_model
    )
    return (
        candidates.join(rating_counts, "user_id", "left")
        .fillna(0, ["n_rated"])
        .where(F.col("model_name") == selected_model)
        .select(
            "user_id",
            "rank",
            "item_id",
            "score",
            F.col("model_name").alias("source"),
            "n_rated",
        )
    )


def allocate_quotas(members: Sequence[str], n: int) -> dict[str, int]:
    """Split ``n`` slots evenly across ``members``, giving the remainder to the earlier ones."""
    return {
        name: len(range(position, n, len(members)))
        for position, name in enumerate(members)
    }


def fuse_mixed(lists: DataFrame, members: Sequence[str], n: int = 10) -> DataFrame:
    """Concatenate each member's quota of items and deduplicate, keeping first occurrences without backfilling."""
    priority = F.array_position(F.lit(list(members)), F.col("model_name"))
    quota = F.get(
        F.lit(list(allocate_quotas(members, n).values())), (priority - 1).cast("int")
    )
    deduplicated = (
        lists.where(F.col("model_name").isin(*members) & (F.col("rank") <= quota))
        .repartition("user_id")
        .groupBy("user_id", "item_id")
        .agg(F.min(F.struct(priority, "rank", "score", "model_name")).alias("entry"))
    )
    return top_n(deduplicated, ["user_id"], ["entry"], n).select(
        "user_id",
        "rank",
        "item_id",
        "entry.score",
        F.col("entry.model_name").alias("source"),
    )


def rank_vote(lists: DataFrame, n: int = 10) -> DataFrame:
    """Rank items by Borda count: ``points`` is 1 for a list's last entry and increases by 1 per position above it."""
    list_length = F.count("*").over(Window.partitionBy("user_id", "model_name"))
    totals = (
        _truncate_lists(lists, VOTING_DEPTH * n)
        .withColumn("points", list_length - F.col("rank") + 1)
        .groupBy("user_id", "item_id")
        .agg(F.sum("points").alias("points"))
    )
    return top_n(totals, ["user_id"], [F.desc("points"), "item_id"], n).select(
        "user_id", "rank", "item_id", "points"
    )


def score_vote(lists: DataFrame, n: int = 10, shown: Sequence[str] = ()) -> DataFrame:
    """Rank items by mean ``score`` across the members that list them, breaking ties by their number, ``vote_count``.

    Each member in ``shown`` gets its own score column, as in ``pivot_member_scores``.
    """
    mean_scores = (
        _truncate_lists(lists, VOTING_DEPTH * n)
        .groupBy("user_id", "item_id")
        .agg(
            F.avg("score").alias("score"),
            F.count("*").cast("int").alias("vote_count"),
            *_member_score_columns(shown),
        )
    )
    fused = top_n(
        mean_scores,
        ["user_id"],
        [round_score("score").desc(), F.desc("vote_count"), "item_id"],
        n,
    )
    return fused.select(
        "user_id",
        "rank",
        "item_id",
        "score",
        "vote_count",
        *(f"{name}_score" for name in shown),
    )


def _member_score_columns(members: Sequence[str]) -> list[Column]:
    return [
        F.max(F.when(F.col("model_name") == name, F.col("score"))).alias(
            f"{name}_score"
        )
        for name in members
    ]


def _truncate_lists(lists: DataFrame, depth: int) -> DataFrame:
    return lists.where(F.col("rank") <= depth).repartition("user_id")
