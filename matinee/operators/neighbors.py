"""Nearest-neighbour rating estimates, for given pairs or for whole recommendation lists.

User-based and item-based estimates are the same computation with the sides swapped. For a vector ``id`` and a
``feature``, the neighbours (or *voters*) are the ``k`` vectors most similar to ``id`` that contain the feature. The
user-based estimate is the user's mean plus the similarity-weighted mean of the neighbours' mean-centred ratings. The
item-based estimate is the weighted mean of their ratings. Without neighbours, both default to the mean rating of ``id``.

Neighbours are selected per pair, so a precomputed neighbour list per vector would give different results.
Similarities are instead computed in the task that uses them. The nearest neighbours are shuffled in only two cases: for
vectors too wide for one task, and for hubs (high-degree features) when too many candidates overlap only on hubs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.ranking import score_desc_order, top_n
from matinee.functions.scale import clip_rating
from matinee.operators.hubs import few_contenders, with_hub_neighbors
from matinee.operators.inverted_index import RequestBlocks, InvertedIndex, RatingVectors
from matinee.operators.skew import lookup
from matinee.operators.votes import asked_hubs, asked_pairs, asked_voters, hub_voters
from matinee.operators.wide import (
    compute_long_vector_similarities,
    build_long_vector_index,
    search_by_neighbor,
)
from matinee.runtime import counted, run_in_parallel, materialize

SCORE_SCHEMA = "id long, feature long, score double"
VOTER_SCHEMA = "id long, feature long, neighbor_id long, similarity double"


def predict_from_neighbors(
    pairs: DataFrame,
    vectors: RatingVectors,
    k_values: Sequence[int],
    busiest: int | None = None,
) -> DataFrame:
    """Compute ``predicted_rating`` for each ``k`` over distinct, materialised (``user_id``, ``item_id``) ``pairs``.

    Unknown users fall back to the global mean, and unknown movies to the user's mean. See ``lookup`` for ``busiest``.
    """
    matrix, roles = vectors.matrix, vectors.roles
    asked = pairs.withColumnsRenamed({name: role for role, name in roles.items()})
    asked = lookup(asked, vectors.features, "feature", busiest=busiest)
    scores = union_hub_scores(
        vectors,
        partial(estimates, asked.where(~vectors.is_hub), vectors, k_values),
        partial(hub_estimates, asked.where(vectors.is_hub), vectors, k_values),
    )
    prediction = F.coalesce("score", "mean_rating", F.lit(matrix.global_mean))
    return (
        lookup(pairs, matrix.users, "user_id", "left", busiest)
        .withColumn("k", F.explode(F.lit(list(k_values))))
        .join(scores.withColumnsRenamed(roles), ["user_id", "item_id", "k"], "left")
        .select("user_id", "item_id", "k", prediction.alias("predicted_rating"))
    )


def estimates(
    asked: DataFrame, vectors: RatingVectors, k_values: Sequence[int]
) -> DataFrame:
    """Compute ``score`` for each ``k`` over distinct (``id``, ``feature``, ``degree``) rows, which must exclude hubs."""
    index = InvertedIndex.of(vectors)
    blocks = _blocks(asked, vectors)
    user_based = vectors.side == "user"
    score_tile = partial(asked_pairs, k_values=k_values, between_users=user_based)
    scores = index.search(blocks, score_tile, f"{SCORE_SCHEMA}, k int")
    if blocks.wide is None:
        return scores
    requests = materialize(blocks.wide_requests)
    wide_pairs = requests.where("rating IS NULL").select("id", "feature", "degree")
    find_nearest = partial(asked_voters, k=max(k_values), between_users=user_based)
    neighbors = search_by_neighbor(
        index, requests, find_nearest, f"{VOTER_SCHEMA}, vote double"
    )
    neighbors = _add_long_vector_voters(neighbors, wide_pairs, blocks.wide, vectors)
    neighbors = materialize(
        top_n(
            neighbors,
            ["id", "feature"],
            score_desc_order("similarity", "neighbor_id"),
            max(k_values),
        )
    )
    return reduce(
        DataFrame.union,
        (_aggregate_votes(wide_pairs, neighbors, vectors, k) for k in k_values),
        scores,
    )


def hub_estimates(
    asked: DataFrame,
    vectors: RatingVectors,
    k_values: Sequence[int],
    places: DataFrame | None = None,
) -> DataFrame | None:
    """Compute ``estimates`` for hub features, using the nearest neighbours found via posting lists or shared hubs.

    See ``InvertedIndex.blocks`` for ``places``.
    """
    asked, n_pairs = counted(asked.select("id", "feature", "degree"))
    if not n_pairs:
        return None
    jobs = [
        partial(_blocks, asked, vectors, places),
        partial(few_contenders, vectors, max(k_values)),
    ]
    blocks, candidates = run_in_parallel(asked.sparkSession, jobs)
    index = InvertedIndex.of(vectors).holding_hubs()
    find_nearest = partial(hub_voters, k=max(k_values))

    def find_wide_vector_neighbors() -> DataFrame:
        neighbors = search_by_neighbor(
            index, blocks.wide_requests, find_nearest, VOTER_SCHEMA
        )
        return _add_long_vector_voters(
            neighbors, asked.join(blocks.wide, "id"), blocks.wide, vectors
        )

    def find_all_neighbors() -> DataFrame:
        neighbors = index.search(blocks, find_nearest, VOTER_SCHEMA)
        return (
            neighbors
            if blocks.wide is None
            else neighbors.union(find_wide_vector_neighbors())
        )

    if candidates is None:
        return _score_hubs_from_voters(
            asked, n_pairs, find_all_neighbors, vectors, k_values
        )
    score_tile = partial(
        asked_hubs,
        contenders=candidates,
        k_values=k_values,
        between_users=vectors.side == "user",
    )
    scores = index.search(blocks, score_tile, f"{SCORE_SCHEMA}, k int")
    if blocks.wide is None:
        return scores
    return scores.union(
        _score_hubs_from_voters(
            *counted(asked.join(blocks.wide, "id")),
            find_wide_vector_neighbors,
            vectors,
            k_values,
        )
    )


def _score_hubs_from_voters(
    asked: DataFrame,
    n_pairs: int,
    search_index: Callable[[], DataFrame],
    vectors: RatingVectors,
    k_values: Sequence[int],
) -> DataFrame:
    """Compute ``hub_estimates`` from the neighbours returned by ``search_index`` plus those that share only hubs."""
    neighbors = with_hub_neighbors(
        search_index, vectors, asked.drop("degree"), max(k_values)
    )
    vote = F.col("rating") - F.col("mean_rating") * int(vectors.side == "user")
    votes = (
        vectors.entries.where(vectors.is_hub)
        .select("feature", "id", vote)
        .toDF("feature", "neighbor_id", "vote")
    )
    neighbors = lookup(
        neighbors,
        votes,
        ["feature", "neighbor_id"],
        busiest=min(n_pairs, vectors.matrix.count(vectors.side)),
    )
    return reduce(
        DataFrame.union,
        (_aggregate_votes(asked, neighbors, vectors, k) for k in k_values),
    )


def union_hub_scores(
    vectors: RatingVectors,
    score_non_hubs: Callable[[], DataFrame],
    score_hubs: Callable[[], DataFrame | None],
) -> DataFrame:
    """Union the scores of non-hub features with those of any requested hubs."""
    scores, *hub_scores = vectors.matrix.in_turns(
        [score_non_hubs, score_hubs] if vectors.hubs else [score_non_hubs]
    )
    return reduce(
        DataFrame.union,
        (part.select(*scores.columns) for part in hub_scores if part is not None),
        scores,
    )


def _blocks(
    asked: DataFrame, vectors: RatingVectors, places: DataFrame | None = None
) -> RequestBlocks:
    """Build request blocks, each of which receives the posting lists of its vectors' rated and requested features."""
    query_entries = vectors.entries_of(asked.select("id").distinct())
    return InvertedIndex.of(vectors).blocks(
        query_entries.unionByName(asked, allowMissingColumns=True), places=places
    )


def _add_long_vector_voters(
    neighbors: DataFrame, asked: DataFrame, wide_ids: DataFrame, vectors: RatingVectors
) -> DataFrame:
    """Add the neighbours that tiles omit: long vectors, for the pairs requested by long vectors in ``wide_ids``."""
    if (long_index := build_long_vector_index(vectors)) is None:
        return neighbors
    vote = F.col("member.rating") - F.col("member.mean_rating") * int(
        vectors.side == "user"
    )
    postings = long_index.with_members(asked).withColumns(
        {"neighbor_id": F.col("member.id"), "vote": vote}
    )
    return neighbors.union(
        lookup(
            postings,
            compute_long_vector_similarities(long_index, wide_ids),
            ["id", "neighbor_id"],
        ).select(*neighbors.columns)
    )


def _aggregate_votes(
    pairs: DataFrame, neighbors: DataFrame, vectors: RatingVectors, k: int
) -> DataFrame:
    """Compute the ``score`` of each pair from its ``neighbors`` with ``rank`` at most ``k``."""
    votes = (
        neighbors.where(F.col("rank") <= k)
        .groupBy("id", "feature")
        .agg(
            (F.sum(F.col("similarity") * F.col("vote")) / F.sum("similarity")).alias(
                "vote"
            )
        )
    )
    means = vectors.matrix.margin(vectors.side).select(
        F.col(f"{vectors.side}_id").alias("id"), "mean_rating"
    )
    estimate = (
        F.col("mean_rating") + F.col("vote")
        if vectors.side == "user"
        else F.col("vote")
    )
    return (
        lookup(pairs, means, "id")
        .join(votes, ["id", "feature"], "left")
        .select(
            "id",
            "feature",
            clip_rating(F.coalesce(estimate, "mean_rating")).alias("score"),
            F.lit(k).alias("k"),
        )
    )
