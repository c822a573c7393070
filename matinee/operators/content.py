"""Movie similarity, user profiles and content-based recommendations from TF-IDF vectors."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matinee.arguments import require_positive, require_fraction
from matinee.functions.ranking import depth_limit, with_top_n_items
from matinee.functions.scale import MAX_RATING, is_liked
from matinee.functions.vectors import norm, scale_vector, sparse_dot
from matinee.operators.impacts import search_longer_vectors
from matinee.operators.matrix import RatingMatrix
from matinee.operators.popularity import (
    recommend_from_global_ranking,
    recommend_top_rated_items,
)
from matinee.operators.ratings import filter_valid_ratings
from matinee.operators.retrieval import (
    Buckets,
    rank_distinct_matches,
    rank_top_matches,
    with_score_threshold,
)
from matinee.operators.skew import lookup
from matinee.operators.term_index import TermIndex
from matinee.operators.term_segments import SegmentedIndex
from matinee.operators.text import TextIndex, sum_term_vectors
from matinee.runtime import TaskSizes, counted, run_in_parallel, materialize


def similar_items(
    index: TextIndex, n: int = 10, items: DataFrame | None = None
) -> DataFrame:
    """Find the exact ``n`` most similar other movies for every movie, or only for the ``items`` in the catalogue.

    Returns ``query_item_id``, ``rank``, ``item_id`` and ``similarity``. Movies with similarity 0 pad short lists.
    """
    queries = index.vectors
    if items is not None:
        queries = queries.join(
            items.select("item_id").distinct(), "item_id", "left_semi"
        )
    return best_matches(queries, index.by_term, n)


def best_matches(
    queries: DataFrame,
    among: TermIndex | SegmentedIndex,
    n: int = 10,
    to_enter: DataFrame | None = None,
) -> DataFrame:
    """Compute ``similar_items`` for a table of text vectors against the movies in the index ``among``.

    If ``to_enter`` holds the queries' existing top-n lists, the search prunes matches that score too low to enter them.
    """
    require_positive(n=n)
    query_vectors = queries.selectExpr(
        "item_id AS query_id", "terms", "weights", "0D AS floor"
    )
    if to_enter is not None:
        query_vectors = with_score_threshold(
            query_vectors,
            to_enter.selectExpr(
                "query_item_id AS query_id", "rank", "similarity AS score"
            ),
            n,
        )
    zero_scores = among.vectors.select("item_id", F.lit(0.0).alias("score"))
    padding = with_top_n_items(
        query_vectors.where("floor = 0").select("query_id"), zero_scores, n + 1
    ).drop("rank")
    return _top_n_similar(among.search(query_vectors, n + 1).unionByName(padding), n)


def approximate_similar_items(
    index: TextIndex, n: int = 10, recall: float = 0.97, seed: int = 42
) -> DataFrame:
    """Find roughly a ``recall`` fraction of the positive matches of ``similar_items``, with exact similarities.

    The search assumes that no movie scores above some fraction of its upper bound, so it can stop scanning each
    posting list early. It uses the smallest fraction that achieves the target ``recall`` on a sample of movies.
    """
    require_positive(n=n)
    require_fraction(recall=recall)
    queries = index.vectors.withColumnRenamed("item_id", "query_id")
    bound_factor = F.lit(index.by_term.optimism_for(queries, n, recall, seed))
    return _top_n_similar(
        index.by_term.search(queries.withColumn("optimism", bound_factor), n + 1), n
    )


def more_like_this(index: TextIndex, items: DataFrame, n: int = 10) -> DataFrame:
    """Return ``similar_items`` with a ``score`` on the rating scale in place of the similarity."""
    similar = similar_items(index, n, items)
    return similar.withColumn("score", F.col("similarity") * MAX_RATING).drop(
        "similarity"
    )


def with_movie_details(recommendations: DataFrame, movies: DataFrame) -> DataFrame:
    """Add each movie's ``title`` and ``genres``, using a default if the catalogue lacks the column."""
    defaults = {"title": F.format_string("Movie_%d", "item_id"), "genres": F.lit("")}
    detail_cols = [
        F.col(name) if name in movies.columns else value.alias(name)
        for name, value in defaults.items()
    ]
    materialized, n_rows = counted(recommendations)
    enriched = lookup(
        materialized, movies.select("item_id", *detail_cols), "item_id", busiest=n_rows
    )
    return enriched.select(*recommendations.columns, *defaults)


def with_pair_similarity(
    pairs: DataFrame,
    index: TextIndex,
    left_col: str,
    right_col: str,
    busiest: int | None = None,
) -> DataFrame:
    """Add the ``similarity`` of the movies in ``left_col`` and ``right_col``; null if either is not in the catalogue."""
    joined = pairs
    for key, name in ((left_col, "left_vector"), (right_col, "right_vector")):
        vectors = index.vectors.select(
            F.col("item_id").alias(key),
            F.map_from_arrays("terms", "weights").alias(name),
        )
        joined = lookup(joined, vectors, key, "left", busiest, keys_from=pairs)
    return joined.select(
        *pairs.columns, sparse_dot("left_vector", "right_vector").alias("similarity")
    )


def count_likes(ratings: DataFrame) -> DataFrame:
    """Count likes per user and movie as ``n_liked``, for building profiles without the full rating matrix."""
    return (
        filter_valid_ratings(ratings)
        .where(is_liked())
        .groupBy("user_id", "item_id")
        .agg(F.count("*").alias("n_liked"))
    )


def liked_term_sums(
    cells: DataFrame,
    index: TextIndex,
    busiest: int | None = None,
    max_user_cells: int | None = None,
) -> DataFrame:
    """Sum the term vectors and ``n_liked`` over each user's liked catalogue movies. The sums can be updated incrementally.

    If ``max_user_cells`` shows that every user fits in one task, whole vectors are shuffled instead of a row per term.
    """
    liked = cells.where(F.col("n_liked") > 0).select("user_id", "item_id", "n_liked")
    vectors = lookup(liked, index.vectors, "item_id", busiest=busiest)
    if (
        max_user_cells is not None
        and max_user_cells <= TaskSizes.of(cells.sparkSession).hot_key_rows
    ):
        vectors = vectors.repartition("user_id")
    return sum_term_vectors(vectors, ["user_id"], ["n_liked"], times=F.col("n_liked"))


def mean_profiles(term_sums: DataFrame, index: TextIndex) -> DataFrame:
    """Convert ``liked_term_sums`` to the mean ``weight`` per ``term``, with at most one row per user and vocabulary term."""
    totals = term_sums.withColumn(
        "n_liked", F.sum("n_liked").over(Window.partitionBy("user_id"))
    )
    mean = F.col("weight") / F.col("n_liked")
    return index.spelled_out(totals).select(
        "user_id", "term", mean.alias("weight"), "n_liked"
    )


def profile_vectors(term_sums: DataFrame) -> DataFrame:
    """Aggregate ``liked_term_sums`` to one row per user: ``n_liked``, and the mean vector as ``terms`` and ``weights``."""
    entry = F.when(F.col("term_id").isNotNull(), F.struct("term_id", "weight"))
    mean = scale_vector("entries.weight", 1 / F.col("n_liked"))
    return (
        term_sums.repartition("user_id")
        .groupBy("user_id")
        .agg(F.sum("n_liked").alias("n_liked"), F.collect_list(entry).alias("entries"))
        .select(
            "user_id",
            "n_liked",
            F.col("entries.term_id").alias("terms"),
            mean.alias("weights"),
        )
    )


def recommend_from_profiles(
    users: DataFrame,
    profiles: DataFrame,
    index: TextIndex,
    matrix: RatingMatrix,
    n: int,
    exclude_seen: bool = True,
) -> DataFrame:
    """Recommend the ``n`` catalogue movies most similar to each user's profile, scored on the rating scale.

    ``users`` must be distinct. Short lists are padded with movies that share no term with the profile. Users missing
    from ``profile_vectors`` fall back to the top-rated movies.
    """
    user_profiles = profiles.join(users, "user_id")
    depth = depth_limit(users, n)

    def search_by_profile() -> DataFrame:
        queries = user_profiles.select(
            F.col("user_id").alias("query_id"), "terms", _rating_scaled_weights(), depth
        )
        if not exclude_seen:
            return index.by_term.search(queries, n)
        seen = matrix.cells_of(users).selectExpr("user_id AS query_id", "item_id")
        return index.by_term.search(
            queries, n, seen, matrix.longest("user"), matrix.longest("item")
        )

    def build_padding() -> DataFrame:
        match_counts = user_profiles.select(
            "user_id", depth, index.by_term.sure_matches().alias("supply")
        )
        users_to_pad = (
            match_counts.join(matrix.users, "user_id")
            .where("supply < depth + n_cells")
            .select("user_id", "depth")
        )
        zero_scores = index.vectors.select("item_id", F.lit(0.0).alias("score"))
        padding = recommend_from_global_ranking(
            materialize(users_to_pad), zero_scores, matrix, n, exclude_seen
        )
        return padding.select("user_id", "item_id", "score")

    def build_fallback() -> DataFrame:
        return recommend_top_rated_items(
            materialize(users.join(profiles, "user_id", "left_anti")),
            matrix,
            n,
            exclude_seen,
        )

    matches, padding, fallback = run_in_parallel(
        users.sparkSession, [search_by_profile, build_padding, build_fallback]
    )
    personalized = rank_distinct_matches(matches.union(padding), n).withColumnRenamed(
        "query_id", "user_id"
    )
    fallback = fallback.withColumn("source", F.lit("top_rated"))
    return personalized.withColumn("source", F.lit("profile")).unionByName(fallback)


def top_users_per_item(
    vectors: DataFrame, profiles: DataFrame, n: int = 100
) -> DataFrame:
    """Find the ``n`` best-matching user profiles for each movie in ``vectors``, among those that share a term with it.

    Returns ``item_id``, ``rank``, ``user_id`` and a ``score`` on the rating scale.
    """
    require_positive(n=n)
    movies = vectors.select(
        F.col("item_id").alias("query_id"),
        "terms",
        "weights",
        F.lit(0.0).alias("floor"),
    )
    users = profiles.select(
        F.col("user_id").alias("item_id"), "terms", _rating_scaled_weights()
    )
    jobs = [partial(counted, df.where(F.size("terms") > 0)) for df in (movies, users)]
    queries_and_count, (users, n_users) = run_in_parallel(vectors.sparkSession, jobs)
    shards = Buckets.by_hash(
        users,
        n_users,
        max(1, math.ceil(n_users / TaskSizes.of(users.sparkSession).tile_side)),
    )
    return rank_top_matches(
        shards.search(*queries_and_count, search_longer_vectors, n), n
    ).toDF("item_id", "rank", "user_id", "score")


def _rating_scaled_weights() -> Column:
    return scale_vector(
        "weights", F.try_divide(F.lit(MAX_RATING), norm("weights"))
    ).alias("weights")


def _top_n_similar(matches: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` matches for each movie, excluding self-matches."""
    ranked = rank_distinct_matches(matches.where("query_id != item_id"), n)
    return ranked.selectExpr(
        "query_id AS query_item_id", "rank", "item_id", "least(score, 1D) AS similarity"
    )
