"""Exact top-N nearest-neighbour recommendations, without scoring every user-movie pair.

The catalogue is scanned in geometrically growing batches. The first batch, the *head*, has a fixed size and is scored
for all users. After each batch, the last movie in a user's top N sets the score threshold (the ``bar`` column) that
later movies must exceed. This prunes work in three ways:

* Lower ids are scanned first and win ties, so a user whose top N all have the maximum rating is finished.
* An estimate is a mean of neighbour votes, so the highest vote is an upper bound. Users with similar thresholds are
  grouped into a block, which skips every band (score bucket) of movies whose upper bound is too low.
* For the remaining movies, a block receives only its own neighbours' ratings. See ``matinee.operators.ballots``.

A pair without neighbours gets a mean rating as its default score. Movies with the highest defaults are scanned first, so
few users need such pairs after the head. Hubs and wide vectors are scored as in ``matinee.operators.neighbors``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions.hashing import hash_bucket, explode_buckets
from matinee.functions.ranking import (
    SCORE_SCALE,
    score_desc_order,
    depth_limit,
    optional_depth_column,
    round_score,
    top_n,
)
from matinee.functions.scale import MAX_RATING
from matinee.operators.ballots import (
    Ballots,
    band_of,
    count_streamed_votes,
    neighborhoods,
)
from matinee.operators.inverted_index import RequestBlocks, InvertedIndex, RatingVectors
from matinee.operators.neighbors import (
    SCORE_SCHEMA,
    estimates,
    hub_estimates,
    union_hub_scores,
)
from matinee.operators.popularity import with_popular_fallback
from matinee.operators.skew import lookup
from matinee.operators.votes import EXCLUDED, best_pairs
from matinee.runtime import (
    TaskSizes,
    counted,
    run_in_parallel,
    materialize,
    measured,
    written,
)

# The head's ratings fill this fraction of a task. Each batch has at most GROWTH_FACTOR times the ratings of all earlier ones.
# Every batch refetches a block's posting lists, so it should carry a comparable volume of candidate ratings.
HEAD_FRACTION = 1 / 8
GROWTH_FACTOR = 64
# In item-based scans, about growth factor * N rows per user pass the threshold and are shuffled, so large scans grow slower.
STREAMED_GROWTH_FACTOR = 8
# In item-based scans, the ratio of a batch's ratings selected by high movie mean to those selected by low movie id.
FRACTION_BY_MEAN = 1 / 4
# Margins over the last top-N score that an unrounded score needs in order to beat or tie it after rounding.
TO_BEAT = 0.4 / SCORE_SCALE
TO_TIE = -0.6 / SCORE_SCALE


def recommend_from_neighbors(
    users: DataFrame, vectors: RatingVectors, k: int, n: int, exclude_seen: bool = True
) -> DataFrame:
    """Return the ``n`` rated movies with the highest estimates for each user.

    ``users`` must be distinct and materialised. Users without ratings fall back to the most popular movies.
    """
    personalized = _CandidateScan(vectors, k, n, exclude_seen).lists(users)
    return with_popular_fallback(
        personalized,
        users.join(vectors.matrix.users, "user_id", "left_anti"),
        vectors.matrix,
        n,
    )


@dataclass(frozen=True)
class _ScanFrontier:
    """A scan boundary covering the movies with an id up to ``last_id`` or a mean rating above ``best_mean``."""

    last_id: int = 2**63 - 1
    best_mean: float = EXCLUDED

    @property
    def covers(self) -> Column:
        return (F.col("item_id") <= self.last_id) | (
            F.col("mean_rating") > self.best_mean
        )


class _CandidateScan:
    def __init__(self, vectors: RatingVectors, k: int, n: int, exclude_seen: bool):
        self.vectors = vectors
        self.k = k
        self.n = n
        self.exclude_seen = exclude_seen
        self.spark = vectors.entries.sparkSession
        self.matrix = vectors.matrix
        self.index = InvertedIndex.of(vectors)
        self.between_users = vectors.side == "user"
        self.frontiers = [_ScanFrontier()]
        self.neighborhoods = None
        if (
            size_ratio := self.matrix.n_cells
            / max(1, HEAD_FRACTION * self.index.capacity)
        ) > 1:
            jobs = [
                partial(self._frontiers, size_ratio),
                partial(neighborhoods, vectors),
            ]
            self.frontiers, self.neighborhoods = run_in_parallel(self.spark, jobs)

    def lists(self, users: DataFrame) -> DataFrame:
        movies = self.matrix.items
        query_users = self.matrix.users.join(
            users.select("user_id", depth_limit(users, self.n)), "user_id"
        )
        query_users = query_users.select("user_id", "mean_rating", "n_cells", "depth")
        score_head = partial(
            self._on_head, query_users, movies.where(self.frontiers[0].covers)
        )
        top_items = self._leaders(
            union_hub_scores(
                self.vectors, score_head, partial(self._on_hubs, query_users)
            )
        )
        for scanned, frontier in zip(self.frontiers, self.frontiers[1:]):
            top_items = materialize(top_items)
            pending_users = self._unfinished(query_users, top_items, scanned)
            query_users, metrics = measured(
                pending_users, partial(written, name="unfinished"), users=F.count("*")
            )
            if not metrics["users"]:
                break
            scores = self._on_stretch(
                query_users, movies.where(frontier.covers & ~scanned.covers), scanned
            )
            top_items = self._leaders(scores, top_items.drop("rank"))
        return top_items

    def _frontiers(self, size_ratio: float) -> list[_ScanFrontier]:
        """Return the end boundary of each batch, for a matrix with ``size_ratio`` times as many ratings as the head."""
        growth = (
            STREAMED_GROWTH_FACTOR
            if self.index.is_streamed and not self.between_users
            else GROWTH_FACTOR
        )
        n_splits = math.ceil(math.log(size_ratio, growth))
        frontiers = [_ScanFrontier()]
        fraction = size_ratio ** (-1 / n_splits)
        item_id = F.col("item_id")
        mean = F.col("mean_rating")
        entries = (
            self.index.members.where(self.index.fits)
            if self.between_users
            else self.vectors.entries
        )
        entries = entries.withColumnsRenamed(self.vectors.roles)
        for fraction_by_mean in [fraction * FRACTION_BY_MEAN] + [fraction] * (
            n_splits - 1
        ):
            outer = frontiers[0]
            last_id = F.least(
                F.percentile_approx(
                    F.when(item_id <= outer.last_id, item_id), fraction
                ),
                F.lit(outer.last_id),
            )
            best_mean = F.percentile_approx(
                F.when(mean >= outer.best_mean, mean), 1 - fraction_by_mean
            )
            # In user-based scans, every movie defaults to the user's mean, so batches are split by id only.
            boundary = entries.agg(
                last_id, F.lit(math.inf) if self.between_users else best_mean
            ).first()
            frontiers.insert(0, _ScanFrontier(*boundary))
        return frontiers

    def _leaders(self, scores: DataFrame, *previous_results: DataFrame) -> DataFrame:
        candidates = reduce(
            DataFrame.unionByName,
            previous_results,
            scores.withColumnsRenamed(self.vectors.roles),
        )
        return top_n(candidates, ["user_id"], score_desc_order(), self.n)

    def _unfinished(
        self, query_users: DataFrame, top_items: DataFrame, scanned: _ScanFrontier
    ) -> DataFrame:
        """Return the users whose top N can still change, with the score threshold (``bar``) a later movie must exceed."""
        margin = F.when(F.col("item_id") <= scanned.last_id, TO_BEAT).otherwise(TO_TIE)
        thresholds = top_items.select(
            "user_id",
            F.col("rank").alias("depth"),
            (round_score("score") + margin).alias("bar"),
        )
        with_thresholds = (
            query_users.drop("bar")
            .join(thresholds, ["user_id", "depth"], "left")
            .fillna(EXCLUDED, "bar")
        )
        return with_thresholds.where(F.col("bar") < MAX_RATING)

    def _sides(
        self, query_users: DataFrame, movies: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Map users and movies to query vectors and candidate features, with no pruning applied yet."""
        queries, features = (
            (query_users, movies) if self.between_users else (movies, query_users)
        )
        roles = self.vectors.roles
        no_pruning = {"band": F.lit(0), "by_default": F.lit(True)}
        features = features.withColumnsRenamed(
            {roles["feature"]: "feature", "n_cells": "degree"}
        )
        return queries.withColumnRenamed(roles["id"], "id").withColumns(
            no_pruning
        ), features.withColumns(no_pruning)

    def _on_hubs(self, query_users: DataFrame) -> DataFrame | None:
        queries, features = self._sides(query_users, self.matrix.items)
        hubs = (
            features.where(self.vectors.is_hub)
            .agg(F.collect_list(F.struct("feature", "degree")))
            .scalar()
        )
        pairs = queries.withColumn("hubs", hubs).select("id", F.inline("hubs"))
        seen = self.vectors.entries.where(
            self.vectors.is_hub & F.lit(self.exclude_seen)
        )
        unseen = pairs.join(seen, ["id", "feature"], "left_anti")
        return hub_estimates(unseen, self.vectors, [self.k], self._places(queries))

    def _on_head(self, query_users: DataFrame, movies: DataFrame) -> DataFrame:
        return self._scores(*self._sides(query_users, movies), is_head=True)

    def _on_stretch(
        self, query_users: DataFrame, movies: DataFrame, scanned: _ScanFrontier
    ) -> DataFrame:
        """Score the candidates that may still exceed a threshold, using each feature's highest vote as an upper bound."""
        (queries, features), threshold = self._sides(query_users, movies), F.col("bar")
        vote = F.col("rating") - F.col("mean_rating") * int(self.between_users)
        features = features.join(
            self.index.members.groupBy("feature").agg(F.max(vote).alias("ceiling")),
            "feature",
        )
        if self.between_users:
            features, metrics = measured(
                features.withColumn("band", band_of(F.col("ceiling"))),
                best=F.max("band"),
            )
            min_band = band_of(threshold - F.col("mean_rating"))
            queries = queries.withColumns(
                {"band": min_band, "by_default": threshold < round_score("mean_rating")}
            )
            queries = queries.where(F.col("band") <= F.lit(metrics["best"]))
        else:
            features = features.withColumn("by_default", threshold < scanned.best_mean)
            features = materialize(
                features.where(F.col("by_default") | (threshold < F.col("ceiling")))
            )
        return self._scores(queries, features, is_head=False)

    def _scores(
        self, queries: DataFrame, features: DataFrame, is_head: bool
    ) -> DataFrame:
        """Return scored (``id``, ``feature``) pairs, including at least each user's best ones. Hubs are excluded."""
        vectors = self.vectors
        index = self.index
        features = features.where(~self.vectors.is_hub)
        tile_features = features.where(index.fits)
        build_blocks = partial(self._blocks, queries)
        if index.is_streamed:
            blocks = build_blocks()
            ballots = (
                None
                if is_head or blocks.wide is None
                else Ballots.on(tile_features, vectors)
            )
        else:
            ballots, blocks = run_in_parallel(
                self.spark, [partial(Ballots.on, tile_features, vectors), build_blocks]
            )
        score_tile = partial(
            best_pairs,
            k=self.k,
            between_users=self.between_users,
            exclude_seen=self.exclude_seen,
        )

        def score_all_tiles() -> DataFrame:
            if index.is_streamed:
                return count_streamed_votes(
                    vectors, blocks, queries, tile_features, score_tile, SCORE_SCHEMA
                )
            if is_head:
                return ballots.count_everywhere(blocks, score_tile, SCORE_SCHEMA)
            return ballots.count_where_heard(
                blocks, queries, tile_features, score_tile, SCORE_SCHEMA
            )

        oversized = list(
            self._oversized_pairs(
                blocks, queries, features, None if is_head else ballots
            )
        )
        jobs = (
            [score_all_tiles, partial(self._estimates, oversized)]
            if oversized
            else [score_all_tiles]
        )
        return reduce(DataFrame.union, run_in_parallel(self.spark, jobs))

    def _blocks(self, queries: DataFrame) -> RequestBlocks:
        """Partition the query vectors' entries into blocks, keeping any ``depth``. A small query set shuffles only its own."""
        query_ids, n_queries = counted(
            queries.select("id", *optional_depth_column(queries))
        )
        size_hints = {
            "busiest": self.matrix.longest(self.vectors.side),
            "table_rows": n_queries,
        }
        requests = lookup(self.vectors.entries, query_ids, "id", **size_hints)
        # A vector with a hub receives far more votes than its posting lists suggest, so large blocks would be stragglers.
        divisor = 8 if self.vectors.hubs and self.index.is_streamed else 2
        return self.index.blocks(
            requests,
            max(1, TaskSizes.of(self.spark).tile_side // divisor),
            self._places(queries),
        )

    def _places(self, queries: DataFrame) -> DataFrame | None:
        """Return the sort keys for assigning vectors to blocks, or None if the head covers the whole catalogue."""
        if self.neighborhoods is None:
            return None
        return queries.join(self.neighborhoods, "id").select(
            "id", "neighborhood", "band", "anchor"
        )

    def _oversized_pairs(
        self,
        blocks: RequestBlocks,
        queries: DataFrame,
        features: DataFrame,
        routed_ballots: Ballots | None,
    ) -> Iterator[DataFrame]:
        """Yield the pairs that no block scores: those with a wide vector or an oversized posting list.

        With ``routed_ballots``, wide vectors are also pruned to features with a neighbour's vote or a competitive default.
        """
        queries = queries.selectExpr(
            "id", "band AS need", "by_default AS wants_defaults"
        )
        features = features.select("feature", "degree", "band", "by_default")
        if blocks.wide is not None:
            wide = queries.join(blocks.wide, "id")
            tile_features = features.where(self.index.fits)
            yield _join_oversized(
                tile_features.where("by_default"),
                "feature",
                wide.where("wants_defaults"),
            )
            if routed_ballots:
                wide = wide.join(self.neighborhoods, "id")
                reachable = routed_ballots.features_heard(wide).join(
                    tile_features, "feature"
                )
                yield _join_oversized(reachable, "feature", wide, "neighborhood").where(
                    "NOT (by_default AND wants_defaults)"
                )
        oversized_features = features.where(~self.index.fits)
        if (
            self.vectors.longest_list > self.index.max_reach
            and not oversized_features.isEmpty()
        ):
            yield _join_oversized(queries, "id", oversized_features)

    def _estimates(self, parts: list[DataFrame]) -> DataFrame:
        candidates = (
            part.where("band >= need").select("id", "feature", "degree")
            for part in parts
        )
        pairs = reduce(DataFrame.union, candidates)
        unseen = (
            pairs.join(self.vectors.entries, ["id", "feature"], "left_anti")
            if self.exclude_seen
            else pairs
        )
        return estimates(materialize(unseen), self.vectors, [self.k]).drop("k")


def _join_oversized(
    rows: DataFrame, key: str, oversized: DataFrame, *join_keys: str
) -> DataFrame:
    """Join ``rows`` to the few users or movies too large for a block, salting by ``key`` to spread the load."""
    n_salts = 4 * rows.sparkSession.sparkContext.defaultParallelism
    salted = rows.withColumn("salt", hash_bucket(n_salts, key))
    return salted.join(
        oversized.withColumn("salt", explode_buckets(n_salts)), ["salt", *join_keys]
    ).drop("salt")
