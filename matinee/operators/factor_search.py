"""Maximum inner product search for dense user vectors, pruning items that cannot reach the top N.

A dot product is bounded by the product of the two norms, so the items with the largest norms (the head) are scored
first, giving each user a score threshold. The remaining items (the tail) are bucketed by norm and direction. A user
probes only the buckets whose upper bound, derived from their maximum norm and angle, reaches that threshold, which is
exact (Teflioudi, Gemulla and Mykytiuk, 2015). Approximate search replaces this worst-case bound with one calibrated on
a sample of users. Within a tile, most dot products terminate early after their leading dimensions; see
``matinee.operators.leading_axes``.

In high dimensions, the worst-case bound prunes few directions and would replicate each user to hundreds of buckets.
Large exact searches therefore stream the items to blocks of users and prune there by norm and leading dimensions.

Columns follow ``matinee.operators.retrieval``; queries have an ``offset``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.arguments import require_fraction
from matinee.functions import arrays
from matinee.functions.hashing import hash_bucket
from matinee.functions.vectors import norm
from matinee.operators.leading_axes import search_by_leading_axes
from matinee.operators.retrieval import (
    MATCH_SCHEMA,
    rank_top_matches,
    scan_all_items,
    search,
    stream,
    with_score_threshold,
)
from matinee.operators.skew import lookup
from matinee.runtime import TaskSizes, counted, run_in_parallel, materialize, measured

NORM_BANDS = 24
BAND_RATIO = 1.2
MAX_DIRECTIONS = 1024
# Sample size per centroid and number of iterations for k-means.
SAMPLE_PER_DIRECTION, KMEANS_STEPS = 32, 5
CALIBRATION_USERS = 512
# No cosine exceeds its cluster's mean by more than this, so this slack makes the search exact.
FULL_SLACK = 2.0
# Tolerance for rounding error in angles computed with arccos.
ANGLE_MARGIN = 1e-6
# Size of a streamed item partition, as a multiple of the tile side.
SIDES_PER_PART = 4


@dataclass(frozen=True)
class _BucketStats:
    """Maximum norm, maximum angle and item count per bucket (NaN if empty), and the mean unit vector per cluster."""

    lengths: np.ndarray
    radii: np.ndarray
    sizes: np.ndarray
    centers: np.ndarray

    def slack_needed(self, vectors: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return, per query and bucket, how far an item's cosine must exceed its cluster mean to reach the threshold."""
        norm_bound = np.linalg.norm(vectors, axis=1, keepdims=True) * self.lengths
        score_gap = (
            thresholds[:, None]
            - np.repeat(vectors @ self.centers.T, NORM_BANDS, axis=1) * self.lengths
        )
        angles = np.repeat(_angles(vectors, self.centers), NORM_BANDS, axis=1)
        upper_bound = norm_bound * np.cos(
            np.clip(angles - self.radii - ANGLE_MARGIN, 0, np.pi / 2)
        )
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(
                upper_bound >= thresholds[:, None],
                np.where(norm_bound > 0, score_gap / norm_bound, -np.inf),
                np.inf,
            )


def top_n_by_inner_product(
    queries: DataFrame,
    items: DataFrame,
    n: int,
    exclusions: DataFrame | None = None,
    recall: float = 1.0,
    seed: int = 42,
) -> DataFrame:
    """Return the top ``n`` items per query, ranked by ``offset`` plus the dot product of their ``vector`` columns.

    A ``recall`` below 1 runs an approximate search targeting that fraction of the exact matches. The returned scores
    are always exact.
    """
    require_fraction(recall=recall)
    spark = queries.sparkSession
    is_exact = recall == 1
    tile_side = TaskSizes.of(spark).tile_side
    head_size = max(n, tile_side // 4 if is_exact else tile_side // 32)
    (queries, n_queries), n_items = run_in_parallel(
        spark, [partial(counted, queries), items.count]
    )
    if not n_items:
        return rank_top_matches(spark.createDataFrame([], MATCH_SCHEMA), n)
    if is_exact and n_queries * n_items > TaskSizes.of(spark).routed_products:
        n_parts = math.ceil(n_items / (SIDES_PER_PART * tile_side))
        bucketed_items = items.select(
            "item_id", "vector", hash_bucket(n_parts, "item_id").alias("bucket")
        )
        return rank_top_matches(
            stream(
                queries,
                n_queries,
                bucketed_items,
                n_parts,
                search_by_leading_axes,
                n,
                exclusions,
            ),
            n,
        )

    items_with_norm = items.withColumn("length", norm("vector"))
    head, head_stats = measured(
        items_with_norm.orderBy(F.desc("length"), "item_id").limit(head_size),
        shortest=F.min("length"),
    )

    def search_head() -> tuple[DataFrame, DataFrame]:
        matches = scan_all_items(
            queries,
            n_queries,
            head,
            min(head_size, n_items),
            search_by_leading_axes,
            n,
            exclusions,
        )
        top_matches = materialize(rank_top_matches(matches, n))
        return top_matches, with_score_threshold(queries, top_matches, n).withColumn(
            "to_beat", F.col("floor") - F.col("offset")
        )

    def bucket_tail() -> tuple[DataFrame, _BucketStats]:
        centroids = _fit_centroids(
            items, min(MAX_DIRECTIONS, math.ceil(2 * n_items / tile_side)), seed
        )
        return _assign_buckets(
            items_with_norm.join(head, "item_id", "left_anti"), centroids, **head_stats
        )

    def compute_ground_truth() -> DataFrame | None:
        if is_exact:
            return None
        shuffled = queries.where(norm("vector") > 0).orderBy(
            F.xxhash64(F.lit(seed), "query_id")
        )
        sample = materialize(shuffled.limit(CALIBRATION_USERS))
        sample_exclusions = (
            None
            if exclusions is None
            else exclusions.join(F.broadcast(sample), "query_id", "left_semi")
        )
        matches = scan_all_items(
            sample,
            CALIBRATION_USERS,
            items,
            n_items,
            search_by_leading_axes,
            n,
            sample_exclusions,
        )
        return materialize(rank_top_matches(matches, n))

    (head_matches, pending_queries), (tail, bucket_stats), ground_truth = (
        run_in_parallel(spark, [search_head, bucket_tail, compute_ground_truth])
    )
    slack = (
        FULL_SLACK
        if is_exact
        else _calibrate_slack(
            recall, ground_truth.join(pending_queries, "query_id"), tail, bucket_stats
        )
    )
    if exclusions is not None:
        exclusions = lookup(exclusions, tail.select("item_id", "bucket"), "item_id")
    probes = _explode_probes(pending_queries, bucket_stats, slack)
    bucket_sizes = np.nan_to_num(bucket_stats.sizes)
    return rank_top_matches(
        head_matches.drop("rank").unionByName(
            search(probes, tail, bucket_sizes, search_by_leading_axes, n, exclusions)
        ),
        n,
    )


def _angles(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.arccos(
        np.clip(
            arrays.normalize_rows(vectors) @ arrays.normalize_rows(centroids).T, -1, 1
        )
    )


def _fit_centroids(items: DataFrame, n_centroids: int, seed: int) -> np.ndarray:
    """Run spherical k-means on a bounded sample and return each cluster's mean unit vector.

    Centroid quality affects how much is pruned, not the correctness of an exact search.
    """
    sample = (
        items.orderBy(F.xxhash64(F.lit(seed), "item_id"))
        .limit(n_centroids * SAMPLE_PER_DIRECTION)
        .toArrow()
    )
    unit_vectors = arrays.normalize_rows(arrays.as_matrix(sample["vector"]))
    centroids = unit_vectors[:n_centroids]
    for _ in range(KMEANS_STEPS):
        labels = (unit_vectors @ arrays.normalize_rows(centroids).T).argmax(axis=1)
        centroids = np.zeros_like(centroids)
        np.add.at(centroids, labels, unit_vectors / np.bincount(labels)[labels, None])
    return centroids


def _assign_buckets(
    items: DataFrame, centroids: np.ndarray, shortest: float
) -> tuple[DataFrame, _BucketStats]:
    """Assign each item a ``bucket`` by nearest centroid and by norm relative to ``shortest``, the head's minimum norm."""

    @F.arrow_udf("direction long, angle double")
    def find_nearest_centroid(vectors: pa.Array) -> pa.Array:
        angles = _angles(arrays.as_matrix(vectors), centroids)
        return pa.StructArray.from_arrays(
            [angles.argmin(axis=1), angles.min(axis=1)], ["direction", "angle"]
        )

    norm_band = F.least(
        F.floor(F.log(BAND_RATIO, F.try_divide(F.lit(shortest), "length"))),
        F.lit(NORM_BANDS - 1),
    )
    bucket = (F.col("nearest.direction") * NORM_BANDS + norm_band).cast("int")
    bucketed_items = materialize(
        items.withColumn("nearest", find_nearest_centroid("vector")).withColumn(
            "bucket", bucket
        )
    )
    stats_df = bucketed_items.groupBy("bucket").agg(
        F.max("length"), F.max("nearest.angle"), F.count("*")
    )
    stats = np.full((3, len(centroids) * NORM_BANDS), np.nan)
    for bucket_id, *values in stats_df.collect():
        stats[:, bucket_id] = values
    return bucketed_items.select("item_id", "vector", "bucket"), _BucketStats(
        *stats, centroids
    )


def _explode_probes(
    queries: DataFrame, bucket_stats: _BucketStats, slack: float
) -> DataFrame:
    """Explode each query into one row per ``bucket`` that could reach its ``to_beat`` threshold, given ``slack``."""

    @F.arrow_udf("array<int>")
    def find_candidate_buckets(vectors: pa.Array, thresholds: pa.Array) -> pa.Array:
        matrix = arrays.as_matrix(vectors)
        min_scores = thresholds.to_numpy()
        chunks = arrays.chunk_slices(
            len(matrix), 32 * arrays.CACHE_ELEMENTS // len(bucket_stats.lengths)
        )
        probe_mask = np.vstack(
            [
                bucket_stats.slack_needed(matrix[chunk], min_scores[chunk]) <= slack
                for chunk in chunks
            ]
        )
        return arrays.to_list_array(
            probe_mask.sum(axis=1), np.nonzero(probe_mask)[1].astype(np.int32)
        )

    with_buckets = materialize(
        queries.withColumn("buckets", find_candidate_buckets("vector", "to_beat"))
    )
    return with_buckets.withColumn("bucket", F.explode("buckets")).drop(
        "buckets", "to_beat"
    )


def _calibrate_slack(
    recall: float, ground_truth: DataFrame, tail: DataFrame, bucket_stats: _BucketStats
) -> float:
    """Return the smallest slack that achieves the target ``recall`` on a bounded sample of users."""
    users = (
        ground_truth.join(tail.select("item_id", "bucket"), "item_id", "left")
        .groupBy("query_id", "vector", "to_beat")
        .agg(F.count("*").alias("matches"), F.collect_list("bucket").alias("buckets"))
        .toArrow()
    )
    if not users.num_rows:
        return FULL_SLACK
    required_slack = bucket_stats.slack_needed(
        arrays.as_matrix(users["vector"]), users["to_beat"].to_numpy()
    )
    tail_slacks = np.sort(
        required_slack[
            arrays.owners(arrays.list_lengths(users["buckets"])),
            arrays.flat(users["buckets"]),
        ]
    )
    max_misses = math.floor((1 - recall) * users["matches"].to_numpy().sum())
    return (
        float(tail_slacks[-1 - max_misses])
        if max_misses < len(tail_slacks)
        else -math.inf
    )
