"""Nearest neighbour search for vectors that may share only hub features.

Hub ratings form short dense vectors, so this is a maximum inner product search. It runs branch and bound over a tree of
those vectors, using the similarity of the k-th neighbour from the inverted index as the initial threshold. The top of
the tree routes a query first to the region matching its direction, then only to regions that can still beat its
threshold. Each tile builds the rest of the tree and returns only its top results.

Hub-only similarity is exact for two vectors that share no other features and underestimates all other pairs. Those
pairs are found through the inverted index, so merging the top results of both searches gives the exact neighbours.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions import arrays
from matinee.functions.ranking import TIE_MARGIN, score_desc_order, top_n
from matinee.functions.vectors import norm, scale_vector
from matinee.operators.box_tree import ANY_AXIS, BoxTree
from matinee.operators.contest import TileTopK
from matinee.operators.inverted_index import RatingVectors
from matinee.operators.retrieval import Buckets
from matinee.operators.votes import HubCandidates
from matinee.runtime import TaskSizes, counted, run_in_parallel, materialize

# Quantization scale for fractions of a vector's norm. Smaller differences are just rounding error.
RATIO_SCALE = 1e13
# With larger leaves, the bounding box spans nearly all axes and its bound is too loose to be useful.
LEAF_SIZE = 6
# The top of the tree is built from this many sampled vectors per region. Results are exact for any tree.
SAMPLE_PER_REGION, MAX_REGIONS = 32, 2048
# If the candidates fit in this fraction of a tile's side, the task scanning a query's posting lists scores them all.
SMALL_CANDIDATE_FRACTION = 1 / 4


def with_hub_neighbors(
    search_index: Callable[[], DataFrame],
    vectors: RatingVectors,
    queries: DataFrame,
    k: int,
) -> DataFrame:
    """Return the ``k`` nearest neighbours (``neighbor_id``, ``similarity``, ``rank``) of the distinct ``queries``.

    ``queries`` needs an ``id`` column. An optional ``feature``, which must be a hub, limits candidates to vectors with
    that hub. ``search_index`` must return at least the ``k`` nearest neighbours that share a non-hub feature.
    """
    keys = queries.columns
    nearest_first = score_desc_order("similarity", "neighbor_id")
    holders = _build_hub_vectors(vectors)
    index_matches, regions = run_in_parallel(
        queries.sparkSession,
        [search_index, partial(_partition_candidates, holders, k + 1)],
    )
    threshold = F.lit(0.0)
    # With a single hub there are only k + 1 candidates, too few to justify waiting for the thresholds.
    if regions.sizes.sum() > k + 1:
        index_matches = materialize(top_n(index_matches, keys, nearest_first, k))
        queries = queries.join(
            index_matches.where(F.col("rank") == k).select(*keys, "similarity"),
            keys,
            "left",
        )
        threshold = F.greatest(F.col("similarity") - TIE_MARGIN, threshold)
    hubs = F.lit(vectors.hubs).cast("array<long>")
    probes, n_probes = counted(
        queries.select(*keys, threshold.alias("floor"))
        .join(holders.select("id", "vector"), "id")
        .withColumn(
            "needed",
            (
                F.array_position(hubs, F.col("feature")) - 1
                if "feature" in keys
                else F.lit(ANY_AXIS)
            ),
        )
        .withColumn("query_id", F.monotonically_increasing_id())
    )
    search_tile = partial(_search_tree, min_common=vectors.min_common)
    hub_matches = (
        regions.search(probes.drop(*keys), n_probes, search_tile, k + 1)
        .join(probes.select("query_id", *keys), "query_id")
        .where("id != item_id")
        .selectExpr(*keys, "item_id AS neighbor_id", "least(score, 1D) AS similarity")
    )
    all_matches = (
        index_matches.select(*hub_matches.columns).union(hub_matches).repartition(*keys)
    )
    deduplicated = all_matches.groupBy(*keys, "neighbor_id").agg(
        F.max("similarity").alias("similarity")
    )
    return top_n(deduplicated, keys, nearest_first, k)


def few_contenders(vectors: RatingVectors, k: int) -> HubCandidates | None:
    """Collect all top-``k`` candidates by hub-only similarity. Return None if there are too many to send to a task."""
    limit = max(
        k + 1,
        int(
            SMALL_CANDIDATE_FRACTION
            * TaskSizes.of(vectors.entries.sparkSession).tile_side
        ),
    )
    candidates = (
        _contenders(_build_hub_vectors(vectors), k + 1)
        .drop("vector")
        .limit(limit + 1)
        .toArrow()
    )
    if len(candidates) > limit:
        return None
    statistics = (candidates[name].to_numpy() for name in ("id", "norm", "mean_rating"))
    return HubCandidates(*statistics, arrays.as_matrix(candidates["hub_ratings"]).T)


def _build_hub_vectors(vectors: RatingVectors) -> DataFrame:
    """Return the statistics, ``hub_ratings`` and hub components of the unit ``vector`` for each ``id`` with a hub."""
    ratings = [
        F.max(F.when(F.col("feature") == hub, F.col("rating")).otherwise(0.0))
        for hub in vectors.hubs
    ]
    grouped = vectors.entries.where(vectors.is_hub).groupBy("id", "norm", "mean_rating")
    holders = grouped.agg(F.array(*ratings).alias("hub_ratings"))
    return holders.withColumn("vector", scale_vector("hub_ratings", 1 / F.col("norm")))


def _contenders(holders: DataFrame, depth: int) -> DataFrame:
    """Return the hub vectors that could rank in the top ``depth`` for some query."""
    # Every query ranks vectors with the same direction in the same order: by descending norm.
    direction = F.transform(
        scale_vector("hub_ratings", RATIO_SCALE / norm("hub_ratings")),
        lambda x: F.rint(x),
    )
    return top_n(
        holders, [direction], [-F.rint(RATIO_SCALE * norm("vector")), "id"], depth
    )


def _partition_candidates(holders: DataFrame, depth: int) -> Buckets:
    """Partition the candidates from ``_contenders`` into one bucket per leaf of the top-level tree."""
    members, count = counted(
        _contenders(holders, depth).selectExpr("id AS item_id", "vector")
    )
    n_regions = min(
        MAX_REGIONS, math.ceil(count / TaskSizes.of(holders.sparkSession).tile_side)
    )
    if n_regions <= 1:
        return Buckets.by_hash(members, count, 1)
    sample = (
        members.orderBy(F.xxhash64("item_id"))
        .limit(n_regions * SAMPLE_PER_REGION)
        .toArrow()
    )
    top_tree = BoxTree.grow(arrays.as_matrix(sample["vector"]), SAMPLE_PER_REGION)
    find_leaf = F.arrow_udf(
        lambda vectors: pa.array(
            top_tree.leaves_of(arrays.as_matrix(vectors)), pa.int32()
        ),
        "int",
    )
    members = materialize(members.withColumn("bucket", find_leaf("vector")))

    points = members.select(
        "bucket",
        F.posexplode(F.array_append("vector", norm("vector"))).alias("axis", "value"),
    )
    extents = (
        points.groupBy("bucket", "axis")
        .agg(F.min("value"), F.max("value"), F.count("*"))
        .toArrow()
    )
    leaves, axes, min_values, max_values, counts = (
        column.to_numpy() for column in extents.columns
    )
    tree = top_tree.around(leaves, axes, min_values, max_values)

    @F.arrow_udf("array<int>")
    def find_candidate_buckets(
        vectors: pa.Array, thresholds: pa.Array, required_axes: pa.Array
    ) -> pa.Array:
        visit_mask = np.zeros((len(vectors), len(tree.children)), bool)
        for batch in tree.visits(
            arrays.as_matrix(vectors), thresholds.to_numpy(), required_axes.to_numpy()
        ):
            for leaf, queries in batch.items():
                visit_mask[queries, leaf] = True
        return arrays.to_list_array(
            visit_mask.sum(axis=1), np.nonzero(visit_mask)[1].astype(np.int32)
        )

    @F.arrow_udf("int")
    def find_initial_bucket(vectors: pa.Array, required_axes: pa.Array) -> pa.Array:
        """Locate the ideal neighbour, which has the query's direction and the required hub but no other ratings."""
        query_vectors = arrays.as_matrix(vectors)
        is_missing = (
            np.arange(query_vectors.shape[1]) == required_axes.to_numpy()[:, None]
        ) & (query_vectors == 0)
        ideal_vectors = np.where(
            is_missing, query_vectors.max(axis=1, keepdims=True) / 2, query_vectors
        )
        return pa.array(
            tree.leaves_of(arrays.normalize_rows(ideal_vectors)), pa.int32()
        )

    sizes = np.bincount(leaves, counts * (axes == 0), len(tree.children))
    return Buckets(
        members,
        sizes,
        find_initial_bucket("vector", "needed"),
        find_candidate_buckets("vector", "floor", "needed"),
    )


def _search_tree(contest: TileTopK, min_common: int) -> None:
    """Score each query against the leaves it cannot prune. Pairs sharing fewer than ``min_common`` hubs score 0."""
    query_vectors, vectors = (
        arrays.as_matrix(side["vector"]) for side in (contest.queries, contest.members)
    )
    tree = BoxTree.grow(vectors, LEAF_SIZE)
    required_axes = contest.queries["needed"].to_numpy()
    leaves = tree.leaves_of(vectors)
    has_hub = np.vstack([vectors.T > 0, np.ones(len(vectors), bool)])
    leaf_members = np.split(np.argsort(leaves), np.cumsum(np.bincount(leaves)))
    for batch in tree.visits(query_vectors, contest.floors, required_axes):
        blocks = [
            (query_vectors.take(idx, axis=0).T, vectors[leaf_members[leaf]])
            for leaf, idx in batch.items()
        ]
        scores = np.concatenate([(lhs @ rhs).ravel() for rhs, lhs in blocks])
        if min_common > 1:
            scores *= (
                np.concatenate(
                    [(np.sign(lhs) @ np.sign(rhs)).ravel() for rhs, lhs in blocks]
                )
                >= min_common
            )
        queries = np.concatenate(
            [idx for leaf, idx in batch.items() for _ in leaf_members[leaf]]
        )
        members = np.concatenate(
            [leaf_members[leaf].repeat(len(idx)) for leaf, idx in batch.items()]
        )
        contest.enter(
            queries, members, scores * has_hub[required_axes[queries], members]
        )
