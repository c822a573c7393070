"""Approximate nearest neighbour search by inner product, using a forest of random-projection trees.

Each tree recursively splits the space along random directions, and every vector is assigned to one leaf per tree. A
query traverses all trees with a shared priority queue, so it probes the closest leaves across the whole forest.
Queries and vectors are then grouped by leaf, and the candidates are reranked by exact score.

The number of leaves to probe depends on the data, so it is calibrated against brute-force results for a few queries.
"""

from __future__ import annotations

import heapq
import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matinee.arguments import require_positive, require_fraction
from matinee.functions.arrays import (
    chunk_slices,
    first_n_per_group,
    flat,
    list_lengths,
    to_list_array,
    vector_column,
)
from matinee.functions.hashing import hash_bucket, explode_buckets
from matinee.llm.batches import apply_kernel, to_struct_array
from matinee.llm.words import let
from matinee.operators.skew import lookup
from matinee.runtime import TaskSizes, materialize, measured

# Minimum sample size for a node to split at its own median. Smaller nodes use the median of an ancestor's sample.
MIN_SAMPLE_SIZE = 16
# Number of scores a task holds in memory at once.
SCORE_CELLS = 1 << 20
# Salt buckets for the first stage of merging a query's partial results, so that no group has to hold them all.
MERGE_LANES = 8
NEIGHBOR_LIST_SCHEMA = "query_id long, best array<struct<cost: double, vec_id: long>>"


@dataclass(frozen=True)
class ProjectionForest:
    """Complete binary trees over the unit sphere, with one projection direction per level.

    Vectors are divided by the maximum norm, ``longest``, and mapped onto the sphere with an extra dimension. Queries
    are normalised to unit length. Maximum inner product then means minimum distance (Neyshabur and Srebro, 2015).

    Attributes:
        directions: shape (trees, levels, dimensions). Orthonormal within a tree, as far as the dimensionality allows.
        cuts: split thresholds per level, shape (trees, nodes). If a level has more nodes, adjacent ones share a value.
    """

    longest: float
    directions: np.ndarray
    cuts: list[np.ndarray]

    @classmethod
    def grow(
        cls, sample: np.ndarray, max_norm: float, n_trees: int, depth: int, seed: int
    ) -> ProjectionForest:
        rng = np.random.default_rng(seed)
        width = sample.shape[1] + 1
        bases = np.linalg.qr(
            rng.normal(
                size=(n_trees, math.ceil(depth / width), width, min(depth, width))
            )
        ).Q
        forest = cls(
            max_norm, bases.swapaxes(2, 3).reshape(n_trees, -1, width)[:, :depth], []
        )
        projections = forest._heights(sample)
        node_indices = np.tile(np.arange(len(sample)), (n_trees, 1, 1))
        for level in range(depth):
            node_projections = projections[
                node_indices, np.arange(n_trees)[:, None, None], level
            ]
            forest.cuts.append(np.median(node_projections, axis=2))
            if (child_size := node_indices.shape[2] // 2) >= MIN_SAMPLE_SIZE:
                sorted_indices = np.take_along_axis(
                    node_indices, node_projections.argsort(axis=2), axis=2
                )
                node_indices = sorted_indices[:, :, : 2 * child_size].reshape(
                    n_trees, -1, child_size
                )
        return forest

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf id in every tree. Leaf ids are unique across the forest."""
        projections = self._heights(vectors)
        trees = np.arange(len(self.directions))
        nodes = np.zeros(projections.shape[:2], np.int64)
        for level, thresholds in enumerate(self.cuts):
            nodes = 2 * nodes + (
                projections[:, :, level]
                > thresholds[trees, (nodes * thresholds.shape[1]) >> level]
            )
        return nodes + (trees << len(self.cuts))

    def walk(self, query: np.ndarray) -> Iterator[int]:
        """Yield every leaf id, by increasing squared distance from the query to the splits separating the two."""
        projections = (
            self.directions[:, :, :-1] @ (query / np.linalg.norm(query))
        ).tolist()
        queue = [(0.0, tree, 0, 0) for tree in range(len(projections))]
        depth = len(self.cuts)
        while queue:
            distance, tree, start_level, node = heapq.heappop(queue)
            for level in range(start_level, depth):
                thresholds = self.cuts[level]
                margin = projections[tree][level] - thresholds.item(
                    tree, (node * thresholds.shape[1]) >> level
                )
                node = 2 * node + (margin > 0)
                heapq.heappush(
                    queue, (distance + margin * margin, tree, level + 1, node ^ 1)
                )
            yield node + (tree << depth)

    def matrix(self, column: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return _padded(column, self.directions.shape[2] - 1)

    def _heights(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.longest
        extra_component = np.sqrt(np.maximum(1 - (scaled * scaled).sum(axis=1), 0))
        return np.tensordot(
            np.column_stack([scaled, extra_component]), self.directions, (1, 2)
        )


def nearest_neighbors(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int,
    recall: float = 0.95,
    n_trees: int = 8,
    leaf_size: int = 512,
    sample_rows: int = 16_384,
    trial_queries: int = 200,
    seed: int = 42,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``. The score is the exact inner product in double precision, ties go to
    the smaller id, and self-matches are excluded. If there are at most ``k`` candidates, all of them are returned.

    Splits are fitted on at most ``sample_rows`` vectors, but all vectors are indexed. Every query probes as many
    leaves as a sample of ``trial_queries`` queries needed to reach the target ``recall``.

    Rows with a null id are dropped, as are vectors that are null, zero or contain a null or non-finite component.
    Duplicate ids keep the lexicographically smallest vector. Shorter vectors are zero-padded.
    """
    require_positive(
        k=k,
        n_trees=n_trees,
        leaf_size=leaf_size,
        sample_rows=sample_rows,
        trial_queries=trial_queries,
    )
    require_fraction(recall=recall)
    spark = queries_df.sparkSession
    size_aggs = {"rows": F.count("*"), "width": F.max(F.size("embedding"))}
    queries_df, query_stats = measured(_usable(queries_df), **size_aggs)
    # Identical vectors tie, so only their k + 1 smallest ids can be returned, however many duplicates there are.
    copy_rank = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    candidates_df = (
        _usable(candidates_df)
        .withColumn("place", copy_rank)
        .where(F.col("place") <= k + 1)
        .drop("place")
    )
    candidates_df, index_stats = measured(
        candidates_df, longest=F.sqrt(F.max(squared_norm)), **size_aggs
    )
    neighbors_df = spark.createDataFrame([], NEIGHBOR_LIST_SCHEMA)
    if query_stats["rows"] and index_stats["rows"]:
        sample = _padded(
            _collect_sample(candidates_df, sample_rows, seed)["embedding"],
            max(query_stats["width"], index_stats["width"]),
        )
        depth = max(1, math.ceil(math.log2(index_stats["rows"] / leaf_size)))
        forest = ProjectionForest.grow(
            sample, index_stats["longest"], n_trees, depth, seed
        )
        n_probes = _calibrate_probe_count(
            forest,
            _collect_sample(queries_df, trial_queries, seed),
            candidates_df,
            k,
            recall,
        )
        neighbors_df = _search_with_retries(
            forest, queries_df, candidates_df, k, n_probes
        )
    ranked_df = neighbors_df.select("query_id", F.posexplode("best"))
    return ranked_df.selectExpr(
        "query_id", "pos + 1 AS rank", "col.vec_id", "0 - col.cost AS score"
    )


def _usable(df: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    valid_df = df.where(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    return valid_df.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def _collect_sample(df: DataFrame, size: int, seed: int) -> pa.Table:
    return df.orderBy(F.xxhash64(F.lit(seed), "vec_id")).limit(size).toArrow()


def _calibrate_probe_count(
    forest: ProjectionForest,
    query_sample: pa.Table,
    candidates_df: DataFrame,
    k: int,
    recall: float,
) -> int:
    """Return the minimum number of leaves to probe per query for ``query_sample`` to reach the target ``recall``."""

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _rerank(
                forest, query_sample, pa.Table.from_batches([batch]), k
            ).to_batches()

    ground_truth = _merged(
        candidates_df.mapInArrow(search_brute_force, NEIGHBOR_LIST_SCHEMA), k
    ).select("query_id", F.explode("best.vec_id").alias("vec_id"))
    ground_truth = candidates_df.join(F.broadcast(ground_truth), "vec_id").toArrow()
    neighbor_leaves = forest.leaves(forest.matrix(ground_truth["embedding"]))
    query_ids = ground_truth["query_id"].to_numpy()
    searches = [
        (forest.walk(query), neighbor_leaves[query_ids == query_id])
        for query_id, query in zip(
            query_sample["vec_id"].to_numpy(), forest.matrix(query_sample["embedding"])
        )
    ]
    for n_probes in itertools.count(1):
        searches = [
            (probes, missing[(missing != next(probes)).all(axis=1)])
            for probes, missing in searches
            if len(missing)
        ]
        if sum(len(missing) for _, missing in searches) <= (1 - recall) * len(
            neighbor_leaves
        ):
            return max(n_probes, len(forest.directions))


def _search_with_retries(
    forest: ProjectionForest,
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int,
    n_probes: int,
) -> DataFrame:
    """Return each query's neighbour list, retrying with more probes for queries with fewer than ``k`` results."""
    neighbors_df = materialize(_search(forest, queries_df, candidates_df, k, n_probes))
    complete_df = neighbors_df.where(F.size("best") == k)
    retry_df = queries_df.join(
        complete_df.select(F.col("query_id").alias("vec_id")), "vec_id", "left_anti"
    )
    if n_probes >= len(forest.directions) << len(forest.cuts) or retry_df.isEmpty():
        return neighbors_df
    return complete_df.union(
        _search_with_retries(
            forest, materialize(retry_df), candidates_df, k, 4 * n_probes
        )
    )


def _search(
    forest: ProjectionForest,
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int,
    n_probes: int,
) -> DataFrame:
    """Group queries and candidates by leaf and rerank them. Oversized leaves are split into blocks on both sides."""

    def probe_leaves(vectors: pa.Array) -> pa.ListArray:
        return vector_column(
            np.array(
                [
                    list(itertools.islice(forest.walk(q), n_probes))
                    for q in forest.matrix(vectors)
                ]
            )
        )

    def assign_leaves(vectors: pa.Array) -> pa.ListArray:
        return vector_column(forest.leaves(forest.matrix(vectors)))

    def explode_leaves(df: DataFrame, leaves: Column, is_query: bool) -> DataFrame:
        stored_df = materialize(df.withColumn("leaves", leaves))
        return stored_df.select(
            "vec_id",
            "embedding",
            F.explode("leaves").alias("leaf"),
            F.lit(is_query).alias("asks"),
        )

    vectors = F.col("embedding")
    is_query = F.col("asks")
    block_size = max(1, TaskSizes.of(queries_df.sparkSession).tile_side // 4)
    exploded_df = explode_leaves(
        queries_df, apply_kernel(probe_leaves, "array<long>", vectors), True
    ).union(
        explode_leaves(
            candidates_df, apply_kernel(assign_leaves, "array<long>", vectors), False
        )
    )
    blocks_df = exploded_df.groupBy("leaf").agg(
        F.count("*").alias("count"),
        F.ceil(F.count_if(is_query) / block_size).alias("query_blocks"),
        F.ceil(F.count_if(~is_query) / block_size).alias("vector_blocks"),
    )
    blocks_df, stats = measured(blocks_df, rows=F.count("*"), busiest=F.max("count"))
    size_hints = {
        "busiest": stats["busiest"],
        "table_rows": stats["rows"],
        "counts": blocks_df,
    }
    tiled_df = (
        lookup(
            exploded_df,
            blocks_df.where("query_blocks > 0 AND vector_blocks > 0"),
            "leaf",
            **size_hints,
        )
        .withColumn(
            "own",
            hash_bucket(F.expr("if(asks, query_blocks, vector_blocks)"), "vec_id"),
        )
        .withColumn(
            "other", explode_buckets(F.expr("if(asks, vector_blocks, query_blocks)"))
        )
        .selectExpr(
            *exploded_df.columns,
            "if(asks, own, other) AS row",
            "if(asks, other, own) AS column",
        )
    )

    def rerank_tile(tile: pa.Table) -> pa.Table:
        query_mask = tile["asks"].to_numpy()
        return _rerank(forest, tile.filter(query_mask), tile.filter(~query_mask), k)

    return _merged(
        tiled_df.groupBy("leaf", "row", "column").applyInArrow(
            rerank_tile, NEIGHBOR_LIST_SCHEMA
        ),
        k,
    )


def _rerank(
    forest: ProjectionForest, queries: pa.Table, candidates: pa.Table, k: int
) -> pa.Table:
    """Return each query's exact top ``k`` among ``candidates``, with negated scores as costs.

    Rounding in a matrix product depends on a vector's position in the matrix, so the product only selects a shortlist.
    Its scores are then recomputed in a fixed summation order, so that identical vectors tie in every task.
    """
    candidate_ids = candidates["vec_id"].to_numpy()
    candidate_vectors = forest.matrix(candidates["embedding"])
    results = []
    for chunk in chunk_slices(len(queries), SCORE_CELLS // max(len(candidate_ids), 1)):
        query_ids = queries["vec_id"][chunk].to_numpy()
        query_vectors = forest.matrix(queries["embedding"][chunk])
        not_self = query_ids[:, None] != candidate_ids
        approx_scores = np.where(not_self, query_vectors @ candidate_vectors.T, -np.inf)
        kth_score = (
            np.partition(approx_scores, -k, axis=1)[:, -k]
            if len(candidate_ids) > k
            else -np.inf
        )
        tolerance = 1e-10 * forest.longest * np.linalg.norm(query_vectors, axis=1)
        rows, columns = np.nonzero(
            not_self & (approx_scores >= (kth_score - tolerance)[:, None])
        )
        costs = np.zeros(len(rows))
        for query_component, candidate_component in zip(
            query_vectors.T, candidate_vectors.T
        ):
            costs -= query_component[rows] * candidate_component[columns]
        order = np.lexsort((candidate_ids[columns], costs))
        order = order[first_n_per_group(rows[order], k)]
        top_k = to_struct_array(cost=costs[order], vec_id=candidate_ids[columns[order]])
        counts = np.bincount(rows[order], minlength=len(query_vectors))
        results.append(
            pa.table({"query_id": query_ids, "best": to_list_array(counts, top_k)})
        )
    return pa.concat_tables(results)


def _merged(partial_df: DataFrame, k: int) -> DataFrame:
    """Merge partial results into one top-``k`` list per query, deduplicating candidates found in several trees."""

    def take_distinct(sorted_entries: Column) -> Column:
        return F.slice(
            F.filter(
                sorted_entries,
                lambda entry, i: ~entry.eqNullSafe(F.get(sorted_entries, i - 1)),
            ),
            1,
            k,
        )

    top_k = let(F.sort_array(F.flatten(F.collect_list("best"))), take_distinct).alias(
        "best"
    )
    return (
        partial_df.groupBy("query_id", hash_bucket(MERGE_LANES, "best"))
        .agg(top_k)
        .groupBy("query_id")
        .agg(top_k)
    )


def _padded(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(column), width))
    matrix[np.arange(width) < list_lengths(column)[:, None]] = flat(column)
    return matrix
