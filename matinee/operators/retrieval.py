"""Top-n retrieval by dot product, computed in tiles that each return only their top matches.

Queries have a ``query_id`` and movies an ``item_id``. Both have either a dense ``vector``, or sparse ``terms`` and
``weights``. A query may also have an ``offset`` added to its scores, a score threshold ``floor`` that a match must
exceed, and a ``depth`` below ``n``, beyond which its matches are not guaranteed to be the best. ``skips`` are
(``query_id``, ``item_id``) pairs to exclude from the results.

Scores are computed inside each task, where a *strategy* selects the pairs to score. The full cross join is never
materialised.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions import arrays
from matinee.functions.hashing import hash_bucket, explode_buckets
from matinee.functions.ranking import TIE_MARGIN, score_desc_order, depth_limit, top_n
from matinee.operators.contest import TileTopK, TopKAccumulator
from matinee.operators.grid import STRIPE_PARTS, map_grid, packed
from matinee.operators.skew import lookup
from matinee.operators.tiles import Columns, map_tiles
from matinee.runtime import (
    TaskSizes,
    run_in_parallel,
    materialize,
    compute_task_count,
    get_work_accumulator,
)

MATCH_SCHEMA = "query_id long, item_id long, score double"
# Approximate fixed overhead of opening a bucket, as a fraction of the cost of a full tile.
BUCKET_OPEN_COST = 1 / 4096
# Maximum average number of extra buckets a query is replicated to in a large search. Above this, buckets are streamed.
ROUTED_COPIES = 3

SearchStrategy = Callable[[TileTopK], None]


@dataclass(frozen=True)
class Buckets:
    """An index of movies in numbered buckets, with the expressions that route queries to them.

    Attributes:
        members: the movies, each with a ``bucket``. A movie may belong to several buckets.
        sizes: the approximate number of members per bucket.
        home: the bucket a query probes first, as the most likely to yield a high score threshold.
        promising: all candidate buckets that may contain a match above a query's ``floor``.
        fit_a_task: whether each bucket already fits in one task. Otherwise large buckets are sharded by id.
        placed: replicates each excluded pair to every ``bucket`` that contains its movie.
    """

    members: DataFrame
    sizes: np.ndarray
    home: Column
    promising: Column
    fit_a_task: bool = False
    placed: Callable[[DataFrame], DataFrame] | None = None

    @classmethod
    def by_hash(cls, movies: DataFrame, n_movies: int, count: int) -> Buckets:
        """Hash movies into ``count`` buckets. Queries probe every bucket, using a score threshold after the first."""
        members = movies.withColumn("bucket", hash_bucket(count, "item_id"))
        sizes = np.full(count, n_movies / count)
        return cls(
            members,
            sizes,
            hash_bucket(count, "query_id"),
            F.expr(f"sequence(0, {count - 1})"),
            fit_a_task=True,
        )

    def search(
        self,
        queries: DataFrame,
        n_queries: int,
        strategy: SearchStrategy,
        n: int,
        skips: DataFrame | None = None,
    ) -> DataFrame:
        """Return candidate matches, possibly with duplicates, that include each query's top ``n``.

        ``queries`` must already be materialised.
        """
        bucketed_skips = (
            self.placed(skips) if self.placed and skips is not None else skips
        )

        def probe_buckets(
            probes: DataFrame,
            n_probes: np.ndarray,
            probe_skips: DataFrame | None = bucketed_skips,
        ) -> DataFrame:
            return _search(
                probes,
                n_probes,
                self.members,
                self.sizes,
                strategy,
                n,
                probe_skips,
                self.fit_a_task,
            )

        if len(self.sizes) == 1:
            return probe_buckets(
                queries.withColumn("bucket", F.lit(0)), np.array([n_queries])
            )
        initial_probes = materialize(queries.withColumn("bucket", self.home)).dropna(
            subset="bucket"
        )
        # A movie may be in many buckets but a query has only one initial bucket, so route exclusions by query here.
        initial_buckets = initial_probes.select("query_id", "bucket")
        initial_skips = (
            None
            if skips is None
            else lookup(
                skips.drop("bucket"), initial_buckets, "query_id", table_rows=n_queries
            )
        )
        initial_matches = materialize(
            rank_top_matches(
                probe_buckets(
                    initial_probes,
                    _sizes(initial_probes, len(self.sizes)),
                    initial_skips,
                ),
                n,
            )
        )
        pending_queries = materialize(
            with_score_threshold(initial_probes, initial_matches, n).withColumn(
                "promising", self.promising
            )
        )
        pending_queries = pending_queries.withColumn(
            "buckets", F.array_remove("promising", F.col("bucket"))
        ).drop("promising", "bucket")
        probes = pending_queries.withColumn("bucket", F.explode("buckets")).drop(
            "buckets"
        )
        n_probes = _sizes(probes, len(self.sizes))
        is_large = (
            n_probes @ self.sizes > TaskSizes.of(queries.sparkSession).routed_products
        )
        if not (
            self.fit_a_task and is_large and n_probes.sum() > ROUTED_COPIES * n_queries
        ):
            return initial_matches.drop("rank").union(probe_buckets(probes, n_probes))
        probed_members = self.members.where(_lookup_by_bucket(n_probes > 0))
        return initial_matches.drop("rank").union(
            stream(
                pending_queries,
                n_queries,
                probed_members,
                len(self.sizes),
                strategy,
                n,
                skips,
            )
        )


def rank_top_matches(matches: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` matches for each query, with their ``rank``."""
    return top_n(matches, ["query_id"], score_desc_order(), n).select(
        "query_id", "rank", "item_id", "score"
    )


def rank_distinct_matches(matches: DataFrame, n: int) -> DataFrame:
    """Deduplicate matches, keeping the highest score per pair, then apply ``rank_top_matches``."""
    return rank_top_matches(
        matches.repartition("query_id")
        .groupBy("query_id", "item_id")
        .agg(F.max("score").alias("score")),
        n,
    )


def with_score_threshold(
    queries: DataFrame, ranked_matches: DataFrame, n: int
) -> DataFrame:
    """Add or raise ``floor``: the score that a new match must exceed to enter a query's top ``n``."""
    cutoff_matches = (
        ranked_matches
        if "depth" in queries.columns
        else ranked_matches.where(F.col("rank") == n)
    )
    cutoff_scores = cutoff_matches.select(
        "query_id", "rank", (F.col("score") - TIE_MARGIN).alias("last")
    )
    threshold = F.greatest(
        "last", F.col("floor") if "floor" in queries.columns else F.lit(-math.inf)
    )
    joined = queries.withColumn("rank", depth_limit(queries, n)).join(
        cutoff_scores, ["query_id", "rank"], "left"
    )
    return joined.withColumn("floor", threshold).drop("rank", "last")


def scan_all_items(
    queries: DataFrame,
    n_queries: int,
    items: DataFrame,
    n_items: int,
    strategy: SearchStrategy,
    n: int,
    skips: DataFrame | None,
) -> DataFrame:
    """Scan all ``items`` in one pass and return candidate matches that include each query's top ``n``."""
    probes, members = (rows.withColumn("bucket", F.lit(0)) for rows in (queries, items))
    skips = None if skips is None else skips.withColumn("bucket", F.lit(0))
    return _search(
        probes, np.array([n_queries]), members, np.array([n_items]), strategy, n, skips
    )


def search(
    probes: DataFrame,
    members: DataFrame,
    bucket_sizes: np.ndarray,
    strategy: SearchStrategy,
    n: int,
    skips: DataFrame | None,
) -> DataFrame:
    """Return candidate matches that include each query's top ``n`` per probed ``bucket``. Reads ``probes`` twice."""
    return _search(
        probes,
        _sizes(probes, len(bucket_sizes)),
        members,
        bucket_sizes,
        strategy,
        n,
        skips,
    )


def stream(
    queries: DataFrame,
    n_queries: int,
    members: DataFrame,
    n_buckets: int,
    strategy: SearchStrategy,
    n: int,
    skips: DataFrame | None,
) -> DataFrame:
    """Return candidate matches that include each query's top ``n`` in its ``buckets``, or in all if unspecified.

    Each bucket must fit in one task. Buckets are streamed through each query block, so neither side is replicated and
    a query's score threshold carries over from one bucket to the next.
    """
    spark = queries.sparkSession
    work_accumulator = get_work_accumulator(queries.sparkSession)
    n_blocks = compute_task_count(
        spark, n_queries, TaskSizes.of(spark).tile_side, smallest_share=1 / 32
    )

    def search_buckets(
        left: pa.Table, buckets: Iterator[pa.Table]
    ) -> Iterator[Columns]:
        running_top_k = TopKAccumulator(left, n)
        for right in buckets:
            if (tile_top_k := running_top_k.contest_with(right)) is not None:
                strategy(tile_top_k)
                work_accumulator.add(
                    Counter(
                        pairs_met=tile_top_k.queries.num_rows * right.num_rows,
                        pairs_scored=tile_top_k.n_scored,
                    )
                )
                running_top_k.record(tile_top_k.winners())
        yield running_top_k.winners()

    left = queries.withColumn("item_id", F.lit(None).cast("long"))
    if skips is not None:
        left = left.unionByName(
            skips.select("query_id", "item_id"), allowMissingColumns=True
        )
    jobs = [
        partial(
            packed, left.withColumn("tile", hash_bucket(n_blocks, "query_id")), n_blocks
        ),
        partial(packed, members.withColumn("tile", F.col("bucket")), n_buckets),
    ]
    return map_grid(
        *run_in_parallel(spark, jobs),
        search_buckets,
        MATCH_SCHEMA,
        math.ceil(n_buckets / STRIPE_PARTS),
    )


def _sizes(rows: DataFrame, n_buckets: int) -> np.ndarray:
    counts = rows.groupBy("bucket").count().toArrow()
    return np.bincount(
        counts["bucket"].to_numpy(), counts["count"].to_numpy(), n_buckets
    )


def _search(
    probes: DataFrame,
    n_queries: np.ndarray,
    members: DataFrame,
    n_items: np.ndarray,
    strategy: SearchStrategy,
    n: int,
    skips: DataFrame | None,
    fit_a_task: bool = False,
) -> DataFrame:
    """Partition each bucket into tiles (query block by movie shard) and find the top matches in each tile.

    ``n_queries`` and ``n_items`` hold one count per bucket. Members of buckets with no queries are not read.
    """
    spark = probes.sparkSession
    pair_counts = n_queries * n_items.astype(float)
    tile_side = TaskSizes.of(spark).tile_side
    work_accumulator = get_work_accumulator(spark)
    open_cost = BUCKET_OPEN_COST * tile_side * tile_side * np.count_nonzero(pair_counts)
    n_tasks = compute_task_count(
        spark,
        pair_counts.sum() + open_cost,
        tile_side * tile_side,
        smallest_share=1 / 256,
    )
    shard_counts = np.where(
        fit_a_task, 1, np.maximum(np.ceil(n_items / tile_side), 1)
    ).astype(int)
    balanced_block_counts = np.rint(
        n_tasks * pair_counts / max(pair_counts.sum(), 1) / shard_counts
    )
    block_counts = np.maximum(
        np.maximum(np.ceil(n_queries / tile_side), balanced_block_counts), 1
    ).astype(int)
    tile_offset = _lookup_by_bucket(
        arrays.start_offsets(block_counts * shard_counts * (n_queries > 0))
    )
    n_blocks, n_shards, is_probed = map(
        _lookup_by_bucket, (block_counts, shard_counts, n_queries > 0)
    )

    def assign_tiles(rows: DataFrame, block: Column, shard: Column) -> DataFrame:
        with_coordinates = (
            rows.where(is_probed).withColumn("row", block).withColumn("column", shard)
        )
        tile = (tile_offset + F.col("row") * n_shards + F.col("column")).cast("int")
        return with_coordinates.withColumn("tile", tile).drop("bucket", "row", "column")

    def search_tile(left: pa.Table, right: pa.Table) -> Iterator[Columns]:
        if right.num_rows and left["item_id"].null_count:
            tile_top_k = TileTopK(left, right, n)
            strategy(tile_top_k)
            work_accumulator.add(
                Counter(
                    pairs_met=tile_top_k.queries.num_rows * right.num_rows,
                    pairs_scored=tile_top_k.n_scored,
                )
            )
            yield tile_top_k.winners()

    query_block = hash_bucket(n_blocks, "query_id", "bucket")
    item_shard = hash_bucket(n_shards, "item_id")
    left = assign_tiles(probes, query_block, explode_buckets(n_shards)).withColumn(
        "item_id", F.lit(None).cast("long")
    )
    if skips is not None:
        tiled_skips = assign_tiles(
            skips.select("bucket", "query_id", "item_id"), query_block, item_shard
        )
        left = left.unionByName(tiled_skips, allowMissingColumns=True)
    return map_tiles(
        left,
        assign_tiles(members, explode_buckets(n_blocks), item_shard),
        search_tile,
        MATCH_SCHEMA,
        n_tasks,
    )


def _lookup_by_bucket(values: np.ndarray) -> Column:
    return F.expr(f"array({', '.join(map(str, values))})[bucket]")
