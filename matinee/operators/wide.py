"""Neighbour search for wide vectors, whose posting lists are too large for one task (e.g. a very popular movie).

The posting lists of each group of wide vectors are sharded by neighbour id. All features that a vector shares with a
given neighbour therefore land in one tile, which computes their full similarity and returns only its top matches. A
posting list needed by several vectors in a group is sent only once.

Sharding by neighbour cannot split a pair of *long* vectors, which may share more features than fit in a tile. Long
vectors are rare, so their dot products are computed with a join and an aggregation.

The partitions of a streamed index contain complete vectors, so they are already sharded by neighbour. In that case,
each group reads every partition in place and no posting list is replicated.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions.hashing import hash_bucket, explode_buckets
from matinee.functions.scale import MAX_RATING
from matinee.operators.gathering import GatheredTile, with_buffer_sizes
from matinee.operators.grid import map_grid, packed
from matinee.operators.inverted_index import InvertedIndex, RatingVectors, TileSearch
from matinee.operators.matrix import OTHER_SIDE
from matinee.operators.overlaps import REQUEST_COLUMNS
from matinee.operators.skew import lookup, with_running_total
from matinee.operators.tiles import Columns
from matinee.runtime import TaskSizes, materialize, measured, compute_task_count

GROUP_SIZE = 256


def search_by_neighbor(
    index: InvertedIndex, requests: DataFrame, search: TileSearch, schema: str
) -> DataFrame:
    """Run ``search`` on tiles sharded by neighbour, so each (query vector, neighbour) pair is processed once.

    ``requests`` has the same format as in ``InvertedIndex.blocks``. If ``build_long_vector_index`` returns an index,
    the pairs covered by ``compute_long_vector_similarities`` are excluded.
    """
    vectors = index.vectors
    if _can_stream_parts(vectors):
        return _search_parts(index, requests, search, schema)
    is_long = F.bool_or(_is_long_vector(vectors, "norm")).alias("is_long")
    stats = requests.groupBy("id").agg(
        F.sum(index.length + 1).alias("reach"), F.count("*").alias("count"), is_long
    )
    stats, totals = measured(
        stats.dropna(),
        reach=F.sum("reach"),
        vectors=F.count("*"),
        busiest=F.max("count"),
    )
    n_entries = totals["reach"] or 1
    n_groups = max(1, math.ceil(totals["vectors"] / GROUP_SIZE))
    n_tasks = compute_task_count(
        requests.sparkSession, n_entries, index.capacity, smallest_share=1 / 16
    )

    stats = stats.withColumn(
        "group", 2 * hash_bucket(n_groups, "id") + F.col("is_long").cast("int")
    )
    groups = stats.groupBy("group", "is_long").agg(
        F.ceil(F.sum("reach") / n_entries * n_tasks).alias("n_shards")
    )
    groups = with_running_total(groups, ["group"], F.col("n_shards"), "first_tile")
    group_assignments = stats.select("id", "group").join(groups, "group")
    requests = materialize(
        lookup(
            requests,
            group_assignments,
            "id",
            busiest=totals["busiest"] or 0,
            counts=stats,
        )
    )

    postings = index.with_members(
        requests.select(*groups.columns, "feature", "degree").distinct()
    )
    tile = (
        (F.col("first_tile") + hash_bucket(F.col("n_shards"), "member.id", "group"))
        .cast("int")
        .alias("tile")
    )
    members = postings.where(
        ~(F.col("is_long") & _is_long_vector(vectors, "member.norm"))
    ).select("*", "member.*", tile)
    lists = materialize(
        InvertedIndex(vectors, members, index.length / F.col("n_shards")).lists(
            "group", "tile"
        )
    )
    feature_tiles = lists.select("group", "feature", "tile").distinct()
    list_requests = lookup(
        feature_tiles, requests, ["group", "feature"], busiest=n_tasks
    )
    hub_requests = requests.where(vectors.is_hub).withColumn(
        "tile", explode_buckets(F.col("n_shards"))
    )
    hub_requests = hub_requests.withColumn(
        "tile", (F.col("first_tile") + F.col("tile")).cast("int")
    )
    return index.map_tiles(
        list_requests.unionByName(hub_requests),
        lists.drop("group"),
        search,
        schema,
        n_tasks,
    )


def build_long_vector_index(vectors: RatingVectors) -> InvertedIndex | None:
    """Index the long vectors on all features, including hubs. Return None if the tiled search covers every pair."""
    if _can_stream_parts(vectors) or MAX_RATING**2 * vectors.matrix.longest(
        vectors.side
    ) <= _get_long_vector_threshold(vectors):
        return None
    return InvertedIndex(
        vectors, vectors.entries.where(_is_long_vector(vectors, "norm")), F.lit(0)
    )


def compute_long_vector_similarities(
    long_index: InvertedIndex, ids: DataFrame
) -> DataFrame:
    """Compute ``n_common``, ``similarity`` and ``dot`` between each long vector in ``ids`` and its long neighbours."""
    vectors = long_index.vectors
    product = F.col("rating") * F.col("member.rating")
    return (
        long_index.with_members(long_index.among(ids).members)
        .where(F.col("id") != F.col("member.id"))
        .groupBy("id", F.col("member.id").alias("neighbor_id"))
        .agg(
            F.count("*").alias("n_common"),
            F.least(
                F.sum(product) / F.max(F.col("norm") * F.col("member.norm")), F.lit(1.0)
            ).alias("similarity"),
            F.sum(product).alias("dot"),
        )
        .where(F.col("n_common") >= vectors.min_common)
    )


def _can_stream_parts(vectors: RatingVectors) -> bool:
    """Return whether the index is streamed and a query vector containing every feature would fit in one task."""
    index = InvertedIndex.of(vectors)
    return (
        index.is_streamed
        and vectors.matrix.count(OTHER_SIDE[vectors.side]) <= 2 * index.capacity
    )


def _search_parts(
    index: InvertedIndex, requests: DataFrame, search: TileSearch, schema: str
) -> DataFrame:
    hubs = index.vectors.hubs
    min_common = index.vectors.min_common
    rows_per_group = math.ceil(index.capacity / 4)
    requests = materialize(requests.select(*REQUEST_COLUMNS))
    count = F.col("count")
    request_counts, totals = measured(
        requests.groupBy("id").count(), rows=F.sum(count), vectors=F.count("*")
    )
    n_groups = (totals["rows"] or 0) // rows_per_group + 1
    if n_groups == 1:
        requests = requests.withColumn("tile", F.lit(0))
    else:
        offsets = with_running_total(request_counts, ["id"], count, "before")
        groups = offsets.select(
            "id", F.expr(f"int(before div {rows_per_group})").alias("tile")
        )
        requests = lookup(
            requests, groups, "id", table_rows=totals["vectors"], counts=request_counts
        )

    def search_group(group: pa.Table, parts: Iterator[pa.Table]) -> Iterator[Columns]:
        for part in parts:
            yield from search(
                GatheredTile(
                    with_buffer_sizes(group, part), iter([part]), hubs, min_common
                )
            )

    return map_grid(
        packed(requests, n_groups), index.parts, search_group, schema, n_stripes=None
    )


def _get_long_vector_threshold(vectors: RatingVectors) -> int:
    return TaskSizes.of(vectors.entries.sparkSession).tile_entries


def _is_long_vector(vectors: RatingVectors, norm_col: str) -> Column:
    """Flag long vectors by squared norm, an upper bound on the feature count because every rating is at least 1."""
    return F.col(norm_col) * F.col(norm_col) > _get_long_vector_threshold(vectors) + 0.5
