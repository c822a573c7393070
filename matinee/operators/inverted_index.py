"""Inverted index for matching rating vectors that share features.

A *vector* is a user (or movie) and its *features* are the movies they rated (or the users who rated it). Vectors are
matched through the posting list of each shared feature. Each block of vectors receives only the posting lists it
needs, so the cost scales with the actual overlap and no pairwise table is shuffled. Two kinds of skew are handled
separately:

* A *hub* is a feature present in a large fraction of all vectors, such as a blockbuster. Its posting list is never
  expanded. Instead, each vector stores its ratings of the few hubs, and their contribution to a similarity is
  computed locally. Vectors that share only hubs are matched in ``matinee.operators.hubs``.
* A *wide* vector, such as a blockbuster among movies, needs too many postings for one task. Its posting lists are
  partitioned by neighbour in ``matinee.operators.wide``.

In a large index, nearly every vector with a given feature is in a different block, so the replicated posting lists
would be as large as the pairwise table. Such an index is *streamed* instead: see ``matinee.operators.gathering``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.arguments import require_choice, require_positive
from matinee.functions.hashing import hash_bucket, explode_buckets
from matinee.functions.ranking import score_desc_order, optional_depth_column, top_n
from matinee.operators.gathering import (
    GatheredTile,
    pack_lists,
    pack_requests,
    unpack_requests,
)
from matinee.operators.grid import STRIPE_PARTS, map_grid, packed
from matinee.operators.matrix import OTHER_SIDE, RatingMatrix
from matinee.operators.overlaps import HUB_STRIDE, REQUEST_COLUMNS, IndexTile
from matinee.operators.skew import lookup, with_running_total
from matinee.operators.tiles import Columns, map_tiles
from matinee.runtime import (
    TaskSizes,
    counted,
    materialize,
    measured,
    compute_task_count,
)

# Relative cost that each hub adds to the pairs from non-hub posting lists, since its ratings are shuffled with them.
HUB_COST = 1 / 8
# Minimum fraction of vectors that contain a hub. This bounds the number of candidates by the average vector length.
HUB_SHARE = 1 / 64
# A task that already holds the whole index may compute this many times more products than a tile has entries.
WHOLE_INDEX_FACTOR = 8
# Task capacity multiplier for gathered entries, which store only a position and a rating.
GATHERED_FACTOR = 8
# Number of dense hub ratings that a task can hold for each entry of a full tile.
MAX_DENSE_HUBS = 8
# Overhead added to each vector's fan-out, as a fraction of the average fan-out. This also caps the vectors per block.
VECTOR_COST = 1 / 4
MEMBER_COLUMNS = ("id", "rating", "norm", "mean_rating", "hub_marks")

TileSearch = Callable[[IndexTile], Iterable[Columns]]


@dataclass(frozen=True)
class RatingVectors:
    """One ``side`` of a rating matrix as sparse vectors.

    Attributes:
        entries: one row per cell: ``id``, ``feature`` and ``rating``; the vector's ``norm``, ``mean_rating`` and
            ``hub_marks``; and the feature's ``degree``, the number of vectors that contain it.
        hubs: the hub feature ids. ``hub_marks`` encodes each hub rating as the rating plus ``HUB_STRIDE`` times the
            hub's index in this list.
        marks_per_entry: the average size of ``hub_marks`` per entry.
        min_common: vectors that share fewer features have similarity 0.
    """

    matrix: RatingMatrix
    side: str
    entries: DataFrame
    hubs: list[int]
    marks_per_entry: float
    min_common: int

    @classmethod
    def of(
        cls,
        matrix: RatingMatrix,
        side: str,
        min_common: int = 1,
        max_hubs: int | None = None,
    ) -> RatingVectors:
        require_choice("side", side, OTHER_SIDE)
        require_positive(min_common=min_common)
        other_side = OTHER_SIDE[side]
        hubs = _find_hubs(matrix, other_side)[:max_hubs]
        renames = {f"{side}_id": "id", f"{other_side}_id": "feature"}

        vectors = matrix.margin(side).withColumnsRenamed(renames)
        hub_marks = F.array().cast("array<double>")
        if hubs:
            index = (
                F.array_position(F.lit(hubs).cast("array<long>"), F.col("feature")) - 1
            )
            grouped = (
                matrix.cells.withColumnsRenamed(renames)
                .where(F.col("feature").isin(hubs))
                .groupBy("id")
            )
            hub_ratings = grouped.agg(
                F.sort_array(
                    F.collect_list(HUB_STRIDE * index + F.col("rating"))
                ).alias("held")
            )
            vectors = vectors.join(hub_ratings, "id", "left")
            hub_marks = F.coalesce("held", hub_marks)
        vectors = vectors.select(
            "id", "norm", "mean_rating", hub_marks.alias("hub_marks")
        )

        cells = matrix.attach(
            matrix.cells.select("user_id", "item_id", "rating"),
            other_side,
            degree="n_cells",
        )
        entries = lookup(
            cells.withColumnsRenamed(renames),
            vectors,
            "id",
            busiest=matrix.longest(side),
        )
        entries, stats = measured(entries, marks=F.avg(F.size("hub_marks")))
        return cls(matrix, side, entries, hubs, stats["marks"] or 0.0, min_common)

    @property
    def features(self) -> DataFrame:
        """Every ``feature`` with its ``degree``."""
        other = OTHER_SIDE[self.side]
        return self.matrix.margin(other).select(
            F.col(f"{other}_id").alias("feature"), F.col("n_cells").alias("degree")
        )

    @property
    def roles(self) -> dict[str, str]:
        """Mapping from ``id`` and ``feature`` to the corresponding matrix columns."""
        return {"id": f"{self.side}_id", "feature": f"{OTHER_SIDE[self.side]}_id"}

    @property
    def longest_list(self) -> int:
        return self.matrix.longest(OTHER_SIDE[self.side])

    @property
    def is_hub(self) -> Column:
        return F.col("feature").isin(self.hubs)

    def entries_of(self, ids: DataFrame | None) -> DataFrame:
        """Return the entries for the distinct ``id`` values in ``ids``, or all entries if ``ids`` is None."""
        if ids is None:
            return self.entries
        ids, n_ids = counted(ids.select("id"))
        return lookup(
            self.entries,
            ids,
            "id",
            "left_semi",
            self.matrix.longest(self.side),
            table_rows=n_ids,
        )


@dataclass(frozen=True)
class RequestBlocks:
    """Posting list requests, partitioned into task-sized blocks.

    Attributes:
        requests: the requests of vectors that fit in one task, each with a ``tile`` number below ``count``.
        fewest: the minimum number of blocks needed, ignoring parallelism.
        wide: the ``id`` of each vector that is too wide for one task, or None if there are none.
        wide_requests: the requests of the wide vectors, if any.
        whole_index: whether the whole index fits in one task and is not much larger than what a block requests.
        must_gather: whether the blocks are too large for their posting lists to be replicated to them.
    """

    requests: DataFrame
    count: int
    fewest: int
    wide: DataFrame | None
    wide_requests: DataFrame | None
    whole_index: bool
    must_gather: bool

    def merged(self, max_factor: int) -> RequestBlocks:
        """Merge groups of up to ``max_factor`` consecutive blocks, as long as each group fits in one task."""
        factor = max(1, min(max_factor, self.count // self.fewest))
        requests = self.requests.withColumn("tile", F.expr(f"int(tile div {factor})"))
        return replace(self, requests=requests, count=math.ceil(self.count / factor))


@dataclass(frozen=True)
class InvertedIndex:
    """Index from each feature to a posting list of some or all of the vectors that contain it.

    Attributes:
        members: the indexed entries, one row per posting.
        length: an upper bound on the posting list length, evaluated on rows with ``feature`` and ``degree``.
    """

    vectors: RatingVectors
    members: DataFrame
    length: Column

    @classmethod
    def of(cls, vectors: RatingVectors) -> InvertedIndex:
        """Build complete posting lists for all non-hub features."""
        length = F.when(vectors.is_hub, 0).otherwise(F.col("degree"))
        return cls(vectors, vectors.entries.where(~vectors.is_hub), length)

    def heads(self, size: int) -> InvertedIndex:
        """Truncate each posting list to the top ``size`` vectors by normalised rating."""
        is_long = self.length > size
        weighted = self.members.where(is_long).withColumn(
            "weight", F.col("rating") / F.col("norm")
        )
        truncated = materialize(
            top_n(weighted, ["feature"], score_desc_order("weight", "id"), size).drop(
                "weight", "rank"
            )
        )
        postings = self.members.where(~is_long).unionByName(truncated)
        return InvertedIndex(self.vectors, postings, F.least(self.length, F.lit(size)))

    def among(self, ids: DataFrame, n_ids: int | None = None) -> InvertedIndex:
        """Filter the posting lists to the given distinct ``id`` values. ``n_ids`` is an upper bound on their count."""
        size_hints = {
            "busiest": self.vectors.matrix.longest(self.vectors.side),
            "table_rows": n_ids,
        }
        return InvertedIndex(
            self.vectors,
            lookup(self.members, ids, "id", "left_semi", **size_hints),
            self.length,
        )

    def holding_hubs(self) -> InvertedIndex:
        """Filter the posting lists to vectors that contain at least one hub."""
        return InvertedIndex(
            self.vectors, self.members.where(F.size("hub_marks") > 0), self.length
        )

    @property
    def capacity(self) -> int:
        """The number of postings that fit in a task. Each has four values plus hub ratings that the task densifies."""
        relative_size = max(
            (4 + self.vectors.marks_per_entry) / 5,
            len(self.vectors.hubs) / MAX_DENSE_HUBS,
            1,
        )
        return math.ceil(self._sizes.tile_entries / relative_size)

    @property
    def max_reach(self) -> int:
        """The maximum fan-out: the number of postings that one vector may request in a task."""
        return self._sizes.tile_entries // 2

    @property
    def fits(self) -> Column:
        """Whether a posting list fits in one task, evaluated on rows with ``feature`` and ``degree``."""
        return self.length <= self.max_reach

    @property
    def is_streamed(self) -> bool:
        """Whether to stream the index: replication is costly, the parts fit in a stripe and their vectors in a task."""
        matrix = self.vectors.matrix
        side = self.vectors.side
        capacity = self.capacity
        vectors_fit = (
            matrix.longest(side) <= capacity and matrix.count(side) <= 2 * capacity
        )
        is_large = matrix.cell_pairs(OTHER_SIDE[side]) > self._sizes.routed_products
        return (
            is_large and vectors_fit and matrix.n_cells <= STRIPE_PARTS * capacity / 2
        )

    @cached_property
    def parts(self) -> DataFrame:
        """The packed partitions of a streamed index, materialised on first use and reused by later searches."""
        spark = self.members.sparkSession
        n_parts = min(
            STRIPE_PARTS,
            compute_task_count(
                spark, self.vectors.matrix.n_cells, self.capacity / 2, 1 / 8
            ),
        )
        return packed(
            self.members.drop("degree").withColumn("tile", hash_bucket(n_parts, "id")),
            n_parts,
            pack_lists,
        )

    def blocks(
        self,
        requests: DataFrame,
        vectors_per_block: int | None = None,
        places: DataFrame | None = None,
    ) -> RequestBlocks:
        """Partition ``requests`` by ``id`` so that each block's posting lists fit in one task.

        A request is either an entry or an estimate request, which has only ``id``, ``feature`` and ``degree``. Blocks
        are hash partitioned by default, or range partitioned if ``places`` provides sort columns for each ``id``.
        """
        spark = requests.sparkSession
        matrix = self.vectors.matrix
        is_wide = F.col("reach") > self.max_reach
        fanout, stats = measured(
            requests.groupBy("id").agg(
                F.sum(self.length + 1).alias("reach"), F.count("*").alias("count")
            ),
            work=F.coalesce(F.sum(F.when(~is_wide, F.col("reach"))), F.lit(0)),
            n_requests=F.coalesce(F.sum(F.when(~is_wide, F.col("count"))), F.lit(0)),
            n_narrow=F.count_if(~is_wide),
            n_wide=F.count_if(is_wide),
            busiest=F.coalesce(F.max("count"), F.lit(0)),
        )
        capacity, work = self.capacity, stats["work"]
        must_gather = self.is_streamed and work > matrix.n_cells
        factor = (
            GATHERED_FACTOR
            if must_gather
            else WHOLE_INDEX_FACTOR if matrix.n_cells <= capacity else 1
        )
        n_blocks = compute_task_count(
            spark, work, capacity * factor, smallest_share=1 / (16 * factor)
        )
        min_blocks = math.ceil(
            max(
                1,
                work / capacity / factor,
                stats["n_narrow"] / (vectors_per_block or math.inf),
            )
        )
        if must_gather:
            n_blocks, min_blocks = (
                max(n, math.ceil(4 * stats["n_requests"] / capacity))
                for n in (n_blocks, min_blocks)
            )
        if vectors_per_block is not None:
            n_blocks = max(
                n_blocks,
                compute_task_count(spark, stats["n_narrow"], vectors_per_block),
            )

        def join_requests(
            ids: DataFrame, how: str, n_ids: int | None = None
        ) -> DataFrame:
            return lookup(
                requests,
                ids,
                "id",
                how,
                stats["busiest"],
                table_rows=n_ids,
                counts=fanout,
            )

        wide_ids = fanout.where(is_wide).select("id") if stats["n_wide"] else None
        if places is None:
            narrow_requests = (
                requests
                if wide_ids is None
                else join_requests(wide_ids, "left_anti", stats["n_wide"])
            )
            narrow_requests = narrow_requests.withColumn(
                "tile", hash_bucket(n_blocks, "id")
            )
        else:
            cost = math.ceil(VECTOR_COST * work / max(stats["n_narrow"], 1))
            order = [*places.drop("id").columns, "id"]
            offsets = with_running_total(
                fanout.where(~is_wide).join(places, "id"),
                order,
                F.col("reach") + cost,
                "before",
            )
            tile = (
                F.col("before") / (work + cost * stats["n_narrow"] + 1) * n_blocks
            ).cast("int")
            narrow_requests = materialize(
                join_requests(offsets.select("id", tile.alias("tile")), "inner")
            )
        whole_index = matrix.n_cells <= min(capacity, 2 * work / n_blocks)
        wide_requests = (
            None
            if wide_ids is None
            else join_requests(wide_ids, "left_semi", stats["n_wide"])
        )
        return RequestBlocks(
            narrow_requests,
            n_blocks,
            min_blocks,
            wide_ids,
            wide_requests,
            whole_index,
            must_gather,
        )

    def lists(self, *keys: str) -> DataFrame:
        """Return the posting lists in bounded chunks: one row per ``feature`` and ``piece``, with postings as arrays.

        Any ``keys`` are used as additional grouping columns.
        """
        return (
            self.members.groupBy(
                *keys,
                "feature",
                "degree",
                hash_bucket(self._n_pieces, "id").alias("piece"),
            )
            .agg(F.collect_list(self._member).alias("members"))
            .select(
                *keys,
                "feature",
                "degree",
                "piece",
                *(f"members.{name}" for name in MEMBER_COLUMNS),
            )
            .withColumns(
                {
                    "n_marks": F.transform("hub_marks", F.size),
                    "hub_marks": F.flatten("hub_marks"),
                }
            )
        )

    def send(self, blocks: RequestBlocks) -> DataFrame:
        """Replicate the rows of ``lists`` to each ``tile`` whose block requests their feature."""
        if blocks.whole_index:
            return self.lists().withColumn("tile", explode_buckets(blocks.count))
        requested = blocks.requests.select("tile", "feature", "degree").distinct()
        return requested.withColumn("piece", explode_buckets(self._n_pieces)).join(
            self.lists(), ["feature", "degree", "piece"]
        )

    def search(
        self, blocks: RequestBlocks, search_fn: TileSearch, schema: str
    ) -> DataFrame:
        """Apply ``search_fn`` to each block and the posting lists it requests."""
        # Gathering with no index partitions would skip every block, though vectors may have neighbours through hubs.
        if blocks.must_gather and not self.parts.isEmpty():
            return self.gather(blocks.requests, blocks.count, search_fn, schema)
        return self.map_tiles(
            blocks.requests, self.send(blocks), search_fn, schema, blocks.count
        )

    def gather(
        self,
        requests: DataFrame,
        n_tiles: int,
        search_fn: TileSearch,
        schema: str,
        extra_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Apply ``search_fn`` to the requests of each ``tile``, reading their posting lists from the streamed index."""
        hubs = self.vectors.hubs
        min_common = self.vectors.min_common
        requests = requests.select(
            "tile",
            *REQUEST_COLUMNS,
            *optional_depth_column(requests),
            *extra_cols,
            self.length.alias("room"),
        )

        def search_tile(
            tile_requests: pa.Table, parts: Iterator[pa.Table]
        ) -> Iterable[Columns]:
            return search_fn(
                GatheredTile(unpack_requests(tile_requests), parts, hubs, min_common)
            )

        # Pack the index and the requests sequentially, since each step shuffles roughly all entries. A block is read
        # only once, so it can be heavily compressed.
        parts = self.parts
        return map_grid(
            packed(requests, n_tiles, pack_requests, "zstd"), parts, search_tile, schema
        )

    def map_tiles(
        self,
        requests: DataFrame,
        posting_lists: DataFrame,
        search_fn: TileSearch,
        schema: str,
        tasks: int,
    ) -> DataFrame:
        """Apply ``search_fn`` to requests and posting lists cogrouped by ``tile``. Requests may have a ``depth``."""
        hubs = self.vectors.hubs
        min_common = self.vectors.min_common
        requests = requests.select(
            "tile", *REQUEST_COLUMNS, *optional_depth_column(requests)
        )

        def search_tile(
            tile_requests: pa.Table, tile_lists: pa.Table
        ) -> Iterable[Columns]:
            return search_fn(IndexTile(tile_requests, tile_lists, hubs, min_common))

        return map_tiles(
            requests, posting_lists.drop("degree", "piece"), search_tile, schema, tasks
        )

    def with_members(self, df: DataFrame) -> DataFrame:
        """Join rows with ``feature`` and ``degree`` to each ``member`` of that posting list, salted by list length."""
        postings = self.members.select(
            "feature", hash_bucket(self._n_pieces, "id").alias("piece"), self._member
        )
        return (
            df.withColumn("piece", explode_buckets(self._n_pieces))
            .join(postings, ["feature", "piece"])
            .drop("piece")
        )

    @property
    def _member(self) -> Column:
        return F.struct(*MEMBER_COLUMNS).alias("member")

    @property
    def _sizes(self) -> TaskSizes:
        return TaskSizes.of(self.members.sparkSession)

    @property
    def _n_pieces(self) -> Column:
        return F.floor(self.length / self._sizes.list_piece) + 1


def _find_hubs(matrix: RatingMatrix, side: str) -> list[int]:
    """Select as many of the highest-degree features as minimises the pairwise cost of the remaining posting lists."""
    sizes = TaskSizes.of(matrix.cells.sparkSession)
    threshold = max(sizes.list_piece, HUB_SHARE * matrix.count(OTHER_SIDE[side]))
    if matrix.longest(side) <= threshold:
        return []
    candidates = (
        matrix.margin(side)
        .where(F.col("n_cells") > threshold)
        .select(f"{side}_id", "n_cells")
        .collect()
    )
    features, degrees = zip(*sorted(candidates, key=lambda row: (-row[1], row[0])))
    remaining_pairs = matrix.cell_pairs(side) - np.cumsum(
        np.square([0, *degrees], dtype=float)
    )
    n_hubs = np.argmin(
        (remaining_pairs + matrix.n_cells)
        * (1 + HUB_COST * np.arange(len(remaining_pairs)))
    )
    return list(features[:n_hubs])
