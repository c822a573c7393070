"""Route neighbour ratings so that each block of query vectors receives only the ratings of its own neighbours.

A *ballot* holds one vector's ratings of the candidate features, in the ``marks`` column. Each candidate has a ``band``,
a bucketed upper bound on its predicted rating. Each query vector has one too, for the lowest prediction that matters.
A block receives no ratings below its minimum band, and the rest are sharded by feature into as many tiles as needed.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions.hashing import hash_bucket, explode_buckets
from matinee.functions.ranking import depth_limit, optional_depth_column
from matinee.functions.scale import MAX_RATING, MIN_RATING
from matinee.operators.inverted_index import (
    RequestBlocks,
    InvertedIndex,
    RatingVectors,
    TileSearch,
)
from matinee.operators.skew import lookup, with_running_total
from matinee.operators.votes import EXCLUDED
from matinee.runtime import (
    TaskSizes,
    counted,
    run_in_parallel,
    materialize,
    measured,
    get_shuffle_partitions,
)

BANDS_PER_STAR = 8
TOP_BAND = int(BANDS_PER_STAR * (MAX_RATING - MIN_RATING))


def band_of(gain: Column) -> Column:
    """Return the band of a prediction that is ``gain`` above the mean. Non-positive gains map to the lowest band."""
    return F.greatest(
        F.least(F.floor(gain * BANDS_PER_STAR), F.lit(TOP_BAND)), F.lit(0)
    ).cast("int")


def neighborhoods(vectors: RatingVectors) -> DataFrame:
    """Assign each ``id`` a ``neighborhood`` and an ``anchor``, which tend to cluster vectors with shared neighbours.

    The anchor is a vector's highest-degree feature, and the neighbourhood is the highest-degree feature within four
    hops of it. Disjoint audiences, such as those of two countries, therefore land in separate blocks. Vectors with a
    hub feature have far more neighbours than the rest, so they are also grouped separately.
    """
    edges = vectors.entries.select("id", "feature")
    max_key_rows = {
        "id": vectors.matrix.longest(vectors.side),
        "feature": vectors.longest_list,
    }
    anchors = materialize(
        vectors.entries.groupBy("id").agg(
            F.max(F.struct("degree", "feature")).alias("anchor")
        )
    )
    # A numeric label instead of a struct avoids sort-based aggregation below. A collision only mixes two blocks.
    labels = anchors.selectExpr(
        "id", "shiftleft(anchor.degree, 24) + pmod(xxhash64(anchor), 1 << 24) AS label"
    )
    for join_key, group_key in (
        ("id", "feature"),
        ("feature", "id"),
        ("id", "feature"),
    ):
        labels = (
            lookup(edges, labels, join_key, busiest=max_key_rows[join_key])
            .groupBy(group_key)
            .agg(F.max("label").alias("label"))
        )
    labeled = lookup(
        anchors.select("id", "anchor.feature"),
        labels,
        "feature",
        busiest=max_key_rows["feature"],
    )
    neighborhood = F.struct("label", vectors.is_hub).alias("neighborhood")
    return materialize(
        labeled.select("id", neighborhood, F.col("feature").alias("anchor"))
    )


@dataclass(frozen=True)
class Ballots:
    """Each vector's ratings of the candidate features: ``n_marks`` ratings in ``n_rows`` bounded-length ``rows``."""

    vectors: RatingVectors
    rows: DataFrame
    n_rows: int
    n_marks: int

    @classmethod
    def on(cls, features: DataFrame, vectors: RatingVectors) -> Ballots:
        """Build ballots for a table of ``feature`` and ``band``, which must exclude hubs and lists too long for a task.

        User features may have a ``depth`` column, which is passed to the tiles along with their ratings.
        """
        extra_cols = ["band", *optional_depth_column(features)]
        features, n_features = counted(features.select("feature", *extra_cols))
        ratings = lookup(
            vectors.entries,
            features,
            "feature",
            busiest=vectors.longest_list,
            table_rows=n_features,
        )
        chunk = hash_bucket(_n_pieces(vectors), "feature", "id").alias("piece")
        marks = F.collect_list(F.struct("feature", "rating", *extra_cols)).alias(
            "marks"
        )
        rows = ratings.groupBy("id", chunk, "norm", "mean_rating", "hub_marks").agg(
            marks
        )
        rows, totals = measured(rows, rows=F.count("*"), marks=F.sum(F.size("marks")))
        return cls(vectors, rows, totals["rows"], totals["marks"] or 0)

    def count_everywhere(
        self, blocks: RequestBlocks, count_votes: TileSearch, schema: str
    ) -> DataFrame:
        """Run ``count_votes`` on all ballots in every block. Use when the number of ballots or blocks is bounded."""
        n_shards = max(
            1, math.ceil(self.n_marks / InvertedIndex.of(self.vectors).capacity)
        )
        # Shards provide the same parallelism as blocks, without replicating the ballots again.
        blocks = blocks.merged(n_shards)

        def with_layout(df: DataFrame) -> DataFrame:
            return df.withColumns(
                {"n_shards": F.lit(n_shards), "first_tile": F.col("tile") * n_shards}
            )

        routed = self.rows.withColumn("tile", explode_buckets(blocks.count))
        return self._count(
            blocks, routed, with_layout, blocks.count * n_shards, count_votes, schema
        )

    def count_where_heard(
        self,
        blocks: RequestBlocks,
        queries: DataFrame,
        features: DataFrame,
        count_votes: TileSearch,
        schema: str,
    ) -> DataFrame:
        """Run ``count_votes`` in each block on its neighbours' ratings at or above the block's minimum band.

        ``queries`` holds each ``id`` with its ``band``. A feature that no neighbour rated is still a candidate in a
        block if both the feature and one of the block's vectors have ``by_default`` set.
        """
        spark = queries.sparkSession
        capacity = InvertedIndex.of(self.vectors).capacity
        members = blocks.requests.select("id", "tile").distinct().join(queries, "id")
        thresholds = members.groupBy("tile").agg(
            F.min("band").alias("need"), F.bool_or("by_default").alias("by_default")
        )
        thresholds, totals = measured(thresholds, by_default=F.bool_or("by_default"))
        jobs = [
            lambda: self._heard(blocks, thresholds),
            lambda: totals["by_default"] and self._blank(thresholds, features),
        ]
        routed, placeholders = run_in_parallel(spark, jobs)
        if placeholders:
            routed = routed.unionByName(placeholders, allowMissingColumns=True)

        sizes = routed.groupBy("tile").agg(
            F.ceil(F.sum("n_marks") / capacity).alias("n_shards")
        )
        sizes, totals = measured(sizes, tiles=F.sum("n_shards"))
        layout = with_running_total(sizes, ["tile"], F.col("n_shards"), "first_tile")

        def with_layout(df: DataFrame) -> DataFrame:
            return lookup(df, layout, "tile", table_rows=blocks.count)

        return self._count(
            blocks, routed, with_layout, totals["tiles"] or 1, count_votes, schema
        )

    def features_heard(self, queries: DataFrame) -> DataFrame:
        """Given ``id`` and ``neighborhood`` rows, return each neighbourhood with every ``feature`` a neighbour rated."""
        vectors = self.vectors
        edges = self.vectors.entries.select("id", "feature")
        max_length = vectors.matrix.longest(vectors.side)
        query_features = (
            lookup(edges, queries, "id", busiest=max_length)
            .select("neighborhood", "feature")
            .distinct()
        )
        neighbors = (
            lookup(edges, query_features, "feature", busiest=vectors.longest_list)
            .select("neighborhood", "id")
            .distinct()
        )
        neighbor_ballots = lookup(self.rows, neighbors, "id", busiest=max_length)
        return neighbor_ballots.select(
            "neighborhood", F.explode("marks.feature").alias("feature")
        ).distinct()

    @property
    def _voters(self) -> DataFrame:
        """Each ``id`` that has a ballot, with the ballot's highest band as ``best``."""
        return self.rows.groupBy("id").agg(
            F.max(F.array_max("marks.band")).alias("best")
        )

    def _heard(self, blocks: RequestBlocks, thresholds: DataFrame) -> DataFrame:
        """Return, per ``tile``, the qualifying ``marks`` of every vector that shares a feature with one of its queries.

        Many vectors share a hub feature, so their highest band is part of the join key instead of a post-join filter.
        """
        vectors = self.vectors
        spark = thresholds.sparkSession
        min_band = F.col("need")
        n_salts = F.least(
            F.ceil(F.col("degree") / TaskSizes.of(spark).list_piece),
            F.lit(get_shuffle_partitions(spark)),
        )
        max_length = vectors.matrix.longest(vectors.side)
        postings = lookup(
            vectors.entries,
            self._voters,
            "id",
            busiest=max_length,
            table_rows=self.n_rows,
        )
        level = F.when(vectors.is_hub, F.col("best")).otherwise(0).alias("level")
        postings = postings.select(
            "feature",
            hash_bucket(n_salts, "id").alias("salt"),
            level,
            "id",
            "norm",
            "best",
        )
        query_features = blocks.requests.select("tile", "feature", "degree").distinct()
        levels = F.when(
            vectors.is_hub, F.sequence(min_band, F.lit(TOP_BAND))
        ).otherwise(F.array(F.lit(0)))
        neighbors = materialize(
            lookup(query_features, thresholds, "tile", table_rows=blocks.count)
            .withColumn("salt", explode_buckets(n_salts))
            .withColumn("level", F.explode(levels))
            .join(postings, ["feature", "salt", "level"])
            .where(F.col("best") >= min_band)
            .select("tile", min_band, "id", _n_pieces(vectors).alias("n_pieces"))
            .distinct()
        )
        chunks = neighbors.withColumn("piece", explode_buckets(F.col("n_pieces")))
        # Keep the bands in a separate column so that sizing the tiles does not shuffle the ratings.
        neighbor_ballots = chunks.join(
            self.rows.withColumn("bands", F.col("marks.band")), ["id", "piece"]
        )
        filtered_cols = {
            "n_marks": F.size(F.filter("bands", lambda band: band >= min_band)),
            "marks": F.filter("marks", lambda mark: mark.band >= min_band),
        }
        return neighbor_ballots.withColumns(filtered_cols).where(
            F.array_max("bands") >= min_band
        )

    def _blank(self, thresholds: DataFrame, features: DataFrame) -> DataFrame:
        """Build placeholder ballots with no ``id``, which only list the ``by_default`` candidate features."""
        mark_cols = (
            "feature",
            F.lit(0.0).alias("rating"),
            "band",
            *optional_depth_column(features),
        )
        defaults, n_defaults = counted(features.where("by_default").select(*mark_cols))
        n_chunks = n_defaults // TaskSizes.of(thresholds.sparkSession).list_piece + 1
        chunks = defaults.groupBy(
            hash_bucket(n_chunks, "feature", "band").alias("piece")
        )
        placeholders = chunks.agg(
            F.collect_list(F.struct(*defaults.columns)).alias("marks"),
            F.count("*").alias("n_marks"),
        )
        return (
            thresholds.where("by_default")
            .select("tile", explode_buckets(n_chunks).alias("piece"))
            .join(placeholders, "piece")
        )

    def _count(
        self,
        blocks: RequestBlocks,
        routed: DataFrame,
        with_layout: Callable[[DataFrame], DataFrame],
        n_tiles: int,
        count_votes: TileSearch,
        schema: str,
    ) -> DataFrame:
        """Count votes per shard, replicating requests and postings. ``with_layout`` adds ``first_tile`` and ``n_shards``."""
        n_shards = F.col("n_shards")
        tile = (F.col("first_tile") + F.col("shard")).cast("int")

        def replicate_to_shards(df: DataFrame) -> DataFrame:
            return (
                with_layout(df)
                .withColumn("shard", explode_buckets(n_shards))
                .withColumn("tile", tile)
                .select(*df.columns)
            )

        def get_shard(mark: Column) -> Column:
            return hash_bucket(n_shards, mark.feature)

        shards = F.when(
            n_shards > 1, F.array_distinct(F.transform("marks", get_shard))
        ).otherwise(F.array(F.lit(0)))
        shard_marks = F.when(
            n_shards > 1,
            F.filter("marks", lambda mark: get_shard(mark) == F.col("shard")),
        )
        neighbor_cols = {name: F.col(name) for name in ("id", "norm", "mean_rating")}
        neighbor_cols |= {"rating": F.lit(0.0), "n_marks": F.size("hub_marks")}
        depth_cols = [
            f"marks.{name}"
            for name in optional_depth_column(routed.select(F.inline("marks")))
        ]
        ballots = (
            with_layout(routed)
            .withColumn("shard", F.explode(shards))
            .withColumn("marks", F.coalesce(shard_marks, "marks"))
            .select(
                tile.alias("tile"),
                *(
                    F.when(F.col("id").isNotNull(), F.array(value)).alias(name)
                    for name, value in neighbor_cols.items()
                ),
                "hub_marks",
                F.col("marks.feature").alias("marked"),
                F.col("marks.rating").alias("marks"),
                *depth_cols,
            )
        )
        # Vectors without a ballot contribute no votes, so skip computing similarities to them.
        index = InvertedIndex.of(self.vectors).among(
            self._voters.select("id"), self.n_rows
        )
        postings = replicate_to_shards(index.send(blocks)).unionByName(
            ballots, allowMissingColumns=True
        )
        return index.map_tiles(
            replicate_to_shards(blocks.requests), postings, count_votes, schema, n_tiles
        )


def count_streamed_votes(
    vectors: RatingVectors,
    blocks: RequestBlocks,
    queries: DataFrame,
    features: DataFrame,
    count_votes: TileSearch,
    schema: str,
) -> DataFrame:
    """Count votes like ``Ballots.count_where_heard``, but read ballots from a streamed index instead of copying them."""
    index = InvertedIndex.of(vectors)
    band = F.col("band")
    cutoff = (F.col("bar") if "bar" in features.columns else F.lit(EXCLUDED)).alias(
        "bar"
    )
    extra_cols = (
        band,
        depth_limit(features, 0),
        cutoff,
        "by_default",
        hash_bucket(2**31 - 1, "feature").alias("draw"),
    )
    features, n_features = counted(features.select("feature", "degree", *extra_cols))
    band_counts = dict(features.groupBy(band).agg(F.sum("degree")).collect())
    cumulative_counts = [
        sum(n for b, n in band_counts.items() if b >= min_band)
        for min_band in range(TOP_BAND + 1)
    ]
    n_shards = F.get(
        F.lit([math.ceil(n / index.capacity) for n in cumulative_counts]), "need"
    )
    if vectors.side == "item":
        # Each movie block emits a list per user, whereas user shards add parallelism without emitting more lists.
        blocks = blocks.merged(math.ceil(cumulative_counts[0] / index.capacity))

    members = blocks.requests.select("id", "tile").distinct().join(queries, "id")
    thresholds = members.groupBy("tile").agg(
        F.min(band).alias("need"), F.bool_or("by_default").alias("by_default")
    )
    thresholds, totals = measured(
        thresholds.withColumn("n_shards", n_shards).where("n_shards > 0"),
        tiles=F.sum("n_shards"),
    )
    if not totals["tiles"]:
        return queries.sparkSession.createDataFrame([], schema)
    layout = with_running_total(thresholds, ["tile"], F.col("n_shards"), "first_tile")
    requests = (
        lookup(blocks.requests, layout, "tile", table_rows=blocks.count)
        .withColumn("shard", explode_buckets(F.col("n_shards")))
        .withColumn("tile", (F.col("first_tile") + F.col("shard")).cast("int"))
    )
    size_hints = {"busiest": vectors.longest_list, "table_rows": n_features}
    enriched_index = replace(
        index,
        members=lookup(
            index.members, features.drop("degree"), "feature", "left", **size_hints
        ),
    )
    return enriched_index.gather(
        requests,
        totals["tiles"],
        count_votes,
        schema,
        ["need", "by_default", "shard", "n_shards"],
    )


def _n_pieces(vectors: RatingVectors) -> Column:
    """Return how many rows a ballot is split into. Ratings are at least 1, so the squared norm bounds their count."""
    return F.ceil(
        F.col("norm")
        * F.col("norm")
        / TaskSizes.of(vectors.entries.sparkSession).list_piece
    )
