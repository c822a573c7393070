"""A persisted inverted index of sparse unit vectors. Searches read only the shards that can contain a top match.

Each term's posting list is ordered by descending impact, as defined in ``matinee.operators.impacts``. The lists are
concatenated and split into shards of bounded size, which are written as the partitions of one table. A movie is stored
once in each shard where it has a posting. A small *directory* records the maximum impact of every *block*, the part of
one posting list within one shard. A query first searches the shard of its most promising block, and then only shards
with a block that can exceed its score threshold (``floor``).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions import arrays
from matinee.functions.ranking import top_n
from matinee.operators.impacts import (
    ImpactOrderedPostings,
    QueryProbes,
    SparseVectors,
    scales_to_counts,
    counts_to_scales,
    search_listed,
)
from matinee.operators.retrieval import Buckets, rank_distinct_matches
from matinee.operators.skew import lookup
from matinee.runtime import (
    LocalLock,
    TaskSizes,
    counted,
    run_in_parallel,
    materialize,
    measured,
    written,
)

# Across shards, postings are ordered only by impact band, which needs counts rather than a global sort.
BANDS_PER_DOUBLING, BANDS = 4, 256
# Among movies with identical vectors only the lowest ids can be returned, so index this many unless a search needs more.
TYPICAL_REPLICATION = 256
# Average cost per query of one posting in a searched shard, relative to one pair in a matrix product.
POSTING_COST = 1 / 8
# Approximate search is calibrated by evaluating each optimism factor on a sample of queries.
OPTIMISM_FACTORS = (0.5, 0.6, 0.7, 0.8, 0.85, 0.9, 0.95, 1.0)
CALIBRATION_QUERIES = 256
# Term weights below this threshold may produce scores that round to 0.
LOW_IMPACT_THRESHOLD = 1e-3
BLOCK_BATCH_SIZE = 1 << 18
QUERY_DEFAULTS = {"floor": 0.0, "optimism": 1.0}
DIRECTORY_SCHEMA = (
    "term long, stored_in long, impact double, postings long, scale double"
)


@dataclass(frozen=True)
class TermShards:
    """The postings and directory tables of a sharded index.

    Attributes:
        postings: one row per ``shard`` and movie, with ``item_id``, ``terms``, ``weights`` and each term's ``shards``.
        directory: one row per block, with its ``term``, the term's ``scale``, its shard (``stored_in``), its maximum
            ``impact``, and an upper bound on its number of ``postings``.
        copies: the number of movies indexed per distinct vector, or None if no movie was dropped.
    """

    postings: DataFrame
    directory: DataFrame
    copies: int | None

    @classmethod
    def build(cls, vectors: DataFrame, max_copies: int) -> TermShards:
        """Index ``vectors`` in shared storage. Statistics per vocabulary term and band are collected to the driver."""
        spark = vectors.sparkSession
        vectors = vectors.select("item_id", "terms", "weights").where("size(terms) > 0")
        limit_duplicates = partial(
            measured,
            top_n(vectors, ["terms", "weights"], ["item_id"], max_copies),
            most=F.max("rank"),
        )
        (movies, rank_stats), scales = run_in_parallel(
            spark, [limit_duplicates, partial(_compute_term_scales, vectors)]
        )
        layout = _PostingLayout.of(
            movies, scales, max(1, TaskSizes.of(spark).tile_entries // 2)
        )
        broadcast_layout = spark.sparkContext.broadcast(layout)
        assign_shards = F.arrow_udf(
            lambda *columns: broadcast_layout.value.shards_of(*columns), "array<int>"
        )
        sharded_df = movies.drop("rank").withColumn(
            "shards", assign_shards("terms", "weights", F.xxhash64("item_id"))
        )
        sharded_df = sharded_df.withColumn(
            "shard", F.explode(F.array_distinct("shards"))
        )
        postings = written(sharded_df, "term-index", sharded=True)
        directory = spark.createDataFrame(
            layout.directory(), DIRECTORY_SCHEMA
        ).coalesce(1)
        return cls(
            postings,
            directory,
            max_copies if rank_stats["most"] == max_copies else None,
        )

    def without(self, items: DataFrame) -> TermShards:
        """Return the shards with every ``item_id`` in ``items`` filtered out. The directory remains an upper bound."""
        copies = self.copies
        if copies is not None:
            excluded_df = (
                self.postings.join(items, "item_id", "left_semi")
                .select("item_id", "terms", "weights")
                .distinct()
            )
            copies -= (
                excluded_df.groupBy("terms", "weights")
                .count()
                .agg(F.max("count"))
                .first()[0]
                or 0
            )
        return TermShards(
            self.postings.join(items, "item_id", "left_anti"), self.directory, copies
        )

    @cached_property
    def blocks(self) -> dict[str, np.ndarray]:
        """The directory as NumPy columns. It has at most one row per vocabulary term plus one per shard."""
        directory = self.directory.toArrow()
        return {name: directory[name].to_numpy() for name in directory.column_names}

    def search(
        self,
        queries: DataFrame,
        n_queries: int,
        n: int,
        exclusions: DataFrame | None,
        busiest: int,
    ) -> DataFrame:
        """Run ``TermIndex.search`` for materialised queries that have ``floor`` and ``optimism`` columns."""
        blocks = self.blocks
        directory = ImpactOrderedPostings(
            blocks["term"], blocks["impact"], blocks["stored_in"]
        )
        scales = np.ones(blocks["term"].max(initial=0) + 2)
        scales[blocks["term"]] = blocks["scale"]
        is_short_list = (
            np.bincount(blocks["term"], blocks["postings"], len(scales)) <= n
        )

        @F.arrow_udf("array<int>")
        def route_queries(
            terms: pa.Array, weights: pa.Array, optimism: pa.Array, thresholds: pa.Array
        ) -> pa.Array:
            probes = QueryProbes.by_ratio(
                SparseVectors.of(terms, weights), scales, optimism.to_numpy()
            )
            return _select_candidate_shards(
                probes,
                thresholds.to_numpy(),
                directory,
                is_short_list.take(probes.terms, mode="clip"),
            )

        bucketed_postings = self.postings.withColumn("bucket", F.col("shard"))
        shard_sizes = np.bincount(blocks["stored_in"], blocks["postings"], 1)
        item_buckets = bucketed_postings.select("item_id", "bucket")
        lookup_buckets = partial(
            lookup,
            table=item_buckets,
            key="item_id",
            busiest=busiest,
            table_rows=shard_sizes.sum(),
        )
        candidate_shards = route_queries("terms", "weights", "optimism", "floor")
        buckets = Buckets(
            bucketed_postings,
            POSTING_COST * shard_sizes,
            F.get(candidate_shards, 0),
            candidate_shards,
            fit_a_task=True,
            placed=lookup_buckets,
        )
        return buckets.search(
            queries, n_queries, partial(search_listed, scales=scales), n, exclusions
        )


class TermIndex:
    """A search index over text ``vectors``. Shards are built lazily on the first search unless provided."""

    def __init__(self, vectors: DataFrame, shards: TermShards | None = None):
        self.vectors = vectors
        self._shards = shards
        self._lock = LocalLock()

    def shards(self, depth: int = 0) -> TermShards:
        """Return shards that retain at least ``depth`` movies per distinct vector, where that many exist."""
        with self._lock:
            if self._shards is None or (
                self._shards.copies is not None and self._shards.copies < depth
            ):
                self._shards = TermShards.build(
                    self.vectors, depth + TYPICAL_REPLICATION
                )
            return self._shards

    def search(
        self,
        queries: DataFrame,
        n: int,
        exclusions: DataFrame | None = None,
        exclusions_per_query: int = 0,
        exclusions_per_movie: int = 0,
    ) -> DataFrame:
        """Return matches that include each query's top ``n`` among the movies sharing a term with it.

        The result may contain duplicates and follows the schema of ``matinee.operators.retrieval``.
        ``exclusions_per_query`` and ``exclusions_per_movie`` are upper bounds on the row counts in ``exclusions``.
        """
        defaults = {
            name: F.lit(value)
            for name, value in QUERY_DEFAULTS.items()
            if name not in queries.columns
        }
        jobs = [
            partial(counted, queries.withColumns(defaults)),
            partial(self.shards, n + exclusions_per_query),
        ]
        queries_and_count, shards = run_in_parallel(queries.sparkSession, jobs)
        return shards.search(*queries_and_count, n, exclusions, exclusions_per_movie)

    def sure_matches(self) -> Column:
        """Return a lower bound on the number of movies that score clearly above 0 for a query.

        The bound is the length of the longest posting list among its terms weighted above ``LOW_IMPACT_THRESHOLD``.
        """
        blocks = self.shards().blocks
        counts = np.zeros(blocks["term"].max(initial=0) + 1, np.int64)
        counts[blocks["term"]] = scales_to_counts(blocks["scale"])
        list_lengths = F.from_json(F.lit(str(counts.tolist())), "array<long>")
        match_counts = F.zip_with(
            "terms",
            "weights",
            lambda term, weight: F.when(
                weight > LOW_IMPACT_THRESHOLD, F.get(list_lengths, term)
            ),
        )
        return F.zeroifnull(F.array_max(match_counts))

    def optimism_for(
        self, movie_queries: DataFrame, n: int, recall: float, seed: int
    ) -> float:
        """Return the lowest optimism factor that reaches ``recall`` on a bounded sample of ``movie_queries``.

        Recall is measured on each movie's top ``n`` matches, excluding itself. A query with an ``optimism`` below 1
        assumes that no movie scores more than that fraction of its upper bound.
        """
        sample = movie_queries.orderBy(F.xxhash64(F.lit(seed), "query_id")).limit(
            CALIBRATION_QUERIES
        )
        trials = sample.withColumnRenamed("query_id", "movie").withColumn(
            "optimism", F.explode(F.lit(list(OPTIMISM_FACTORS)))
        )
        trials = materialize(
            trials.withColumn("query_id", F.monotonically_increasing_id())
        )
        trial_lookup = F.broadcast(trials.select("query_id", "movie", "optimism"))
        matches = (
            rank_distinct_matches(self.search(trials, n + 1), n + 1)
            .join(trial_lookup, "query_id")
            .where("movie != item_id")
        )
        factors_by_match = matches.groupBy("movie", "item_id").agg(
            F.collect_list("optimism").alias("finders")
        )
        true_positives = factors_by_match.where(
            F.array_contains("finders", 1.0)
        ).select(F.explode("finders").alias("optimism"))
        hit_counts = dict(true_positives.groupBy("optimism").count().collect())
        return min(
            (
                optimism
                for optimism, count in hit_counts.items()
                if count >= recall * hit_counts[1.0]
            ),
            default=1.0,
        )


@dataclass(frozen=True)
class _PostingLayout:
    """The ordered layout of the impact bands of all posting lists. A posting's size is its movie's number of terms."""

    scales: np.ndarray
    shard_size: int
    bands: np.ndarray
    impacts: np.ndarray
    postings: np.ndarray
    room: np.ndarray

    @classmethod
    def of(
        cls, movies: DataFrame, scales: np.ndarray, shard_size: int
    ) -> _PostingLayout:
        @F.arrow_udf("impact double, bands array<long>")
        def assign_bands(terms: pa.Array, weights: pa.Array) -> pa.Array:
            vectors = SparseVectors.of(terms, weights)
            bands = arrays.to_list_array(
                vectors.lengths, _compute_band_keys(vectors, scales)
            )
            return pa.StructArray.from_arrays(
                [vectors.masses(scales), bands], ["impact", "bands"]
            )

        band_stats = (
            movies.select(assign_bands("terms", "weights").alias("movie"))
            .selectExpr(
                "movie.impact",
                "size(movie.bands) AS room",
                "explode(movie.bands) AS band",
            )
            .groupBy("band")
            .agg(F.max("impact"), F.count("*"), F.sum("room"))
        )
        return cls(
            scales,
            shard_size,
            *(
                column.to_numpy()
                for column in band_stats.toArrow().sort_by("band").columns
            ),
        )

    def shards_of(
        self, terms: pa.Array, weights: pa.Array, hashes: pa.Array
    ) -> pa.ListArray:
        """Return the shard of each posting of each movie. The movie's hash determines its offset within a band."""
        vectors = SparseVectors.of(terms, weights)
        band_indices = self.bands.searchsorted(_compute_band_keys(vectors, self.scales))
        positions = (
            arrays.start_offsets(self.room)[band_indices]
            + hashes.to_numpy()[vectors.owners] % self.room[band_indices]
        )
        return arrays.to_list_array(
            vectors.lengths, (positions // self.shard_size).astype(np.int32)
        )

    def directory(self) -> pa.Table:
        first_shards = arrays.start_offsets(self.room) // self.shard_size
        shard_counts = (np.cumsum(self.room) - 1) // self.shard_size + 1 - first_shards
        band_indices = arrays.owners(shard_counts)
        shards = arrays.concat_ranges(first_shards, shard_counts)
        terms = self.bands[band_indices] // BANDS
        block_starts = np.flatnonzero(
            np.diff(terms, prepend=-1) | np.diff(shards, prepend=-1)
        )
        posting_counts = np.add.reduceat(
            -(-self.postings // shard_counts)[band_indices], block_starts
        )
        columns = [
            terms[block_starts],
            shards[block_starts],
            self.impacts[band_indices[block_starts]],
            posting_counts,
            self.scales[terms[block_starts]],
        ]
        return pa.table(columns, ["term", "stored_in", "impact", "postings", "scale"])


def _compute_term_scales(vectors: DataFrame) -> np.ndarray:
    counts = (
        vectors.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    return counts_to_scales(
        np.bincount(counts["term"].to_numpy(), counts["count"].to_numpy())
    )


def _compute_band_keys(vectors: SparseVectors, scales: np.ndarray) -> np.ndarray:
    """Return a band key per entry that sorts by term ascending, then by the movie's mass descending."""
    impact_levels = (
        (BANDS_PER_DOUBLING * np.log2(vectors.masses(scales)))
        .astype(np.int64)
        .clip(0, BANDS - 1)
    )
    return (vectors.terms + 1) * BANDS - 1 - impact_levels[vectors.owners]


def _select_candidate_shards(
    probes: QueryProbes,
    thresholds: np.ndarray,
    directory: ImpactOrderedPostings,
    is_short_list: np.ndarray,
) -> pa.ListArray:
    """Return, for each query, the shards with a block that may exceed its score threshold.

    Posting lists too short to establish a threshold come last.
    """
    probe_thresholds = thresholds[probes.owners]
    starts = directory.starts(probes.terms)
    n_blocks = (
        directory.stops(probes.terms, probe_thresholds / probes.pulls) - starts
    ) * (probes.caps > probe_thresholds)
    order = np.lexsort((is_short_list, probes.owners))
    starts, n_blocks = starts[order], n_blocks[order]
    # The number of blocks per query grows with the catalogue, so expand them for one batch of queries at a time.
    batch_ids = (
        np.bincount(probes.owners, n_blocks, len(thresholds)).cumsum()
        // BLOCK_BATCH_SIZE
    )[probes.owners]
    lengths = np.zeros(len(thresholds), np.int64)
    shard_batches = []
    for batch in np.split(
        np.arange(len(batch_ids)), np.flatnonzero(np.diff(batch_ids)) + 1
    ):
        queries = np.repeat(probes.owners[batch], n_blocks[batch])
        shards = directory.entries[arrays.concat_ranges(starts[batch], n_blocks[batch])]
        unique_indices = np.sort(
            np.unique(queries << 32 | shards, return_index=True)[1]
        )
        lengths += np.bincount(queries[unique_indices], minlength=len(thresholds))
        shard_batches.append(shards[unique_indices].astype(np.int32))
    return arrays.to_list_array(lengths, np.concatenate(shard_batches))
