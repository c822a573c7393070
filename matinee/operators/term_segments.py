"""Incremental index updates, for searching a changed catalogue without a full rebuild.

As in a log-structured search index, the stored shards are immutable. New or updated movies are masked in them and
added to a small delta segment. Masking only removes postings, so the directory's bounds remain valid and results stay
exact. Once the delta segment exceeds its size limit, both segments are compacted into new shards.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from matinee.operators.term_index import TermIndex, TermShards
from matinee.runtime import counted, run_in_parallel

# The delta segment is reindexed for every batch of updates, so it is limited to this fraction of the catalogue.
MAX_PENDING_FRACTION = 1 / 8


@dataclass(frozen=True)
class SegmentedIndex:
    """A catalogue's current text ``vectors``, with ``shards`` built from an earlier snapshot.

    Attributes:
        pending: the ``item_id`` of every movie upserted since that snapshot, or None if the shards are up to date.
    """

    vectors: DataFrame
    shards: TermShards
    pending: DataFrame | None = None

    @classmethod
    def of(cls, vectors: DataFrame, depth: int) -> SegmentedIndex:
        """Index all ``vectors`` in a single segment that supports up to ``depth`` results per query."""
        return cls(vectors, TermIndex(vectors).shards(depth))

    def updated(self, updates: DataFrame, depth: int) -> SegmentedIndex:
        """Return the index after upserting ``updates``, which must contain one vector per movie."""
        vectors = self.vectors.join(updates, "item_id", "left_anti").unionByName(
            updates
        )
        updated_ids = updates.select("item_id")
        pending = (
            updated_ids
            if self.pending is None
            else updated_ids.union(self.pending).distinct()
        )
        jobs = [partial(counted, df) for df in (vectors, pending)]
        (vectors, n_movies), (pending, n_pending) = run_in_parallel(
            updates.sparkSession, jobs
        )
        if n_pending > MAX_PENDING_FRACTION * n_movies:
            return self.of(vectors, depth)
        return SegmentedIndex(vectors, self.shards, pending)

    def search(self, queries: DataFrame, n: int) -> DataFrame:
        """Run ``TermIndex.search`` on the base and delta segments and union the results."""
        if self.pending is None:
            return TermIndex(self.vectors, self.shards).search(queries, n)
        base_vectors, delta_vectors = (
            self.vectors.join(self.pending, "item_id", how)
            for how in ("left_anti", "left_semi")
        )
        segments = TermIndex(
            base_vectors, self.shards.without(self.pending)
        ), TermIndex(delta_vectors)
        base_matches, delta_matches = run_in_parallel(
            queries.sparkSession,
            [partial(segment.search, queries, n) for segment in segments],
        )
        return base_matches.union(delta_matches)
