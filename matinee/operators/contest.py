"""Per-task state of a top-n search: the queries, the candidate members, and each query's best matches so far."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matinee.functions import arrays
from matinee.functions.ranking import SCORE_SCALE, TIE_MARGIN
from matinee.operators.tiles import Columns

# Ties do not raise the score thresholds, so pending matches are pruned whenever their count exceeds this limit.
MAX_PENDING_MATCHES = 1 << 19
# Later searches yield few matches, so these are buffered until they exceed this fraction of the merged results.
MERGE_FRACTION = 1 / 8


class TileTopK:
    """Tracks the top matches of a tile's ``queries`` among its ``members`` (sorted by id). Both are indexed by position.

    Attributes:
        floors: the score threshold that a match must exceed, per query. It rises as matches are added, so a search
            that re-reads it between steps can prune progressively more.
        usual_depth: the median number of matches requested per query.
        most_skips: the maximum number of members excluded for any one query.
        n_scored: the number of scores added so far.
    """

    def __init__(self, left: pa.Table, members: pa.Table, n: int):
        self.queries = left.filter(left["item_id"].is_null())
        exclusions = left.filter(left["item_id"].is_valid())
        self.members = members.sort_by("item_id")
        self.n = min(n, members.num_rows)
        self.n_scored = 0
        self.floors = self.per_query("floor", -np.inf).copy()

        self._query_ids, self._item_ids = (
            self.queries["query_id"].to_numpy(),
            self.members["item_id"].to_numpy(),
        )
        query_idx = arrays.lookup_positions(
            self._query_ids, exclusions["query_id"].to_numpy()
        )
        member_idx = arrays.lookup_positions(
            self._item_ids, exclusions["item_id"].to_numpy()
        )
        pair_keys = self._pairs(query_idx, member_idx)[
            (query_idx >= 0) & (member_idx >= 0)
        ]
        self.most_skips = np.bincount(pair_keys // members.num_rows).max(initial=0)
        self._skipped = np.append(np.sort(pair_keys), np.iinfo(np.int64).max)
        depths = self.per_query("depth", n).clip(max=self.n)
        self.usual_depth = int(np.median(depths))
        # Fill the slots beyond a query's depth with +inf so that no match can take them.
        self._leading = np.where(np.arange(self.n) < depths[:, None], -np.inf, np.inf)
        self._waiting = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
        self._n_waiting = 0

    def per_query(self, column: str, default: float) -> np.ndarray:
        """Return a column of the queries, or an array of ``default`` if the column is missing."""
        return _column_or_default(self.queries, column, default)

    def enter(
        self, queries: np.ndarray, members: np.ndarray, scores: np.ndarray
    ) -> None:
        """Add scores for query-member pairs that have not been added before."""
        self.n_scored += len(scores)
        candidates = np.flatnonzero(scores > self.floors[queries])
        candidates = candidates[np.argsort(queries[candidates], kind="stable")]
        self._admit(queries[candidates], members[candidates], scores[candidates])

    def enter_block(
        self, queries: np.ndarray, members: np.ndarray, scores: np.ndarray
    ) -> None:
        """Add a score matrix of queries (rows) by members (columns), for pairs that have not been added before."""
        self.n_scored += scores.size
        rows, columns = np.divmod(
            np.flatnonzero(scores > self.floors[queries, None]), len(members)
        )
        self._admit(queries[rows], members[columns], scores[rows, columns])

    def winners(self) -> Columns:
        """Return the top ``n`` matches for each query."""
        queries, members, scores = self._best()
        return {
            "query_id": self._query_ids[queries],
            "item_id": self._item_ids[members],
            "score": scores,
        }

    def _pairs(self, queries: np.ndarray, members: np.ndarray) -> np.ndarray:
        return queries * len(self._item_ids) + members

    def _admit(
        self, queries: np.ndarray, members: np.ndarray, scores: np.ndarray
    ) -> None:
        pair_keys = self._pairs(queries, members)
        allowed = np.flatnonzero(
            self._skipped[self._skipped.searchsorted(pair_keys)] != pair_keys
        )
        if len(allowed):
            self._raise_floors(queries[allowed], scores[allowed])
            accepted = allowed[scores[allowed] > self.floors[queries[allowed]]]
            self._waiting.append(
                (queries[accepted], members[accepted], scores[accepted])
            )
            self._n_waiting += len(accepted)
        if self._n_waiting > MAX_PENDING_MATCHES:
            self._waiting, self._n_waiting = [self._best()], 0

    def _raise_floors(self, queries: np.ndarray, scores: np.ndarray) -> None:
        """Raise the thresholds. Any ``n`` scores give a valid one, so skewed queries use only a subset of their new scores."""
        starts = np.flatnonzero(np.diff(queries, prepend=-1))
        counts = np.minimum(
            np.diff(starts, append=len(queries)),
            4 * len(queries) // len(starts) + self.n,
        )
        query_idx, width = queries[starts], counts.max()
        buffer = np.full((len(query_idx), width + self.n), -np.inf)
        buffer[:, width:] = self._leading[query_idx]
        buffer[:, :width][np.arange(width) < counts[:, None]] = scores[
            arrays.concat_ranges(starts, counts)
        ]
        buffer.partition(width, axis=1)
        self._leading[query_idx] = buffer[:, width:]
        self.floors[query_idx] = np.maximum(
            self.floors[query_idx], np.nextafter(buffer[:, width] - TIE_MARGIN, -np.inf)
        )

    def _best(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        queries, members, scores = map(np.concatenate, zip(*self._waiting))
        order = np.flatnonzero(scores > self.floors[queries])
        order = order[
            np.lexsort((members[order], -np.rint(scores[order] * SCORE_SCALE)))
        ]
        order = order[arrays.first_n_per_group(queries[order], self.n)]
        return queries[order], members[order], scores[order]


class TopKAccumulator:
    """Accumulates each query's top matches across searches, carrying the score thresholds from one to the next."""

    def __init__(self, left: pa.Table, n: int):
        self._queries = left.filter(left["item_id"].is_null())
        self._n = n
        self._skips = left.select(["query_id", "item_id"]).filter(
            left["item_id"].is_valid()
        )
        self._ids = self._queries["query_id"].to_numpy()
        self._floors = _column_or_default(self._queries, "floor", -np.inf).copy()
        self._depths = _column_or_default(self._queries, "depth", n).clip(max=n)
        self._best = (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
        self._new = []

    def contest_with(self, members: pa.Table) -> TileTopK | None:
        """Create a ``TileTopK`` for one bucket's ``members`` and the queries that probe it, or None if no query does."""
        queries = self._queries
        query_idx = np.arange(len(self._ids))
        if "buckets" in queries.column_names:
            matches_bucket = (
                arrays.flat(queries["buckets"]) == members["bucket"][0].as_py()
            )
            query_idx = arrays.owners(arrays.list_lengths(queries["buckets"]))[
                matches_bucket
            ]
        if not len(query_idx):
            return None
        bucket_queries = queries.select(
            [name for name in queries.column_names if name not in ("buckets", "floor")]
        )
        bucket_queries = bucket_queries.take(query_idx).append_column(
            "floor", pa.array(self._floors[query_idx])
        )
        exclusions = self._skips.filter(
            pc.is_in(self._skips["item_id"], members["item_id"].combine_chunks())
        )
        return TileTopK(
            pa.concat_tables([bucket_queries, exclusions], promote_options="default"),
            members,
            self._n,
        )

    def record(self, matches: Columns) -> None:
        """Add the top ``matches`` of one search. Matches returned by several searches are deduplicated."""
        self._new.append(
            (
                arrays.lookup_positions(self._ids, matches["query_id"]),
                matches["item_id"],
                matches["score"],
            )
        )
        if sum(len(scores) for *_, scores in self._new) > MERGE_FRACTION * len(
            self._best[0]
        ):
            self._merge()

    def winners(self) -> Columns:
        if self._new:
            self._merge()
        queries, items, scores = self._best
        return {"query_id": self._ids[queries], "item_id": items, "score": scores}

    def _merge(self) -> None:
        queries, items, scores = map(np.concatenate, zip(self._best, *self._new))
        _, order = np.unique(
            arrays.factorize_ids(items)[1] * len(self._ids) + queries, return_index=True
        )
        order = order[np.argsort(-np.rint(scores[order] * SCORE_SCALE), kind="stable")]
        order = order[arrays.first_n_per_group(queries[order], self._n)]
        lengths = np.bincount(queries[order], minlength=len(self._ids))
        starts = arrays.start_offsets(lengths)
        is_full = (lengths >= self._depths) & (self._depths > 0)
        cutoffs = scores[order[(starts + self._depths - 1)[is_full]]]
        self._floors[is_full] = np.maximum(
            self._floors[is_full], np.nextafter(cutoffs - TIE_MARGIN, -np.inf)
        )
        self._best, self._new = (queries[order], items[order], scores[order]), []


def _column_or_default(table: pa.Table, column: str, default: float) -> np.ndarray:
    return (
        table[column].to_numpy()
        if column in table.column_names
        else np.full(table.num_rows, default)
    )
