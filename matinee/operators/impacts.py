"""Top-k search over a tile of sparse, non-negative vectors using impact-ordered posting lists and dynamic pruning.

Each term has a positive *scale* s. A vector's *mass* is the sum of its weights times s (a weighted L1 norm), and its
*ratio* for a term is its weight divided by s. By Hölder's inequality, a dot product is at most one vector's mass times
the other's highest ratio on a shared term. Frequent terms get large scales, so their long lists are usually pruned.

The bound works best with the mass of the side that has fewer terms. Either way, each posting has an *impact* and each
query has a multiplier (``pulls``) for that list, and every match is on some list where impact times multiplier is at
least its score. Lists are sorted by impact and read in blocks until a block's maximum is too low (Ding and Suel, 2011).
As in MaxScore (Turtle and Flood, 1995), a query also skips its remaining terms once they alone cannot reach its score
threshold (``floors``).

Gathering the terms of one pair costs far more than one cell of a matrix product. Lists needed by many queries are
therefore prefiltered for all of them at once in single precision, and only pairs that could beat a threshold are scored
exactly. When members have more terms than queries, a large tile is prefiltered as a whole, reading only query terms.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from matinee.functions import arrays
from matinee.operators.contest import TileTopK

# Postings per requested result in a query's first block. The block size then doubles, up to the per-step limit.
FIRST_BLOCK = 4
PAIR_BATCH_SIZE = 1 << 16
# Size limits for a chunk of queries: its bitmap of visited members and its dense query matrix.
BITMAP_BITS, DENSE_CELLS = 1 << 28, 1 << 22
# Steps each query runs independently to establish a threshold before the shared scan of hot lists.
FIRST_STEPS = 3
# A posting list is hot if at least this many queries need at least this many pairs from it in total.
BUSY_READERS, BUSY_PAIRS = 8, 1 << 14
# For prefiltering hot lists: block size increment, maximum block size, and blocks between threshold updates.
BLOCK_STEP = 64
LARGEST_BLOCK = 384
BLOCKS_AT_ONCE = 4
# For prefiltering a whole tile of long member vectors: minimum number of pairs, and members per chunk.
WHOLE_TILE_PAIRS, MEMBERS_AT_ONCE = 1 << 21, 1024


@dataclass(frozen=True)
class SparseVectors:
    """Sparse vectors in COO format: each vector's entry count, and each entry's row (``owners``), term and weight."""

    lengths: np.ndarray
    owners: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(
        cls, terms: pa.Array | pa.ChunkedArray, weights: pa.Array | pa.ChunkedArray
    ) -> SparseVectors:
        lengths = arrays.list_lengths(terms).astype(np.intp)
        return cls(
            lengths,
            arrays.owners(lengths),
            arrays.flat(terms).astype(np.intp),
            arrays.flat(weights),
        )

    def masses(self, scales: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.owners,
            self.weights * scales.take(self.terms, mode="clip"),
            len(self.lengths),
        )

    def ratios(self, scales: np.ndarray) -> np.ndarray:
        return self.weights / scales.take(self.terms, mode="clip")

    @cached_property
    def starts(self) -> np.ndarray:
        return arrays.start_offsets(self.lengths)

    def spelled_out(self, chunk: slice, n_terms: int) -> np.ndarray:
        """Convert a slice of the vectors to a dense matrix with one row per vector."""
        entries = slice(*self.owners.searchsorted([chunk.start, chunk.stop]))
        dense = np.zeros((chunk.stop - chunk.start, n_terms))
        dense[self.owners[entries] - chunk.start, self.terms[entries]] = self.weights[
            entries
        ]
        return dense

    def as_columns(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the terms present in the vectors at ``indices`` and the corresponding float32 term-by-vector matrix."""
        lengths = self.lengths[indices]
        entries = arrays.concat_ranges(self.starts[indices], lengths)
        is_present = np.bincount(self.terms[entries]) > 0
        term_to_row = np.cumsum(is_present) - 1
        columns = np.zeros((term_to_row[-1] + 1, len(indices)), np.float32)
        columns[term_to_row[self.terms[entries]], arrays.owners(lengths)] = (
            self.weights[entries]
        )
        return np.flatnonzero(is_present), columns

    def products(
        self, indices: np.ndarray, dense: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Compute the dot product of each vector ``indices[i]`` with ``dense[rows[i]]``. Vectors must be non-empty."""
        products = np.empty(len(indices))
        lengths = self.lengths[indices]
        offsets = rows * dense.shape[1]
        for part in arrays.chunk_slices(
            len(indices),
            arrays.CACHE_ELEMENTS * len(indices) // max(2 * lengths.sum(), 1),
        ):
            entries = arrays.concat_ranges(self.starts[indices[part]], lengths[part])
            values = dense.take(
                np.repeat(offsets[part], lengths[part]) + self.terms.take(entries)
            )
            products[part] = np.add.reduceat(
                values * self.weights.take(entries), arrays.start_offsets(lengths[part])
            )
        return products


@dataclass(frozen=True)
class QueryProbes:
    """Each query's posting lists in scan order. ``caps`` bounds the score of any match first found on a list."""

    owners: np.ndarray
    terms: np.ndarray
    pulls: np.ndarray
    caps: np.ndarray

    @classmethod
    def by_ratio(
        cls, queries: SparseVectors, scales: np.ndarray, optimism: np.ndarray
    ) -> QueryProbes:
        """Build probes for lists of unit vectors whose impacts are masses. ``optimism`` scales each query's bounds."""
        ratios = queries.ratios(scales)
        query_idx = queries.owners
        order = np.lexsort((-ratios, query_idx))
        suffix_sq_norms = np.empty(len(order))
        for _, entries in arrays.batch_by_length(
            arrays.start_offsets(queries.lengths), queries.lengths, 1
        ):
            suffix_sq_norms[entries[:, ::-1]] = np.square(
                queries.weights[order[entries[:, ::-1]]]
            ).cumsum(axis=1)
        return cls(
            query_idx,
            queries.terms[order],
            optimism[query_idx] * ratios[order],
            optimism[query_idx] * np.sqrt(suffix_sq_norms),
        )

    @classmethod
    def by_mass(cls, queries: SparseVectors, scales: np.ndarray) -> QueryProbes:
        """Build probes for lists whose impacts are ratios."""
        query_idx = queries.owners
        order = np.lexsort((-queries.ratios(scales), queries.owners))
        return cls(
            query_idx,
            queries.terms[order],
            queries.masses(scales)[query_idx],
            np.full(len(query_idx), np.inf),
        )

    def of_queries(self, chunk: slice) -> QueryProbes:
        """Return the probes for a slice of the queries, reindexing those queries from 0."""
        span = slice(*self.owners.searchsorted([chunk.start, chunk.stop]))
        return QueryProbes(
            self.owners[span] - chunk.start,
            self.terms[span],
            self.pulls[span],
            self.caps[span],
        )


class ImpactOrderedPostings:
    """Posting lists of ``entries`` (vector indices), grouped by term and sorted by descending impact."""

    def __init__(self, terms: np.ndarray, impacts: np.ndarray, entries: np.ndarray):
        order = np.lexsort((-impacts, terms))
        self.terms = terms[order]
        self.impacts = impacts[order]
        self.entries = entries[order]
        # Complex numbers work as a composite sort key because NumPy compares the real part first.
        self._keys = self.terms - 1j * self.impacts

    def starts(self, terms: np.ndarray) -> np.ndarray:
        return self.terms.searchsorted(terms)

    def stops(self, terms: np.ndarray, min_impacts: np.ndarray) -> np.ndarray:
        """Return the exclusive end offset of each term's postings with an impact of at least ``min_impacts``."""
        return self._keys.searchsorted(terms - 1j * min_impacts, "right")


def counts_to_scales(counts: np.ndarray) -> np.ndarray:
    """Convert document frequencies to term scales, appending a default scale for out-of-range terms."""
    return np.sqrt(np.append(counts, 0) + 1.0)


def scales_to_counts(scales: np.ndarray) -> np.ndarray:
    """Convert term scales back to document frequencies."""
    return np.rint(np.square(scales)) - 1


def search_listed(contest: TileTopK, scales: np.ndarray) -> None:
    """Search one ``shard`` of a term index, indexing each member only under terms whose ``shards`` entry matches."""
    queries, members = (
        SparseVectors.of(side["terms"], side["weights"])
        for side in (contest.queries, contest.members)
    )
    in_shard = (
        arrays.flat(contest.members["shards"]) == contest.members["shard"][0].as_py()
    )
    member_idx = members.owners[in_shard]
    lists = ImpactOrderedPostings(
        members.terms[in_shard], members.masses(scales)[member_idx], member_idx
    )
    _traverse_postings(
        contest,
        queries,
        members,
        QueryProbes.by_ratio(queries, scales, contest.per_query("optimism", 1.0)),
        lists,
    )


def search_longer_vectors(contest: TileTopK) -> None:
    """Search members that have many more terms than the queries, such as taste profiles queried by movie."""
    queries, members = (
        SparseVectors.of(side["terms"], side["weights"])
        for side in (contest.queries, contest.members)
    )
    if len(queries.lengths) * len(members.lengths) >= WHOLE_TILE_PAIRS:
        _screen_candidates(contest, queries, members)
    else:
        scales = counts_to_scales(np.bincount(members.terms))
        lists = ImpactOrderedPostings(
            members.terms, members.ratios(scales), members.owners
        )
        _traverse_postings(
            contest, queries, members, QueryProbes.by_mass(queries, scales), lists
        )


def _screen_candidates(
    contest: TileTopK, queries: SparseVectors, members: SparseVectors
) -> None:
    """Score all top-k candidate pairs. Members are densified in chunks, so each pair reads only its query's terms."""
    n_terms = members.terms.max(initial=queries.terms.max(initial=0)) + 1
    width = max(1, min(MEMBERS_AT_ONCE, DENSE_CELLS // n_terms))
    # Single precision halves a batch's memory use, and its products need no additional memory.
    queries_f32 = arrays.SparseRows(
        queries.lengths,
        queries.terms,
        queries.weights.astype(np.float32),
        max(1, width // 4),
    )
    # All products are non-negative, so this bounds the relative rounding error of their sum.
    rel_error = (queries.lengths.max() + 4) * np.finfo(np.float32).eps
    for chunk in arrays.chunk_slices(len(members.lengths), width):
        dense = members.spelled_out(chunk, n_terms)
        candidates = []
        n_candidates = 0
        columns = np.ascontiguousarray(dense.T, np.float32)
        thresholds = (contest.floors * (1 - rel_error)).astype(np.float32)
        for batch in queries_f32.batches:
            rows, terms, weights = batch
            hits = np.flatnonzero(
                (weights @ columns.take(terms, axis=0))[:, 0] >= thresholds[rows, None]
            )
            contest.n_scored += len(rows) * len(dense) - len(hits)
            candidates.append((rows[hits // len(dense)], hits % len(dense)))
            n_candidates += len(hits)
            if n_candidates >= PAIR_BATCH_SIZE or batch is queries_f32.batches[-1]:
                query_idx, member_idx = map(np.concatenate, zip(*candidates))
                contest.enter(
                    query_idx,
                    member_idx + chunk.start,
                    queries.products(query_idx, dense, member_idx),
                )
                candidates, n_candidates = [], 0


def _traverse_postings(
    contest: TileTopK,
    queries: SparseVectors,
    members: SparseVectors,
    probes: QueryProbes,
    lists: ImpactOrderedPostings,
) -> None:
    """Scan the posting lists and score all top-k candidate pairs. Thresholds must be non-negative."""
    n_queries = len(queries.lengths)
    n_terms = members.terms.max(initial=queries.terms.max(initial=0)) + 1
    n_chunks = -(
        -n_queries
        // max(1, min(BITMAP_BITS // len(members.lengths), DENSE_CELLS // n_terms))
    )
    for chunk in arrays.chunk_slices(n_queries, -(-n_queries // n_chunks)):
        cursors = _PostingCursors(
            contest, chunk, queries.spelled_out(chunk, n_terms), members, probes, lists
        )
        cursors.read_alone(FIRST_STEPS)
        cursors.read_busy_lists()
        cursors.read_alone()
        # The dense matrix and bitmap dominate memory use, so free them before allocating the next chunk.
        del cursors


class _PostingCursors:
    """Posting list scan state for a ``chunk`` of queries, given as ``dense`` rows. Each probe has its own cursor."""

    def __init__(
        self,
        contest: TileTopK,
        chunk: slice,
        dense: np.ndarray,
        members: SparseVectors,
        probes: QueryProbes,
        lists: ImpactOrderedPostings,
    ):
        self.contest = contest
        self.first = chunk.start
        self.floors = contest.floors[chunk]
        self.dense = dense
        self.members = members
        self.probes = probes.of_queries(chunk)
        self.lists = lists
        self.cursors, self.ends = lists.starts(self.probes.terms), lists.starts(
            self.probes.terms + 1
        )
        self.pending = np.arange(len(self.cursors))
        self.block = FIRST_BLOCK * contest.usual_depth
        self.met = np.zeros(len(dense) * len(members.lengths) // 8 + 1, np.uint8)

    def read_alone(self, n_steps: int | None = None) -> None:
        """Advance each query independently, reading one block per step from its first unpruned list."""
        for _ in itertools.islice(itertools.count(), n_steps):
            self.pending = self._promising(self.pending)
            if not len(self.pending):
                break
            active = self.pending[
                np.diff(self.probes.owners[self.pending], prepend=-1) > 0
            ]
            read_sizes = self._unread(active).clip(1, self.block)
            for part in arrays.chunk_slices(
                len(active), PAIR_BATCH_SIZE // read_sizes.max()
            ):
                probe_idx = active[part]
                lengths = read_sizes[part]
                member_idx = self.lists.entries[
                    arrays.concat_ranges(self.cursors[probe_idx], lengths)
                ]
                self._score(
                    np.repeat(self.probes.owners[probe_idx], lengths), member_idx
                )
                self.cursors[probe_idx] += lengths
            self.block = min(
                2 * self.block,
                max(self.block, LARGEST_BLOCK, PAIR_BATCH_SIZE // len(active)),
            )

    def read_busy_lists(self) -> None:
        """Prefilter each hot list for all its queries, highest mean bound first to raise the most thresholds early."""
        pending = self._promising(self.pending)
        queries_f32 = self.dense.astype(np.float32)
        pending = pending[np.argsort(self.probes.terms[pending], kind="stable")]
        _, starts, counts = np.unique(
            self.probes.terms[pending], return_index=True, return_counts=True
        )
        order = np.argsort(
            -np.bincount(arrays.owners(counts), self._bounds(pending)) / counts
        )
        for i in order[counts[order] >= BUSY_READERS]:
            active = self._promising(pending[starts[i] : starts[i] + counts[i]])
            if self._unread(active).sum() >= BUSY_PAIRS:
                blocks = self._screened(active, queries_f32)
                while batch := list(itertools.islice(blocks, BLOCKS_AT_ONCE)):
                    self._score(*map(np.concatenate, zip(*batch)))

    def _screened(
        self, active: np.ndarray, queries_f32: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield pairs that could beat a threshold, block by block, while enough of a list's probes remain active."""
        # All products are non-negative, so this bounds the relative rounding error of their sum.
        rel_error = (queries_f32.shape[1] + 4) * np.finfo(np.float32).eps
        block_size = 0
        while len(active := self._promising(active)) >= BUSY_READERS:
            start = self.cursors[active].min()
            rows = self.probes.owners[active]
            block_size = min(block_size + BLOCK_STEP, LARGEST_BLOCK)
            stop = min(start + block_size, self.ends[active[0]])
            member_idx = self.lists.entries[start:stop]
            terms, columns = self.members.as_columns(member_idx)
            thresholds = (self.floors[rows, None] * (1 - rel_error)).astype(np.float32)
            hits = np.flatnonzero(
                queries_f32.take(rows, axis=0).take(terms, axis=1) @ columns
                >= thresholds
            )
            self.contest.n_scored += len(rows) * len(member_idx) - len(hits)
            self.cursors[active] = np.maximum(self.cursors[active], stop)
            # Yield in batches: with low thresholds nearly all pairs pass, each using 20x the memory of its matrix cell.
            for batch in np.array_split(hits, len(hits) // PAIR_BATCH_SIZE + 1):
                yield rows[batch // len(member_idx)], member_idx[
                    batch % len(member_idx)
                ]

    def _bounds(self, probes: np.ndarray) -> np.ndarray:
        """Return, for each unfinished probe, an upper bound on the score of a match that only it could still find."""
        impact_bounds = (
            self.probes.pulls[probes] * self.lists.impacts[self.cursors[probes]]
        )
        return np.minimum(impact_bounds, self.probes.caps[probes])

    def _promising(self, probes: np.ndarray) -> np.ndarray:
        probes = probes[self.cursors[probes] < self.ends[probes]]
        return probes[self._bounds(probes) > self.floors[self.probes.owners[probes]]]

    def _unread(self, probes: np.ndarray) -> np.ndarray:
        """Return the number of postings each probe has left to read at its current threshold."""
        min_impacts = (
            self.floors[self.probes.owners[probes]] / self.probes.pulls[probes]
        )
        return (
            self.lists.stops(self.probes.terms[probes], min_impacts)
            - self.cursors[probes]
        )

    def _score(self, rows: np.ndarray, member_idx: np.ndarray) -> None:
        """Score the pairs not already visited on another list and update the top k. Input pairs must be distinct."""
        pair_ids = rows * len(self.members.lengths) + member_idx
        byte_idx = pair_ids >> 3
        bit_masks = (1 << (pair_ids & 7)).astype(np.uint8)
        unvisited = np.flatnonzero(self.met[byte_idx] & bit_masks == 0)
        np.add.at(self.met, byte_idx[unvisited], bit_masks[unvisited])
        rows = rows[unvisited]
        member_idx = member_idx[unvisited]
        self.contest.enter(
            rows + self.first,
            member_idx,
            self.members.products(member_idx, self.dense, rows),
        )
