"""Predict ratings from the weighted votes of nearest neighbours within one tile of an inverted index."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from matinee.functions import arrays
from matinee.functions.ranking import SCORE_SCALE, TIE_MARGIN
from matinee.functions.scale import MAX_RATING, MIN_RATING
from matinee.operators.hub_votes import Panels, group_by_direction
from matinee.operators.overlaps import MISSING_LIST, IndexTile, QueryVector
from matinee.operators.tiles import Columns

# A query whose neighbours hold at most this fraction of a shard's ratings scans only those ratings. Other queries are
# scored in batches by a matrix product, with the batch size reduced if the similarity matrix would be too large.
SPARSE_FRACTION = 0.25
QUERY_BATCH_SIZE = 128
MAX_SIMILARITIES = 1 << 23
VOTE_BATCH_SIZE = 1 << 16
# If a vector has ratings for more than this fraction of a shard's features, its votes are looked up instead of scanned.
FREQUENT_FRACTION = 0.25
# Sentinel score below the rating scale, for pairs that must not be returned.
EXCLUDED = 0.0

# For each feature, the sum of the weighted votes and the sum of their weights.
VoteSums = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class HubCandidates:
    """Vectors that can be a query's nearest neighbours through hubs alone. ``hub_ratings`` has one row per hub."""

    ids: np.ndarray
    norms: np.ndarray
    mean_ratings: np.ndarray
    hub_ratings: np.ndarray

    def similarity(self, query: QueryVector, min_common: int) -> np.ndarray:
        """Compute the equivalent of ``IndexTile.hub_similarity`` for these candidates."""
        dot_products = query.hub_ratings @ self.hub_ratings
        if min_common > 1:
            dot_products *= (
                np.sign(query.hub_ratings) @ np.sign(self.hub_ratings) >= min_common
            )
        return np.minimum(dot_products / (query.norm * self.norms), 1.0) * (
            self.ids != query.id
        )


def asked_pairs(
    tile: IndexTile, k_values: Sequence[int], between_users: bool
) -> Iterator[Columns]:
    """Yield the requested predictions for each ``k``. Cost scales with the requested features' posting list lengths."""
    for query, pair_indices, _, weights, votes in _iter_neighbor_votes(
        tile, between_users
    ):
        for k in k_values:
            top_k = arrays.first_n_per_group(pair_indices, k)
            vote_sums = _sum_weighted_votes(
                pair_indices[top_k], weights[top_k], votes[top_k], len(query.asked)
            )
            scores = _estimates(vote_sums, query, between_users)
            constant_columns = {
                "id": np.full(len(scores), query.id),
                "k": np.full(len(scores), k),
            }
            yield constant_columns | {
                "feature": tile.features[query.asked],
                "score": scores,
            }


def asked_voters(tile: IndexTile, k: int, between_users: bool) -> Iterator[Columns]:
    """Yield the ``k`` nearest voters per requested prediction, for a tile with only some of a query's neighbours."""
    for query, pair_indices, voters, weights, votes in _iter_neighbor_votes(
        tile, between_users
    ):
        top_k = arrays.first_n_per_group(pair_indices, k)
        yield {
            "id": np.full(len(top_k), query.id),
            "feature": tile.features[query.asked[pair_indices[top_k]]],
            "neighbor_id": tile.ids[voters[top_k]],
            "similarity": weights[top_k],
            "vote": votes[top_k],
        }


def best_pairs(
    tile: IndexTile, k: int, between_users: bool, exclude_seen: bool
) -> Iterator[Columns]:
    """Return each user's top ``depth`` predictions, scoring the tile's queries on the features in ``tile.marks``.

    The depth comes from ``tile.requests`` if users are the queries, and from ``tile.marks`` if they are the features.
    """
    if tile.marks is None:
        return iter(())
    shard = FeatureShard(tile, k, between_users, exclude_seen)
    requests = tile.requests
    # The shard has its own reordered copy of the votes, so release the tile's reference.
    rating_entries, tile.marks = tile.marks, None
    if between_users:
        ids, first_indices = np.unique(requests["id"].to_numpy(), return_index=True)
        return shard.best_features(
            dict(zip(ids, requests["depth"].to_numpy()[first_indices].tolist()))
        )
    _, first_indices = np.unique(rating_entries.named, return_index=True)
    return shard.best_queries(
        rating_entries.depths[first_indices].astype(np.int64),
        rating_entries.bars[first_indices],
    )


def hub_voters(tile: IndexTile, k: int) -> Iterator[Columns]:
    """For each requested hub, yield the ``k`` nearest vectors with a rating for it in the query's own posting lists."""
    for query in tile.queries:
        overlaps = tile.overlaps(query)
        nearest_first = np.argsort(
            arrays.encode_sort_keys(overlaps.similarity, overlaps.neighbors)
        )
        has_rating = (
            tile.hub_ratings[
                np.ix_(query.asked_hubs, overlaps.neighbors[nearest_first])
            ]
            > 0
        )
        hub_indices, ranks = np.nonzero(has_rating & (has_rating.cumsum(axis=1) <= k))
        yield {
            "id": np.full(len(hub_indices), query.id),
            "feature": tile.hubs[query.asked_hubs[hub_indices]],
            "neighbor_id": tile.ids[overlaps.neighbors[nearest_first[ranks]]],
            "similarity": overlaps.similarity[nearest_first[ranks]],
        }


def asked_hubs(
    tile: IndexTile,
    contenders: HubCandidates,
    k_values: Sequence[int],
    between_users: bool,
) -> Iterator[Columns]:
    """Like ``asked_pairs``, but for hubs, taking neighbours from the query's posting lists and from ``contenders``."""
    candidate_positions = arrays.lookup_positions(tile.ids, contenders.ids)
    has_overlap = np.zeros(len(tile.ids) + 1, bool)
    k_values, max_k, rows = np.array(k_values), max(k_values), []
    for query in tile.queries:
        overlaps = tile.overlaps(query)
        hub_similarity = contenders.similarity(query, tile.min_common)
        has_overlap[overlaps.neighbors] = True
        hub_similarity[has_overlap[candidate_positions]] = 0
        has_overlap[overlaps.neighbors] = False
        for hub in query.asked_hubs:
            rated_indices = np.flatnonzero(
                tile.hub_ratings[hub].take(overlaps.neighbors)
            )
            nearest = rated_indices[
                arrays.best(
                    overlaps.similarity[rated_indices],
                    overlaps.neighbors[rated_indices],
                    max_k,
                )
            ]
            overlap_neighbors = overlaps.neighbors[nearest]
            hub_neighbors = np.flatnonzero(hub_similarity * contenders.hub_ratings[hub])
            weights = np.append(
                overlaps.similarity[nearest], hub_similarity[hub_neighbors]
            )
            votes = np.append(
                tile.hub_ratings[hub, overlap_neighbors],
                contenders.hub_ratings[hub, hub_neighbors],
            )
            votes -= between_users * np.append(
                tile.mean_ratings[overlap_neighbors],
                contenders.mean_ratings[hub_neighbors],
            )
            order = np.lexsort(
                (
                    np.append(
                        tile.ids[overlap_neighbors], contenders.ids[hub_neighbors]
                    ),
                    -np.rint(weights * SCORE_SCALE),
                )
            )
            effective_k = k_values.clip(max=len(order))
            vote_sums = tuple(
                np.append(0.0, values[order].cumsum())[effective_k]
                for values in (weights * votes, weights)
            )
            rows.append(
                (query.id, tile.hubs[hub], _estimates(vote_sums, query, between_users))
            )
    if rows:
        ids, hubs, scores = zip(*rows)
        pairs = {
            "id": np.repeat(ids, len(k_values)),
            "feature": np.repeat(hubs, len(k_values)),
        }
        yield pairs | {
            "k": np.tile(k_values, len(rows)),
            "score": np.concatenate(scores),
        }


class FeatureShard:
    """The sorted, distinct ``features`` in ``tile.marks``, against which all of the tile's queries are scored."""

    def __init__(
        self, tile: IndexTile, k: int, between_users: bool, exclude_seen: bool
    ):
        self.tile = tile
        self.features = np.unique(tile.marks.named)
        self.k = k
        self.between_users = between_users
        self.exclude_seen = exclude_seen
        self.column_of = np.append(
            arrays.lookup_positions(self.features, tile.features), MISSING_LIST
        )
        rating_entries = tile.marks
        columns = arrays.lookup_positions(self.features, tile.marks.named)
        self.n_votes = np.bincount(rating_entries.voters, minlength=len(tile.ids))
        self.first_vote = arrays.start_offsets(self.n_votes)
        self.voters = np.repeat(np.arange(len(tile.ids), dtype=np.int32), self.n_votes)
        self.columns, self.votes = np.empty(len(self.voters), np.int32), np.empty(
            len(self.voters)
        )
        # Group votes by voter in batches, because sorting them all at once needs several times their size in memory.
        write_offsets = self.first_vote.copy()
        for chunk in arrays.chunk_slices(len(self.voters), VOTE_BATCH_SIZE):
            order = (
                np.argsort(rating_entries.voters[chunk], kind="stable") + chunk.start
            )
            voters, counts = np.unique(rating_entries.voters[order], return_counts=True)
            positions = arrays.concat_ranges(write_offsets[voters], counts)
            self.columns[positions] = columns[rating_entries.marked[order]]
            self.votes[positions] = (
                rating_entries.ratings[order]
                - between_users * tile.mean_ratings[rating_entries.voters[order]]
            )
            write_offsets[voters] += counts
        self.width = max(
            1,
            min(
                QUERY_BATCH_SIZE,
                MAX_SIMILARITIES // max(len(tile.ids), len(self.features), 1),
            ),
        )

    def best_features(self, depths: Mapping[int, int]) -> Iterator[Columns]:
        """Yield each query's top-scoring features. ``depths`` maps each query id to its result limit."""
        for query, scores in self._scores(self._leading_tallies(depths)):
            top_indices, _ = arrays.top_n_per_column(
                scores[:, None], depths[query.id], np.array([EXCLUDED])
            )
            yield {
                "id": np.full(len(top_indices), query.id),
                "feature": self.features[top_indices],
                "score": scores[top_indices],
            }

    def best_queries(
        self, depths: np.ndarray, thresholds: np.ndarray
    ) -> Iterator[Columns]:
        """Yield each feature's top-scoring queries above its threshold, up to its limit in ``depths``.

        A score is retained only while it outranks the feature's current cutoff.
        """
        ids = np.array([query.id for query in self.tile.queries])
        cutoff_keys = np.zeros(len(self.features), dtype=np.int64)
        buffer, n_buffered, max_results = [], 0, depths.sum()

        def select_top_results() -> list[np.ndarray]:
            columns, keys, scores = map(np.concatenate, zip(*buffer))
            order = np.argsort(keys)
            order = order[arrays.first_n_per_group(columns[order], depths.max())]
            lengths = np.bincount(columns[order], minlength=len(cutoff_keys))
            starts = arrays.start_offsets(lengths)
            is_full = lengths >= depths
            cutoff_keys[is_full] = keys[order[(starts + depths - 1)[is_full]]]
            order = order[arrays.concat_ranges(starts, np.minimum(lengths, depths))]
            return [columns[order], keys[order], scores[order]]

        for query, columns, scores in self._contenders(thresholds):
            above_threshold = np.flatnonzero(scores > thresholds[columns])
            keys = arrays.encode_sort_keys(
                scores[above_threshold], np.searchsorted(ids, query.id)
            )
            within_cutoff = np.flatnonzero(keys < cutoff_keys[columns[above_threshold]])
            buffer.append(
                [
                    columns[above_threshold[within_cutoff]],
                    keys[within_cutoff],
                    scores[above_threshold[within_cutoff]],
                ]
            )
            n_buffered += len(within_cutoff)
            if n_buffered > 2 * max_results:
                buffer, n_buffered = [select_top_results()], 0
        columns, keys, scores = select_top_results()
        yield {
            "id": ids[arrays.decode_positions(keys)],
            "feature": self.features[columns],
            "score": scores,
        }

    def _contenders(
        self, thresholds: np.ndarray
    ) -> Iterator[tuple[QueryVector, np.ndarray, np.ndarray]]:
        """Yield each query with candidate columns and their scores, including every column above its threshold.

        A weighted mean never exceeds its highest vote, so a feature is scored only if a neighbour's vote or the query's
        own mean exceeds the threshold. This avoids scanning all the ratings of a very popular neighbour.
        """
        tile = self.tile
        all_columns = np.arange(len(self.features))
        full_scan_queries = []
        is_high = self.votes > thresholds[self.columns] - TIE_MARGIN
        is_frequent = self.n_votes > FREQUENT_FRACTION * len(thresholds)
        high_columns = self.columns[is_high]
        n_high = np.bincount(self.voters[is_high], minlength=len(tile.ids))
        high_offsets = arrays.start_offsets(n_high)
        scan_lengths = self.n_votes * ~is_frequent
        lookup_rows = np.cumsum(is_frequent) - 1
        threshold_order = np.argsort(thresholds)
        sorted_thresholds = np.sort(thresholds)
        positions = np.full(len(thresholds) + 1, MISSING_LIST, np.int32)
        frequent_entries = np.flatnonzero(is_frequent[self.voters])
        vote_lookup = np.full(
            (is_frequent.sum(), len(thresholds)), MISSING_LIST, np.int32
        )
        vote_lookup[
            lookup_rows[self.voters[frequent_entries]], self.columns[frequent_entries]
        ] = frequent_entries

        for query in tile.queries if thresholds.any() else []:
            neighbors, similarity = tile.nearest_first(query)
            if scan_lengths[neighbors].sum() > SPARSE_FRACTION * len(self.votes):
                full_scan_queries.append(query)
                continue
            fallback_columns = threshold_order[
                : sorted_thresholds.searchsorted(query.mean_rating + TIE_MARGIN)
            ]
            candidates = np.append(
                high_columns[
                    arrays.concat_ranges(high_offsets[neighbors], n_high[neighbors])
                ],
                fallback_columns,
            )
            # Deduplicate without sorting: all occurrences of a column read back the same position, so only one matches.
            positions[candidates] = np.arange(len(candidates))
            if self.exclude_seen:
                positions[self.column_of[query.lists]] = MISSING_LIST
            columns = candidates[positions[candidates] == np.arange(len(candidates))]
            positions[columns] = np.arange(len(columns))

            scanned_entries = arrays.concat_ranges(
                self.first_vote[neighbors], scan_lengths[neighbors]
            )
            matched_indices = np.flatnonzero(
                positions[self.columns[scanned_entries]] != MISSING_LIST
            )
            frequent_ranks = np.flatnonzero(is_frequent[neighbors])
            lookup_entries = vote_lookup[
                np.ix_(lookup_rows[neighbors[frequent_ranks]], columns)
            ]
            ranks = np.append(
                arrays.owners(scan_lengths[neighbors])[matched_indices],
                frequent_ranks.repeat((lookup_entries != MISSING_LIST).sum(axis=1)),
            )
            order = np.argsort(ranks, kind="stable")
            entries = np.append(
                scanned_entries[matched_indices],
                lookup_entries[lookup_entries != MISSING_LIST],
            )[order]
            vote_sums = self._tally_first(
                positions[self.columns[entries]],
                similarity[ranks[order]],
                entries,
                len(columns),
            )
            positions[columns] = MISSING_LIST
            yield query, columns, _estimates(vote_sums, query, self.between_users)

        for query, scores in self._scores(
            self._tallies(full_scan_queries if thresholds.any() else tile.queries)
        ):
            yield query, all_columns, scores

    def _scores(
        self, query_vote_sums: Iterator[tuple[QueryVector, VoteSums]]
    ) -> Iterator[tuple[QueryVector, np.ndarray]]:
        for query, vote_sums in query_vote_sums:
            scores = _estimates(vote_sums, query, self.between_users)
            if self.exclude_seen:
                rated_columns = self.column_of[query.lists]
                scores[rated_columns[rated_columns != MISSING_LIST]] = EXCLUDED
            yield query, scores

    def _leading_tallies(
        self, depths: Mapping[int, int]
    ) -> Iterator[tuple[QueryVector, VoteSums]]:
        """Yield vote sums that are exact for at least each query's top features."""
        groups, ungrouped_queries = group_by_direction(self.tile)
        yield from self._tallies(ungrouped_queries)
        for queries in groups:
            panels = Panels(self, queries)
            yield from (
                (query, panels.tally(query, depths[query.id])) for query in queries
            )

    def _tallies(
        self, queries: Sequence[QueryVector]
    ) -> Iterator[tuple[QueryVector, VoteSums]]:
        batch = []
        for query in queries:
            neighbors, similarity = self.tile.nearest_first(query)
            if self.n_votes[neighbors].sum() <= SPARSE_FRACTION * len(self.votes):
                yield query, self._tally_one(neighbors, similarity)
            else:
                batch.append((query, neighbors, similarity))
            if len(batch) == self.width or (batch and query is queries[-1]):
                batch_queries, *neighborhoods = zip(*batch)
                yield from zip(batch_queries, self._tally_many(*neighborhoods))
                batch = []

    def _tally_one(self, neighbors: np.ndarray, similarity: np.ndarray) -> VoteSums:
        """Aggregate the first ``k`` votes per feature from one query's ``neighbors``, ordered nearest first."""
        entries = arrays.concat_ranges(
            self.first_vote[neighbors], self.n_votes[neighbors]
        )
        columns = self.columns[entries]
        weights = np.repeat(similarity, self.n_votes[neighbors])
        return self._tally_first(columns, weights, entries, len(self.features))

    def _tally_first(
        self,
        columns: np.ndarray,
        weights: np.ndarray,
        entries: np.ndarray,
        n_columns: int,
    ) -> VoteSums:
        """Aggregate the first ``k`` votes per column among those indexed by ``entries``."""
        over_limit = np.flatnonzero((np.bincount(columns) > self.k)[columns])
        weights[
            np.delete(over_limit, arrays.first_n_per_group(columns[over_limit], self.k))
        ] = 0
        return _sum_weighted_votes(columns, weights, self.votes[entries], n_columns)

    def _tally_many(
        self, neighbors: Sequence[np.ndarray], similarities: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Compute vote sums for a batch of queries by scanning all votes, grouped by feature."""
        similarity = np.zeros((len(neighbors), len(self.tile.ids)))
        max_neighbors = max(map(len, neighbors))
        ranks = np.full(
            similarity.shape,
            max_neighbors,
            dtype=np.uint16 if max_neighbors < 2**16 else np.uint32,
        )
        for query_index, (nearest_first, values) in enumerate(
            zip(neighbors, similarities)
        ):
            (
                similarity[query_index, nearest_first],
                ranks[query_index, nearest_first],
            ) = values, np.arange(len(values))
        similarity = similarity.T.copy()
        ranks = ranks.T.copy()

        sums = np.zeros((len(self.features), 2, len(neighbors)))
        for columns, voters, votes_and_ones in self._by_feature:
            weights = similarity.take(voters, axis=0)
            if voters.shape[1] > self.k:
                voter_ranks = ranks.take(voters, axis=0)
                cutoff_ranks = np.sort(voter_ranks.transpose(0, 2, 1).copy())[
                    :, :, self.k
                ].copy()
                weights *= voter_ranks < cutoff_ranks[:, None]
            sums[columns] = votes_and_ones @ weights
        return np.ascontiguousarray(sums.T)

    @cached_property
    def _by_feature(self) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Batches of features with the same voter count: columns, voters, and votes stacked on a row of ones."""
        order = np.argsort(self.columns, kind="stable")
        lengths = np.bincount(self.columns)
        batches = []
        for columns, entries in arrays.batch_by_length(
            arrays.start_offsets(lengths), lengths, self.width
        ):
            votes = self.votes[order[entries]]
            batches.append(
                (
                    columns,
                    self.voters[order[entries]],
                    np.stack([votes, np.ones_like(votes)], axis=1),
                )
            )
        return batches


def _iter_neighbor_votes(
    tile: IndexTile, between_users: bool
) -> Iterator[tuple[QueryVector, *tuple[np.ndarray, ...]]]:
    """Yield each query with the votes on its requested features, nearest voter first.

    The arrays hold each vote's index into ``query.asked``, its voter, its weight and its value.
    """
    similarity = np.zeros(len(tile.ids))
    for query in tile.queries:
        overlaps = tile.overlaps(query)
        pair_indices, voters, ratings = tile.holders(query.asked)
        similarity[overlaps.neighbors] = overlaps.similarity
        weights = np.maximum(similarity[voters], tile.hub_similarity(query, voters))
        similarity[overlaps.neighbors] = 0

        nonzero_indices = np.flatnonzero(weights)
        order = nonzero_indices[
            np.argsort(
                arrays.encode_sort_keys(
                    weights[nonzero_indices], voters[nonzero_indices]
                )
            )
        ]
        votes = ratings[order] - between_users * tile.mean_ratings[voters[order]]
        yield query, pair_indices[order], voters[order], weights[order], votes


def _sum_weighted_votes(
    columns: np.ndarray, weights: np.ndarray, votes: np.ndarray, n_columns: int
) -> VoteSums:
    return np.bincount(columns, weights * votes, n_columns), np.bincount(
        columns, weights, n_columns
    )


def _estimates(
    vote_sums: VoteSums, query: QueryVector, between_users: bool
) -> np.ndarray:
    weighted_sum, total_weight = vote_sums
    with np.errstate(invalid="ignore"):
        predictions = weighted_sum / total_weight + between_users * query.mean_rating
    return np.where(total_weight > 0, predictions, query.mean_rating).clip(
        MIN_RATING, MAX_RATING
    )
