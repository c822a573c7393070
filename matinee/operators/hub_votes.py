"""Aggregate the votes of a hub movie's raters once and reuse them for all query users who also rated it.

When two users share only hubs (very popular movies), their similarity is the query's *scale* times the voter's *weight*
along the direction of the query's hub ratings. Queries with the same direction therefore rank these voters identically,
and only the top few for each movie, its *panel*, can contribute. Each query adjusts the panel sums for the neighbours
in its own posting lists. The result is exact for movies with at most k voters. For other movies it bounds the
prediction, which is recomputed from individual votes only if the movie could reach the top results.
"""

from __future__ import annotations

from collections import defaultdict
from typing import TYPE_CHECKING

import numpy as np

from matinee.functions import arrays
from matinee.functions.ranking import TIE_MARGIN
from matinee.functions.scale import MAX_RATING, MIN_RATING
from matinee.operators.overlaps import MISSING_LIST, IndexTile, QueryVector

if TYPE_CHECKING:
    from matinee.operators.votes import FeatureShard, VoteSums

# Building the panels costs about as much as aggregating all votes for this many queries.
MIN_GROUP_QUERIES = 8


def group_by_direction(
    tile: IndexTile,
) -> tuple[list[list[QueryVector]], list[QueryVector]]:
    """Return the groups of queries that can share panels, and the remaining ungrouped queries."""
    groups, ungrouped = defaultdict(list), []
    for query in tile.queries:
        can_share = tile.min_common == 1 and query.hub_ratings.any()
        (groups[_query_direction(query).tobytes()] if can_share else ungrouped).append(
            query
        )
    ungrouped += [
        query
        for group in groups.values()
        if len(group) < MIN_GROUP_QUERIES
        for query in group
    ]
    return [
        group for group in groups.values() if len(group) >= MIN_GROUP_QUERIES
    ], ungrouped


class Panels:
    """The top voters for each feature in a ``shard``, shared by ``queries`` with the same direction."""

    def __init__(self, shard: FeatureShard, queries: list[QueryVector]):
        self.shard = shard
        tile = shard.tile
        n_features = len(shard.features)
        self.weights = _query_direction(queries[0]) @ tile.hub_ratings / tile.norms
        vote_idx = np.flatnonzero(self.weights[shard.voters])
        vote_idx = vote_idx[
            np.lexsort((-self.weights[shard.voters[vote_idx]], shard.columns[vote_idx]))
        ]
        columns, weights = shard.columns[vote_idx], self.weights[shard.voters[vote_idx]]
        # Keep k + 1 voters, since the query user may be one of them, plus any that could tie with the last.
        counts = np.bincount(columns, minlength=n_features)
        cutoffs = np.zeros(n_features)
        cutoffs[counts > shard.k] = weights[
            arrays.start_offsets(counts)[counts > shard.k] + shard.k
        ]
        in_panel = weights >= cutoffs[columns] - TIE_MARGIN / min(
            map(_query_scale, queries)
        )
        self.seats, columns, weights = (
            vote_idx[in_panel],
            columns[in_panel],
            weights[in_panel],
        )
        self.is_seated = np.zeros(len(shard.votes), bool)
        self.is_seated[self.seats] = True
        self.sizes = np.bincount(columns, minlength=n_features)
        self.starts = arrays.start_offsets(self.sizes)
        self.sums = [
            np.bincount(columns, x, n_features)
            for x in (weights * shard.votes[self.seats], weights)
        ]
        self.lowest_vote = shard.votes.min(initial=0)

    def tally(self, query: QueryVector, depth: int) -> VoteSums:
        """Return vote sums, exact for features that could be in the query's top ``depth``. The rest rank below them."""
        shard = self.shard
        overlaps = self.shard.tile.overlaps(query)
        scale = _query_scale(query)
        n_features = len(self.sizes)
        n_votes = shard.n_votes[overlaps.neighbors]
        neighbor_votes = arrays.concat_ranges(
            shard.first_vote[overlaps.neighbors], n_votes
        )
        columns = shard.columns[neighbor_votes]
        non_panel_votes = neighbor_votes[~self.is_seated[neighbor_votes]]
        weight_deltas = np.repeat(
            overlaps.similarity - scale * self.weights[overlaps.neighbors], n_votes
        )
        weight_deltas[~self.is_seated[neighbor_votes]] += (
            scale * self.weights[shard.voters[non_panel_votes]]
        )
        vote_sums = scale * self.sums[0] + np.bincount(
            columns, weight_deltas * shard.votes[neighbor_votes], n_features
        )
        weight_sums = scale * self.sums[1] + np.bincount(
            columns, weight_deltas, n_features
        )
        n_voters = self.sizes + np.bincount(
            shard.columns[non_panel_votes], minlength=n_features
        )

        to_rescore = self._unsure(query, depth, vote_sums, weight_sums, n_voters)
        positions = np.full(n_features, MISSING_LIST)
        positions[to_rescore] = np.arange(len(to_rescore))
        panel_votes = self.seats[
            arrays.concat_ranges(self.starts[to_rescore], self.sizes[to_rescore])
        ]
        vote_idx = np.append(
            panel_votes,
            non_panel_votes[positions[shard.columns[non_panel_votes]] != MISSING_LIST],
        )
        voters = shard.voters[vote_idx]
        similarity = scale * self.weights[voters]
        neighbor_idx = arrays.lookup_positions(overlaps.neighbors, voters)
        similarity[neighbor_idx != MISSING_LIST] = overlaps.similarity[
            neighbor_idx[neighbor_idx != MISSING_LIST]
        ]
        order = np.argsort(arrays.encode_sort_keys(similarity, voters))
        order = order[shard.tile.ids[voters[order]] != query.id]
        top_k = order[
            arrays.first_n_per_group(positions[shard.columns[vote_idx[order]]], shard.k)
        ]
        groups = positions[shard.columns[vote_idx[top_k]]]
        vote_sums[to_rescore] = np.bincount(
            groups, similarity[top_k] * shard.votes[vote_idx[top_k]], len(to_rescore)
        )
        weight_sums[to_rescore] = np.bincount(
            groups, similarity[top_k], len(to_rescore)
        )
        return vote_sums, weight_sums

    def _unsure(
        self,
        query: QueryVector,
        depth: int,
        vote_sums: np.ndarray,
        weight_sums: np.ndarray,
        n_voters: np.ndarray,
    ) -> np.ndarray:
        """Return features to rescore: those that may count the query's own vote, and candidates with over k voters."""
        shard = self.shard
        rated = self.shard.column_of[query.lists]
        rated = rated[rated != MISSING_LIST]
        over_k = np.flatnonzero(n_voters > shard.k)
        means = np.divide(
            vote_sums, weight_sums, out=np.zeros(len(vote_sums)), where=n_voters > 0
        )
        # The k nearest of n voters carry at least k / n of the weight, and no other vote is below the minimum.
        upper_bounds = (
            self.lowest_vote
            + (means[over_k] - self.lowest_vote) * n_voters[over_k] / shard.k
        )
        means[rated] = means[over_k] = -np.inf
        cutoff = (
            np.partition(means, -depth)[-depth] if 0 < depth <= len(means) else -np.inf
        )
        upper_bounds, cutoff = (
            np.clip(x + query.mean_rating, MIN_RATING, MAX_RATING)
            for x in (upper_bounds, cutoff)
        )
        return np.union1d(rated, over_k[upper_bounds >= cutoff - TIE_MARGIN])


def _query_direction(query: QueryVector) -> np.ndarray:
    return query.hub_ratings / query.hub_ratings.max()


def _query_scale(query: QueryVector) -> float:
    return query.hub_ratings.max() / query.norm
