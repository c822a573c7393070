"""Task-local view of an inverted index: a block of rating vectors and the posting lists routed to it."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from matinee.functions import arrays

MISSING_LIST = -1
# Greater than any rating, so a hub's index and its rating can be packed into one number.
HUB_STRIDE = 8
REQUEST_COLUMNS = ("id", "feature", "rating", "norm", "mean_rating")


@dataclass(frozen=True)
class QueryVector:
    """A query vector in the block. Features are indices into the tile's posting lists, or ``MISSING_LIST`` if absent."""

    id: int
    mean_rating: float
    norm: float
    lists: np.ndarray
    ratings: np.ndarray
    hub_ratings: np.ndarray
    asked: np.ndarray
    asked_hubs: np.ndarray


@dataclass(frozen=True)
class Overlaps:
    """The ``neighbors`` of a query, as indices into ``IndexTile.ids``. Index order matches id order."""

    neighbors: np.ndarray
    similarity: np.ndarray
    n_common: np.ndarray


@dataclass(frozen=True)
class BallotMetadata:
    """A tile's ballots (each neighbour's ratings of the candidate features), decoded into flat arrays.

    Attributes:
        named, depths: the candidate features, which may contain duplicates, and their optional depth limits.
        bars: for each candidate feature, the score threshold that an estimate must exceed.
        marked, ratings, voters: for each vote, an index of its feature in ``named``, its rating, and the index of its
            vector in ``IndexTile.ids``.
    """

    named: np.ndarray
    depths: np.ndarray | None
    bars: np.ndarray
    marked: np.ndarray
    ratings: np.ndarray
    voters: np.ndarray

    @classmethod
    def of(cls, ballots: pa.Table, ids: np.ndarray) -> BallotMetadata:
        has_voter = arrays.list_lengths(ballots["id"]) > 0
        n_features = arrays.list_lengths(ballots["marked"])
        depths = (
            arrays.flat(ballots["depth"]) if "depth" in ballots.column_names else None
        )
        voters = np.repeat(
            ids.searchsorted(arrays.flat(ballots["id"])).astype(np.int32),
            n_features[has_voter],
        )
        features = arrays.flat(ballots["marked"])
        feature_indices = np.flatnonzero(np.repeat(has_voter, n_features))
        ratings = arrays.flat(ballots["marks"].filter(has_voter))
        return cls(
            features,
            depths,
            np.broadcast_to(0.0, len(features)),
            feature_indices,
            ratings,
            voters,
        )


class IndexTile:
    """Posting lists stored as flat arrays, with the ``queries`` to match against them.

    ``requests`` holds the query vectors' entries. Its rows with a null rating identify the features to score.
    Rows of ``lists`` with a null feature are ballots. They add their vectors to the tile, but not to any posting list.

    Attributes:
        features, starts, lengths: the feature, start offset and length of each posting list. Hubs have no posting list.
        members, ratings: for each entry, the index of its vector in ``ids`` and that vector's rating for the feature.
        ids, norms, mean_ratings, hub_ratings: per-vector values across all lists. ``hub_ratings`` has one row per hub.
        marks: the decoded ballots, or None if there are none.
    """

    def __init__(
        self, requests: pa.Table, lists: pa.Table, hubs: list[int], min_common: int
    ):
        self.requests = requests
        self.hubs = np.array(hubs, dtype=np.int64)
        self.min_common = min_common
        self._take(lists)
        self.queries = self._queries(
            requests.sort_by([("id", "ascending"), ("feature", "ascending")])
        )
        self._slots, self._similarity = np.empty(
            len(self.ids), dtype=np.int64
        ), np.empty(len(self.ids))

    def overlaps(self, query: QueryVector) -> Overlaps:
        """Find the other vectors in the query's posting lists that share at least ``min_common`` features with it."""
        lengths = self.lengths[query.lists]
        entries = arrays.concat_ranges(self.starts[query.lists], lengths)
        members = self.members[entries].astype(np.intp, copy=False)
        positions = np.arange(len(entries))
        # All entries of one member read back the same slot, which groups them without sorting.
        self._slots[members] = positions
        slots = self._slots[members]
        unique_slots = np.flatnonzero(slots == positions)
        neighbors = members[unique_slots]

        products = np.repeat(query.ratings, lengths) * self.ratings[entries]
        dots = np.bincount(slots, products)[unique_slots]
        n_common = np.bincount(slots)[unique_slots]
        for hub in np.flatnonzero(query.hub_ratings):
            neighbor_ratings = self.hub_ratings[hub].take(neighbors)
            dots = dots + query.hub_ratings[hub] * neighbor_ratings
            n_common = n_common + (neighbor_ratings > 0)

        valid = np.flatnonzero(
            (n_common >= self.min_common) & (self.ids[neighbors] != query.id)
        )
        similarity = np.minimum(
            dots[valid] / (query.norm * self.norms[neighbors[valid]]), 1.0
        )
        return Overlaps(neighbors[valid], similarity, n_common[valid])

    def nearest_first(self, query: QueryVector) -> tuple[np.ndarray, np.ndarray]:
        """Return the query's neighbours in this tile and their similarities, nearest first, including hub-only matches."""
        matches = self.overlaps(query)
        neighbors = matches.neighbors
        similarity = self._similarity
        if self._meets_through_hubs(query):
            similarity = self.hub_similarity(query, slice(None))
            similarity[neighbors] = 1.0
            neighbors = np.flatnonzero(similarity > 0)
        similarity[matches.neighbors] = matches.similarity
        neighbors = arrays.decode_positions(
            np.sort(arrays.encode_sort_keys(similarity[neighbors], neighbors))
        )
        return neighbors, similarity[neighbors]

    def hub_similarity(
        self, query: QueryVector, candidates: np.ndarray | slice
    ) -> np.ndarray | float:
        """Compute the similarity to ``candidates`` from hubs only. This is a lower bound if they share other features too."""
        if not self._meets_through_hubs(query):
            return 0.0
        dots = query.hub_ratings @ self.hub_ratings[:, candidates]
        if self.min_common > 1:
            dots *= (
                np.sign(query.hub_ratings) @ np.sign(self.hub_ratings[:, candidates])
                >= self.min_common
            )
        return (
            dots
            / (query.norm * self.norms[candidates])
            * (self.ids[candidates] != query.id)
        )

    def holders(self, lists: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the postings of ``lists`` as parallel arrays: index into ``lists``, vector index and rating."""
        entries = arrays.concat_ranges(self.starts[lists], self.lengths[lists])
        return (
            arrays.owners(self.lengths[lists]),
            self.members[entries],
            self.ratings[entries],
        )

    def _take(self, lists: pa.Table) -> None:
        lists = lists.sort_by("feature")
        self.features, chunk_to_list = arrays.factorize_ids(
            lists["feature"].drop_null().to_numpy()
        )
        chunks = lists[: len(chunk_to_list)]
        ballots = lists[len(chunk_to_list) :]
        # A trailing empty list acts as the sentinel for all missing posting lists.
        self.lengths = np.bincount(
            chunk_to_list, arrays.list_lengths(chunks["id"]), len(self.features) + 1
        ).astype(np.int64)
        self.starts = arrays.start_offsets(self.lengths)

        self.ids, self.members = arrays.factorize_ids(arrays.flat(lists["id"]))
        self.ratings = arrays.flat(lists["rating"])
        vector_to_entry = np.empty(len(self.ids), dtype=np.int64)
        vector_to_entry[self.members] = np.arange(len(self.members))
        self.norms = arrays.flat(lists["norm"])[vector_to_entry]
        self.mean_ratings = arrays.flat(lists["mean_rating"])[vector_to_entry]
        self.hub_ratings = self._spelled_out(
            arrays.flat(lists["n_marks"]),
            arrays.flat(lists["hub_marks"]),
            vector_to_entry,
        )
        self.marks = BallotMetadata.of(ballots, self.ids) if ballots.num_rows else None

    def _spelled_out(
        self, lengths: np.ndarray, packed_ratings: np.ndarray, selected: np.ndarray
    ) -> np.ndarray:
        """Unpack hub ratings into a dense hubs-by-``selected`` matrix. ``lengths`` counts each vector's packed ratings."""
        packed = packed_ratings[
            arrays.concat_ranges(
                arrays.start_offsets(lengths)[selected], lengths[selected]
            )
        ]
        hub_indices = packed.astype(np.intp) // HUB_STRIDE
        ratings = np.zeros((len(self.hubs), len(selected)))
        ratings[hub_indices, arrays.owners(lengths[selected])] = (
            packed - HUB_STRIDE * hub_indices
        )
        return ratings

    def _meets_through_hubs(self, query: QueryVector) -> bool:
        return np.count_nonzero(query.hub_ratings) >= self.min_common

    def _queries(self, requests: pa.Table) -> list[QueryVector]:
        ids, features, ratings, row_norms, row_means = (
            requests[name].to_numpy() for name in REQUEST_COLUMNS
        )
        ids, query_indices = arrays.factorize_ids(ids)
        lists, hubs = (
            arrays.lookup_positions(keys, features)
            for keys in (self.features, self.hubs)
        )
        is_rated = ~np.isnan(ratings)
        hub_ratings, (norms, mean_ratings) = np.zeros(
            (len(ids), len(self.hubs) + 1)
        ), np.zeros((2, len(ids)))
        hub_ratings[query_indices[is_rated], hubs[is_rated]] = ratings[is_rated]
        norms[query_indices[is_rated]], mean_ratings[query_indices[is_rated]] = (
            row_norms[is_rated],
            row_means[is_rated],
        )

        def split_by_query(values: np.ndarray, mask: np.ndarray) -> list[np.ndarray]:
            return np.split(
                values[mask],
                np.searchsorted(query_indices[mask], np.arange(1, len(ids))),
            )

        observed = (
            split_by_query(lists, is_rated),
            split_by_query(ratings, is_rated),
            hub_ratings[:, :-1],
        )
        requested = split_by_query(
            lists, ~is_rated & (hubs == MISSING_LIST)
        ), split_by_query(hubs, ~is_rated & (hubs != MISSING_LIST))
        return [
            query
            for query in map(
                QueryVector, ids, mean_ratings, norms, *observed, *requested
            )
            if query.norm
        ]
