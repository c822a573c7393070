"""An inverted index in packed partitions, from which each task gathers the posting lists and ballots its block needs.

A ballot holds the ratings and metadata of a candidate feature; its voters are the vectors that rated that feature.

Each partition holds complete vectors: their statistics, stored once, and their entries grouped by feature. Posting
lists are therefore not replicated per block, and a single partition is enough to determine which of its voters are
neighbours of a block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import fields

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matinee.functions import arrays
from matinee.operators.grid import to_single_row_table, from_row
from matinee.operators.overlaps import IndexTile, BallotMetadata

# Metadata on the entries of a candidate feature. ``draw`` determines which shard of a block processes the feature.
BALLOT_COLUMNS = ("band", "depth", "bar", "by_default", "draw")
VECTOR_COLUMNS = ("norm", "mean_rating")


def pack_lists(entries: pa.Table) -> pa.Table:
    """Pack vector ``entries`` into an index partition. If ``BALLOT_COLUMNS`` are present, keep only the voters."""
    # Rows are wide, so filter and sort their indices instead of the table itself.
    order = pc.sort_indices(
        entries, [("feature", "ascending"), ("id", "ascending")]
    ).to_numpy()
    if has_ballots := "band" in entries.column_names:
        voter_ids = entries["id"].filter(entries["band"].is_valid()).unique()
        order = order[pc.is_in(entries["id"], voter_ids).to_numpy()[order]]
    features, lengths = np.unique(
        entries["feature"].to_numpy()[order], return_counts=True
    )
    (ids, vector_idx), (levels, codes) = (
        arrays.factorize_ids(entries[name].to_numpy()[order])
        for name in ("id", "rating")
    )
    representative_rows = np.empty(len(ids), dtype=np.int64)
    representative_rows[vector_idx] = order
    vector_stats = entries.select([*VECTOR_COLUMNS, "hub_marks"]).take(
        representative_rows
    )
    ballots = {}
    if has_ballots:
        first_rows = order[arrays.start_offsets(lengths)]
        candidate_idx = np.flatnonzero(
            entries["band"].take(first_rows).is_valid().to_numpy()
        ).astype(np.int32)
        first_entries = entries.take(first_rows[candidate_idx])
        ballots = {"competing": candidate_idx, "bar": np.zeros(len(candidate_idx))}
        ballots |= {
            name: first_entries[name].to_numpy()
            for name in BALLOT_COLUMNS
            if name in first_entries.column_names
        }
    return to_single_row_table(
        id=ids,
        norm=vector_stats["norm"].to_numpy(),
        mean_rating=vector_stats["mean_rating"].to_numpy(),
        n_marks=arrays.list_lengths(vector_stats["hub_marks"]),
        hub_marks=arrays.flat(vector_stats["hub_marks"]),
        features=features,
        lengths=lengths.astype(np.int32),
        members=vector_idx.astype(np.min_scalar_type(len(ids))),
        levels=levels,
        codes=codes.astype(np.min_scalar_type(len(levels))),
        **ballots,
    )


def pack_requests(requests: pa.Table) -> pa.Table:
    """Pack a block's ``requests`` into one row, sorted by feature, storing each vector's id and statistics once.

    Sorting groups per-feature values into runs, and each request references its vector by a compact index.
    """
    requests = requests.sort_by([("feature", "ascending"), ("id", "ascending")])
    ids, vector_idx = arrays.factorize_ids(requests["id"].to_numpy())
    rated_rows = np.flatnonzero(requests["rating"].is_valid().to_numpy())
    vector_stats = {name: np.zeros(len(ids)) for name in VECTOR_COLUMNS}
    for name, values in vector_stats.items():
        values[vector_idx[rated_rows]] = requests[name].to_numpy()[rated_rows]
    request_cols = {
        name: requests[name].to_numpy()
        for name in requests.drop(["id", *VECTOR_COLUMNS]).column_names
    }
    request_cols["feature"] = np.diff(request_cols["feature"], prepend=0)
    return to_single_row_table(
        id=ids,
        owners=vector_idx.astype(np.min_scalar_type(len(ids))),
        **vector_stats,
        **request_cols,
    )


def unpack_requests(block: pa.Table) -> pa.Table:
    """Decode the output of ``pack_requests``. Prediction requests have a NaN rating."""
    columns = from_row(block)
    vector_idx = columns.pop("owners")
    columns |= {name: columns[name][vector_idx] for name in ("id", *VECTOR_COLUMNS)}
    return pa.table(columns | {"feature": columns["feature"].cumsum()})


class GatheredTile(IndexTile):
    """A tile that reads one partition at a time, keeping only the requested posting lists in buffers sized by ``room``.

    If the partitions have ballots, the requests also specify the block's minimum band (``need``), its ``shard`` out of
    ``n_shards``, and whether to include features that are candidates by default (``by_default``).
    """

    def _take(self, parts: Iterator[pa.Table]) -> None:
        self.features, first_rows = np.unique(
            self.requests["feature"].to_numpy(), return_index=True
        )
        buffer_sizes = np.append(self.requests["room"].to_numpy()[first_rows], 0)
        self.starts, self.lengths = arrays.start_offsets(buffer_sizes), np.zeros(
            len(buffer_sizes), np.int64
        )
        self.members, self.ratings = np.zeros(buffer_sizes.sum(), np.int32), np.zeros(
            buffer_sizes.sum()
        )
        vectors = []
        ballots = []
        n_vectors = 0
        n_candidates = 0
        for part in map(from_row, parts):
            part["starts"] = arrays.start_offsets(part["lengths"])
            _, tile_list_idx, part_list_idx = np.intersect1d(
                self.features, part["features"], assume_unique=True, return_indices=True
            )
            lengths = part["lengths"][part_list_idx]
            vector_idx, ratings = _get_list_entries(part, part_list_idx)
            is_referenced = np.zeros(len(part["id"]), bool)
            is_referenced[vector_idx] = True
            if "competing" in part:
                candidates, depths, thresholds, candidate_idx, votes, voter_idx = (
                    self._heard(part, is_referenced)
                )
                is_referenced[voter_idx] = True
            tile_vector_idx = (n_vectors + np.cumsum(is_referenced) - 1).astype(
                np.int32
            )
            if "competing" in part:
                ballots.append(
                    [
                        candidates,
                        depths,
                        thresholds,
                        (n_candidates + candidate_idx).astype(np.int32),
                        votes,
                        tile_vector_idx[voter_idx],
                    ]
                )
                n_candidates += len(candidates)
            buffer_idx = arrays.concat_ranges(
                self.starts[tile_list_idx] + self.lengths[tile_list_idx], lengths
            )
            self.members[buffer_idx], self.ratings[buffer_idx] = (
                tile_vector_idx[vector_idx],
                ratings,
            )
            self.lengths[tile_list_idx] += lengths
            vector_stats = (
                part[name][is_referenced]
                for name in ("id", "norm", "mean_rating", "n_marks")
            )
            vectors.append(
                (
                    *vector_stats,
                    part["hub_marks"][np.repeat(is_referenced, part["n_marks"])],
                )
            )
            n_vectors += np.count_nonzero(is_referenced)

        ids, norms, mean_ratings, n_hub_entries, hub_entries = map(
            np.concatenate, zip(*vectors)
        )
        order = np.argsort(ids, kind="stable")
        sorted_positions = np.zeros(len(ids) + 1, np.int32)
        self.ids, self.norms, self.mean_ratings = (
            ids[order],
            norms[order],
            mean_ratings[order],
        )
        self.hub_ratings = self._spelled_out(n_hub_entries, hub_entries, order)
        sorted_positions[order] = np.arange(len(ids))
        for tile_vector_idx in (self.members, *(ballot[-1] for ballot in ballots)):
            for chunk in arrays.chunk_slices(
                len(tile_vector_idx), arrays.CACHE_ELEMENTS
            ):
                tile_vector_idx[chunk] = sorted_positions[tile_vector_idx[chunk]]
        self.marks = None
        if n_candidates:
            # Release each field's chunks as soon as they are concatenated, to avoid holding all votes in memory twice.
            self.marks = BallotMetadata(
                *(
                    np.concatenate([ballot.pop(0) for ballot in ballots])
                    for _ in fields(BallotMetadata)
                )
            )

    def _heard(
        self, part: dict[str, np.ndarray], in_posting_lists: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the ``BallotMetadata`` fields for voters that are in the block's posting lists or may share a hub."""
        min_band, shard, n_shards, include_defaults = (
            self.requests[name][0].as_py()
            for name in ("need", "shard", "n_shards", "by_default")
        )
        eligible_idx = np.flatnonzero(
            (part["band"] >= min_band) & (part["draw"] % n_shards == shard)
        )
        list_idx = part["competing"][eligible_idx]
        features, (voter_idx, ratings) = part["features"][list_idx], _get_list_entries(
            part, list_idx
        )
        is_neighbor = (
            in_posting_lists
            | (part["n_marks"] > 0) & np.isin(self.hubs, self.features).any()
        )
        neighbor_entries = np.flatnonzero(is_neighbor[voter_idx])
        feature_idx = arrays.owners(part["lengths"][list_idx])[neighbor_entries]
        is_candidate = (np.bincount(feature_idx, minlength=len(list_idx)) > 0) | part[
            "by_default"
        ][eligible_idx] & include_defaults
        depths, thresholds = (
            part[name][eligible_idx][is_candidate] for name in ("depth", "bar")
        )
        return (
            features[is_candidate],
            depths,
            thresholds,
            (np.cumsum(is_candidate) - 1)[feature_idx],
            ratings[neighbor_entries],
            voter_idx[neighbor_entries],
        )


def with_buffer_sizes(requests: pa.Table, part: pa.Table) -> pa.Table:
    """Add the buffer size column, ``room``, to the ``requests`` of a tile that reads only this partition."""
    list_idx = arrays.lookup_positions(
        arrays.flat(part["features"]), requests["feature"].to_numpy()
    )
    return requests.append_column(
        "room", pa.array(np.append(arrays.flat(part["lengths"]), 0)[list_idx])
    )


def _get_list_entries(
    part: dict[str, np.ndarray], list_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vector indices and ratings in the partition's posting lists at ``list_idx``."""
    entry_idx = arrays.concat_ranges(
        part["starts"][list_idx], part["lengths"][list_idx]
    )
    return (
        part["members"][entry_idx].astype(np.intp),
        part["levels"][part["codes"][entry_idx]],
    )
