"""NumPy helpers for tasks that process a single bounded-size matrix tile.

List columns follow Arrow's layout: one flat array of values, plus the length of each list.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from matinee.functions.ranking import SCORE_SCALE, TIE_MARGIN

# Target number of elements per temporary array, sized to fit in the CPU cache.
CACHE_ELEMENTS = 1 << 15
# Number of low-order sort key bits that encode the position within a tile.
POSITION_BITS = 28


def flat(column: pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a single NumPy array."""
    return pc.list_flatten(column).to_numpy()


def list_lengths(column: pa.ChunkedArray) -> np.ndarray:
    return pc.list_value_length(column).to_numpy()


def split_lists(column: pa.ChunkedArray) -> list[np.ndarray]:
    """Split a non-empty list column into one NumPy array per row."""
    return np.split(flat(column), np.cumsum(list_lengths(column))[:-1])


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list in the flattened values."""
    return np.cumsum(lengths, dtype=np.int64) - lengths


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for every (start, length) pair."""
    return np.repeat(starts - start_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )


def to_list_array(lengths: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def as_matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to a float64 matrix with one row per list."""
    values = flat(column).astype(float, copy=False)
    return values.reshape(len(column), len(values) // max(len(column), 1))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.divide(matrix, norms, out=np.zeros(matrix.shape), where=norms > 0)


def vector_column(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(np.full(len(matrix), matrix.shape[1]), matrix.ravel())


def factorize_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique ``ids`` and the index of each input id in that array."""
    codes, unique_ids = pd.factorize(ids, sort=True)
    return unique_ids, codes


def lookup_positions(ids: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Return the index of each ``wanted`` id in ``ids``, or -1 if missing. ``ids`` must be unique."""
    return pd.Index(ids).get_indexer(wanted)


def chunk_slices(n_rows: int, rows_per_chunk: int) -> Iterator[slice]:
    step = max(1, rows_per_chunk)
    return (slice(start, min(start + step, n_rows)) for start in range(0, n_rows, step))


def batch_by_length(
    starts: np.ndarray, lengths: np.ndarray, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of equal-length, non-empty lists as (list indices, matrix of indices into the flat values).

    Grouping by length lets ragged data be vectorized. ``width`` is the number of elements each value expands to.
    """
    order = np.argsort(lengths, kind="stable")
    unique_lengths, group_starts = np.unique(lengths[order], return_index=True)
    for length, list_indices in zip(unique_lengths, np.split(order, group_starts[1:])):
        if length:
            for chunk in chunk_slices(
                len(list_indices), CACHE_ELEMENTS // (length * width)
            ):
                yield list_indices[chunk], starts[
                    list_indices[chunk], None
                ] + np.arange(length)


class SparseRows:
    """A row-oriented sparse matrix, batched for multiplication with dense matrices of about ``width`` columns."""

    def __init__(
        self, lengths: np.ndarray, columns: np.ndarray, values: np.ndarray, width: int
    ):
        self.n_rows = len(lengths)
        batches = batch_by_length(start_offsets(lengths), lengths, width)
        self.batches = [
            (rows, columns[indices], values[indices][:, None])
            for rows, indices in batches
        ]

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        product = np.zeros((self.n_rows, dense.shape[1]))
        for rows, columns, values in self.batches:
            product[rows] = (values @ dense.take(columns, axis=0))[:, 0]
        return product


def encode_sort_keys(scores: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Pack similarities or ratings into integer keys that sort by descending score (nine decimals), then position."""
    return positions - (np.rint(scores * SCORE_SCALE).astype(np.int64) << POSITION_BITS)


def decode_positions(keys: np.ndarray) -> np.ndarray:
    """Extract the positions from keys built by ``encode_sort_keys``."""
    return keys & (2**POSITION_BITS - 1)


def best(scores: np.ndarray, positions: np.ndarray, n: int) -> np.ndarray:
    """Return the indices of the top ``n`` entries as ranked by ``encode_sort_keys``, in no particular order."""
    return (
        np.argpartition(encode_sort_keys(scores, positions), n)[:n]
        if len(scores) > n
        else np.arange(len(scores))
    )


def first_n_per_group(group_ids: np.ndarray, n: int) -> np.ndarray:
    """Return the indices of the first ``n`` occurrences of each group id, ordered by group."""
    # Downcast so that NumPy can use radix sort, its stable sort for small integer types.
    order = np.argsort(
        group_ids.astype(np.min_scalar_type(group_ids.max(initial=0))), kind="stable"
    )
    sorted_ids = group_ids[order]
    keep_mask = np.ones(len(order), dtype=bool)
    keep_mask[n:] = sorted_ids[n:] != sorted_ids[:-n]
    return order[keep_mask]


def top_n_per_column(
    scores: np.ndarray, n: int, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (row, column) indices of each column's top ``n`` scores above its threshold. Ties go to the lower row.

    The ``n``-th largest per-stripe maximum is a cheap lower bound on the top scores, so few candidates need sorting.
    """
    n_rows, n_columns = scores.shape
    if n_rows > n:
        n_stripes = 8 * n
        stripe_size = n_rows // n_stripes
        maxima = (
            scores[: stripe_size * n_stripes]
            .reshape(stripe_size, n_stripes, n_columns)
            .max(axis=0)
            if stripe_size > 1
            else scores
        )
        lower_bound = np.partition(maxima, -n, axis=0)[-n]
        thresholds = np.maximum(
            thresholds, np.nextafter(lower_bound - TIE_MARGIN, -np.inf)
        )
    rows, columns = np.divmod(np.flatnonzero(scores > thresholds), n_columns)
    order = np.argsort(-np.rint(scores[rows, columns] * SCORE_SCALE), kind="stable")
    order = order[first_n_per_group(columns[order], n)]
    return rows[order], columns[order]
