"""Exact hard negative mining for contrastive training, using a vertical scan (BOND; de Vries et al., 2002).

Each shard of vectors is stored as one column per dimension. For each anchor, columns are scanned in descending order of
the anchor's component magnitudes. The contribution of the remaining columns is bounded by their minima and maxima and
by the vector norms, so every partial score gives bounds on the final score. A row is pruned from the candidate bitmap
once its bounds overlap no target score window. Windows are tightened mid-scan by fully scoring a few top candidates.

Anchor blocks are crossed with shards in tiles of bounded size, and each tile returns only its top results. Sharding is
by id, so there is no skew even if a third of all rows share one label or vector.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.arguments import require_positive
from matinee.functions import arrays
from matinee.functions.hashing import hash_bucket, explode_buckets
from matinee.functions.ranking import top_n
from matinee.operators.tiles import Columns, TileFunction, map_tiles
from matinee.runtime import TaskSizes, materialize, measured, compute_task_count

POSITIVE_SCHEMA = "anchor_id long, positive_id long, positive_score long"
TRIPLET_SCHEMA = f"{POSITIVE_SCHEMA}, negative_id long, negative_score long"
# Number of columns scanned between updates of the candidate bitmap.
DIMENSION_BATCH_SIZE = 8
# Top candidates to score fully per requested result, and the unscanned fraction of the anchor's norm that triggers it.
LEADERS_PER_PLACE, UNREAD_LENGTH = 4, 0.45
# Scores must stay below this so that neither they nor their bounds overflow.
SCORE_LIMIT = 2**61

# An inclusive (min, max) score range.
ScoreWindow = tuple[int, int]


@dataclass(frozen=True)
class HardNegativeMiner:
    """Finds rows with a different label that are similar to an anchor, but not so similar that they may be mislabelled.

    The score is the integer inner product after quantizing each component x to floor(``scale`` * x).

    Attributes:
        positives: number of top-scoring rows with the anchor's label to use as positives.
        negatives: maximum number of negatives per positive.
        low_percent, high_percent: inclusive bounds on a negative's score, as a percentage of the positive's score.
    """

    positives: int = 5
    negatives: int = 10
    low_percent: int = 30
    high_percent: int = 90
    scale: int = 256

    def __post_init__(self) -> None:
        require_positive(
            positives=self.positives, negatives=self.negatives, scale=self.scale
        )
        if self.low_percent > self.high_percent:
            raise ValueError(
                f"The window from {self.low_percent} to {self.high_percent} percent is empty"
            )

    def mine(self, vectors: DataFrame, is_anchor: Column) -> DataFrame:
        """Mine triplets for the anchor rows from ``vec_id``, ``label`` and ``embedding``; other columns are ignored.

        Returns ``anchor_id``, ``positive_id``, the negative's one-based ``rank``, ``negative_id`` and both scores.
        Ranking is by descending score, with ties broken by the smaller id. An empty input, an anchor with no positive
        or a window with no candidates produces no rows.

        A row is skipped if its id, label or vector is null, or if a component is null, not finite or too large for
        64-bit scores. Rows are deduplicated by id, keeping the smallest label and then the smallest vector.
        Shorter vectors, including empty ones, are zero-padded.
        """
        spark = vectors.sparkSession
        metrics = {
            "rows": F.count("*"),
            "anchors": F.count_if("is_anchor"),
            "width": F.max(F.size("embedding")),
        }
        rows, totals = measured(self._usable(vectors, is_anchor), **metrics)
        anchors = rows.where("is_anchor")
        width = totals["width"] or 1
        rows_per_tile = max(1, TaskSizes.of(spark).tile_entries // (4 * width))
        n_blocks = max(1, math.ceil(totals["anchors"] / rows_per_tile))
        n_shards = compute_task_count(
            spark, totals["rows"], rows_per_tile, smallest_share=1 / 4
        )

        def scan(queries: DataFrame, tile_fn: TileFunction, schema: str) -> DataFrame:
            tile = F.col("block") * n_shards + F.col("shard")
            left = queries.withColumn(
                "block", hash_bucket(n_blocks, "vec_id")
            ).withColumn("shard", explode_buckets(n_shards))
            right = rows.withColumn(
                "shard", hash_bucket(n_shards, "vec_id")
            ).withColumn("block", explode_buckets(n_blocks))
            sides = (side.withColumn("tile", tile) for side in (left, right))
            return map_tiles(
                *sides, partial(tile_fn, width=width), schema, n_blocks * n_shards
            )

        positives = scan(anchors, self._positives_in_tile, POSITIVE_SCHEMA)
        positives = top_n(
            positives,
            ["anchor_id"],
            [F.desc("positive_score"), "positive_id"],
            self.positives,
        )
        per_anchor = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(
            F.collect_list(F.array("positive_id", "positive_score")).alias("positives")
        )
        triplets = scan(
            materialize(anchors.join(per_anchor, "vec_id")),
            self._negatives_in_tile,
            TRIPLET_SCHEMA,
        )
        top = top_n(
            triplets,
            ["anchor_id", "positive_id"],
            [F.desc("negative_score"), "negative_id"],
            self.negatives,
        )
        return top.select(
            "anchor_id",
            "positive_id",
            "rank",
            "negative_id",
            "positive_score",
            "negative_score",
        )

    def window(self, positive_score: int) -> ScoreWindow:
        """Return the integer score range allowed for a negative, given the positive's score."""
        return (
            -(-self.low_percent * positive_score // 100),
            self.high_percent * positive_score // 100,
        )

    def _usable(self, vectors: DataFrame, is_anchor: Column) -> DataFrame:
        # Spark orders NaN above infinity, and array_contains is null for an array that contains a null.
        max_abs = F.greatest(
            F.abs(F.array_max("embedding")), F.abs(F.array_min("embedding")), F.lit(0.0)
        )
        in_range = F.size("embedding") * (self.scale * max_abs + 1) ** 2 < SCORE_LIMIT
        not_null = (
            F.col("vec_id").isNotNull()
            & F.col("label").isNotNull()
            & ~F.array_contains("embedding", math.inf)
        )
        row = F.struct(
            "label", "embedding", is_anchor.eqNullSafe(True).alias("is_anchor")
        )
        by_id = vectors.where(not_null & in_range).groupBy(
            F.col("vec_id").cast("long").alias("vec_id")
        )
        return by_id.agg(F.min(row).alias("row")).select("vec_id", "row.*")

    def _quantized(self, rows: pa.Table, width: int) -> np.ndarray:
        matrix = np.zeros((rows.num_rows, width), np.int64)
        has_value = np.arange(width) < arrays.list_lengths(rows["embedding"])[:, None]
        matrix[has_value] = np.floor(
            self.scale * arrays.flat(rows["embedding"]).astype(float)
        )
        return matrix

    def _shard(
        self, rows: pa.Table, width: int
    ) -> tuple[np.ndarray, np.ndarray, VerticalScan]:
        rows = rows.sort_by("vec_id")
        return (
            rows["vec_id"].to_numpy(),
            rows["label"].to_numpy(),
            VerticalScan(self._quantized(rows, width)),
        )

    def _positives_in_tile(
        self, anchors: pa.Table, rows: pa.Table, width: int
    ) -> Iterator[Columns]:
        ids, labels, scan = self._shard(rows, width)
        for anchor, vector in zip(
            anchors.drop_columns("embedding").to_pylist(),
            self._quantized(anchors, width),
        ):
            same_label = (labels == anchor["label"]) & (ids != anchor["vec_id"])
            ((top, scores),) = scan.best_in_windows(
                vector, same_label, [(-SCORE_LIMIT, SCORE_LIMIT)], self.positives
            )
            anchor_ids = np.full(len(top), anchor["vec_id"])
            yield {
                "anchor_id": anchor_ids,
                "positive_id": ids[top],
                "positive_score": scores,
            }

    def _negatives_in_tile(
        self, anchors: pa.Table, rows: pa.Table, width: int
    ) -> Iterator[Columns]:
        ids, labels, scan = self._shard(rows, width)
        for anchor, vector in zip(
            anchors.drop_columns("embedding").to_pylist(),
            self._quantized(anchors, width),
        ):
            windows = [self.window(score) for _, score in anchor["positives"]]
            results = scan.best_in_windows(
                vector, labels != anchor["label"], windows, self.negatives
            )
            positives = np.repeat(
                anchor["positives"], [len(top) for top, _ in results], axis=0
            )
            top, scores = map(np.concatenate, zip(*results))
            yield {
                "anchor_id": np.full(len(top), anchor["vec_id"]),
                "positive_id": positives[:, 0],
                "positive_score": positives[:, 1],
                "negative_id": ids[top],
                "negative_score": scores,
            }


class VerticalScan:
    """Stores integer vectors as one column per dimension. ``n_read`` counts the components read by searches."""

    def __init__(self, vectors: np.ndarray):
        padded = (
            vectors if len(vectors) else np.zeros((1, vectors.shape[1]), vectors.dtype)
        )
        self.extremes = np.stack([padded.min(axis=0), padded.max(axis=0)])
        self.longest = _ceil_norms(padded).max()
        min_dtype = np.min_scalar_type(-1 - int(np.abs(self.extremes).max()))
        self.columns = np.ascontiguousarray(vectors.T, min_dtype)
        self.n_read = 0

    def best_in_windows(
        self,
        anchor: np.ndarray,
        bitmap: np.ndarray,
        windows: Sequence[ScoreWindow],
        n: int,
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the top ``n`` rows of ``bitmap`` within each window, and their scores. Ties go to the lower index."""
        order = np.argsort(-np.abs(anchor), kind="stable")[: np.count_nonzero(anchor)]
        contributions = np.sort(anchor[order] * self.extremes[:, order], axis=0)
        rows, narrowed = np.flatnonzero(bitmap), None
        scores = np.zeros(len(rows), np.int64)
        for batch in arrays.chunk_slices(len(order), DIMENSION_BATCH_SIZE):
            scores += self._read(anchor, order[batch], rows)
            remaining_dims = order[batch.stop :]
            if narrowed is None and _ceil_norms(
                anchor[remaining_dims]
            ) <= UNREAD_LENGTH * _ceil_norms(anchor):
                narrowed = self._narrowed(
                    windows, n, anchor, remaining_dims, rows, scores
                )
            norm_bound = math.ceil(_ceil_norms(anchor[remaining_dims]) * self.longest)
            min_gain, max_gain = (
                contributions[:, batch.stop :]
                .sum(axis=1)
                .clip(-norm_bound, norm_bound)
                .tolist()
            )
            bitmap = np.zeros(len(rows), bool)
            for low, high in narrowed or windows:
                if low <= high:
                    bitmap |= (scores >= low - max_gain) & (scores <= high - min_gain)
            if not bitmap.all():
                rows, scores = rows[bitmap], scores[bitmap]
        ranking = np.argsort(-scores, kind="stable")
        rows, scores = rows[ranking], scores[ranking]
        top_per_window = (
            np.flatnonzero((scores >= low) & (scores <= high))[:n]
            for low, high in windows
        )
        return [(rows[top], scores[top]) for top in top_per_window]

    def _read(
        self, anchor: np.ndarray, dimensions: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Compute the partial inner products of ``anchor`` and ``rows`` over ``dimensions``."""
        self.n_read += len(dimensions) * len(rows)
        return sum(
            anchor[dimension] * self.columns[dimension].take(rows)
            for dimension in dimensions
        )

    def _narrowed(
        self,
        windows: Sequence[ScoreWindow],
        n: int,
        anchor: np.ndarray,
        remaining_dims: np.ndarray,
        rows: np.ndarray,
        scores: np.ndarray,
    ) -> list[ScoreWindow]:
        """Fully score each window's top candidates. If ``n`` fall in a window, raise its minimum to the n-th best."""
        is_top = np.zeros(len(rows), bool)
        n_candidates = LEADERS_PER_PLACE * n
        for _, high in windows:
            idx = np.flatnonzero(scores <= high)
            is_top[
                (
                    idx[np.argpartition(-scores[idx], n_candidates)[:n_candidates]]
                    if len(idx) > n_candidates
                    else idx
                )
            ] = True
        exact = np.sort(
            scores[is_top] + self._read(anchor, remaining_dims, rows[is_top])
        )
        ends = (exact.searchsorted(high, "right") for _, high in windows)
        return [
            (max(low, int(exact[end - n])) if end >= n else low, high)
            for (low, high), end in zip(windows, ends)
        ]


def _ceil_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the L2 norms of integer vectors, slightly inflated to cover rounding error."""
    return np.linalg.norm(vectors.astype(float), axis=-1) * (1 + 1e-9)
