"""The sparse user-by-movie matrix that every model is fitted on."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions.scale import is_liked
from matinee.operators.ratings import explode_by_level, filter_valid_ratings
from matinee.operators.skew import lookup
from matinee.runtime import T, TaskSizes, run_in_parallel, materialize, measured

OTHER_SIDE = {"user": "item", "item": "user"}
MARGINAL_COLUMNS = ("n_ratings", "mean_rating", "n_cells", "cell_sum", "norm")


def cast_valid_ratings(ratings: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the valid ``ratings`` and any ``extra_cols``, casting the ids to long and the rating to double."""
    id_cols = (F.col(f"{side}_id").cast("long") for side in OTHER_SIDE)
    return filter_valid_ratings(ratings).select(
        *id_cols, F.col("rating").cast("double"), *extra_cols
    )


def aggregate_rating_cells(ratings: DataFrame) -> DataFrame:
    """Aggregate to one row per user-movie pair, with the mean ``rating``, rating count, sum and liked count."""
    return ratings.groupBy("user_id", "item_id").agg(
        (F.sum("rating") / F.count("*")).alias("rating"),
        F.count("*").alias("n_ratings"),
        F.sum("rating").alias("rating_sum"),
        F.count_if(is_liked()).alias("n_liked"),
    )


def marginal_agg_exprs(
    n_ratings: Column, rating_sum: Column, rating: Column
) -> list[Column]:
    """Return the expressions that aggregate cells into marginal statistics. Rows with all-null inputs are ignored."""
    return [
        F.sum(n_ratings).alias("n_ratings"),
        F.sum(rating_sum).alias("rating_sum"),
        F.count(rating).alias("n_cells"),
        F.sum(rating).alias("cell_sum"),
        F.sqrt(F.sum(rating * rating)).alias("norm"),
        (F.sum(rating_sum) / F.sum(n_ratings)).alias("mean_rating"),
    ]


def compute_marginals(cells: DataFrame) -> DataFrame:
    """Compute the per-user and per-movie statistics for ``RatingMatrix.margins``."""
    agg_exprs = marginal_agg_exprs(
        F.col("n_ratings"), F.col("rating_sum"), F.col("rating")
    )
    return explode_by_level(cells).groupBy("level", "entity_id").agg(*agg_exprs)


def total_agg_exprs() -> dict[str, Column]:
    """Return the expressions that aggregate marginal statistics into ``RatingMatrix.totals``."""

    def col_for_side(side: str, name: str) -> Column:
        return F.when(F.col("level") == side, F.col(name))

    agg_exprs = {
        name: F.sum(col_for_side("user", name))
        for name in ("n_cells", "n_ratings", "rating_sum")
    }
    for side in OTHER_SIDE:
        n_cells = col_for_side(side, "n_cells")
        agg_exprs[f"{side}_count"] = F.count(n_cells)
        agg_exprs[f"{side}_longest"] = F.max(n_cells)
        agg_exprs[f"{side}_cell_pairs"] = F.sum(F.pow(n_cells, 2))
    return agg_exprs


@dataclass(frozen=True)
class RatingMatrix:
    """Rating cells with the statistics of both *sides*, 'user' and 'item'. An unrated pair has no row.

    Attributes:
        cells: the output of ``aggregate_rating_cells``.
        margins: one row per user or movie (``level``, ``entity_id``). ``n_ratings`` and ``mean_rating`` are aggregated
            over rating rows; ``n_cells``, ``cell_sum`` and the Euclidean ``norm`` over cells.
        totals: matrix-wide statistics that let downstream steps size their tasks without running a Spark job.
    """

    cells: DataFrame
    margins: DataFrame
    totals: dict[str, Any]

    @classmethod
    def of(cls, ratings: DataFrame | RatingMatrix) -> RatingMatrix:
        """Build a matrix from the valid ``ratings``. An existing matrix is returned as is, so models can share it."""
        if isinstance(ratings, RatingMatrix):
            return ratings
        return cls.from_cells(
            materialize(aggregate_rating_cells(cast_valid_ratings(ratings)))
        )

    @classmethod
    def from_cells(cls, cells: DataFrame) -> RatingMatrix:
        """Build a matrix from ``cells`` that are already stored or materialised."""
        margins, totals = measured(compute_marginals(cells), **total_agg_exprs())
        return cls(cells, margins, {name: value or 0 for name, value in totals.items()})

    @property
    def n_cells(self) -> int:
        return self.totals["n_cells"]

    @property
    def n_ratings(self) -> int:
        return self.totals["n_ratings"]

    @property
    def global_mean(self) -> float | None:
        """The mean of all rating rows, or None if the matrix is empty."""
        return self.totals["rating_sum"] / self.n_ratings if self.n_ratings else None

    @property
    def users(self) -> DataFrame:
        return self.margin("user")

    @property
    def items(self) -> DataFrame:
        return self.margin("item")

    def count(self, side: str) -> int:
        """Return the number of users or movies."""
        return self.totals[f"{side}_count"]

    def longest(self, side: str) -> int:
        """Return the maximum number of cells per user or movie."""
        return self.totals[f"{side}_longest"]

    def cell_pairs(self, side: str) -> float:
        """Return the row count that a self-join of the cells on the user or movie id would produce."""
        return self.totals[f"{side}_cell_pairs"]

    def margin(self, side: str) -> DataFrame:
        """Return the marginal statistics of one side, keyed by ``user_id`` or ``item_id``."""
        key = F.col("entity_id").alias(f"{side}_id")
        return self.margins.where(F.col("level") == side).select(key, *MARGINAL_COLUMNS)

    def attach(self, cells: DataFrame, side: str, **stat_cols: str) -> DataFrame:
        """Join user or movie statistics to ``cells``, as in ``attach(cells, "user", user_mean="mean_rating")``."""
        join_key = f"{side}_id"
        stats = self.margin(side).select(
            join_key, *(F.col(source).alias(name) for name, source in stat_cols.items())
        )
        return lookup(
            cells,
            stats,
            join_key,
            busiest=self.longest(side),
            table_rows=self.count(side),
        )

    def cells_of(self, users: DataFrame) -> DataFrame:
        """Return the cells for the given distinct ``users``."""
        return lookup(
            self.cells,
            users.select("user_id"),
            "user_id",
            "left_semi",
            self.longest("user"),
        )

    def in_turns(self, jobs: Iterable[Callable[[], T]], n_branches: int = 1) -> list[T]:
        """Run jobs on this matrix in batches, concurrently only while their combined cells fit in one task per core.

        Larger jobs saturate the cluster on their own, so running them concurrently would only raise peak disk usage.
        Garbage collection is triggered between batches, because Spark only cleans up checkpoints after one. A job that
        forks is counted ``n_branches`` times, because each branch shuffles the cells.
        """
        spark, results = self.cells.sparkSession, []
        capacity = (
            spark.sparkContext.defaultParallelism * TaskSizes.of(spark).tile_entries
        )
        for batch in batched(
            jobs, max(1, capacity // max(1, n_branches * self.n_cells))
        ):
            if results:
                gc.collect()
                spark._jvm.System.gc()
            results += run_in_parallel(spark, batch)
        return results

    def centered(self) -> DataFrame:
        """Return each rating minus its user's mean (``centered``), and the same floored at 0 (``positive_part``)."""
        deviation = F.col("rating") - F.col("user_mean")
        return self.attach(self.cells, "user", user_mean="mean_rating").select(
            "user_id",
            "item_id",
            deviation.alias("centered"),
            F.greatest(deviation, F.lit(0.0)).alias("positive_part"),
        )

    def pivot(self, item_ids: Sequence[int]) -> DataFrame:
        """Pivot a small set of movies to one row per user and one column per movie, filling missing ratings with 0."""
        return (
            self.cells.groupBy("user_id")
            .pivot("item_id", list(item_ids))
            .agg(F.first("rating"))
            .fillna(0.0)
        )
