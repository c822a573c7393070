"""Distributed multiplication of a sparse user-by-movie matrix X by the distributed user or movie factors.

Users and movies are hash-partitioned into blocks. Each vector of the other side is sent once to every block that
references it, rather than once per cell, and a task multiplies and updates one block in NumPy. The cells are
checkpointed, then partitioned and cached once, so each iteration shuffles only vectors.

A row of X that is too long for a block, such as a very popular movie's, would pull in a large share of the other side.
Its cells are split across separate overflow blocks, and only their partial products are sent to the row's primary block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.accumulators import AddingAccumulatorParam
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.functions import arrays
from matinee.functions.hashing import hash_bucket, uniform
from matinee.operators.matrix import OTHER_SIDE, RatingMatrix
from matinee.operators.tiles import Columns, repartition_by_tile, map_tiles
from matinee.runtime import (
    TaskSizes,
    run_in_parallel,
    materialize,
    get_shuffle_partitions,
    with_shuffle_cleanup,
    compute_task_count,
)

FACTOR_SCHEMA = "id long, readers array<int>, factors array<float>, memory array<float>"
PARTIAL_SCHEMA = "id long, factors array<float>"
# Each task processes its blocks sequentially and reports the sum of their Gram matrices through an accumulator. Only
# enough tasks to balance the load are needed, so accumulator traffic scales with cluster size rather than data size.
TASKS_PER_CORE = 8


@dataclass(frozen=True)
class Factors:
    """The user or movie factor vectors during training.

    Attributes:
        vectors: for each ``id``, its ``factors``, its solver state (``memory``), and the blocks of the other side
            that reference it (``readers``).
        width: the number of factors.
        gram: the Gram matrix of the factors (F^T F). This is the only data a solver collects to the driver.
    """

    vectors: DataFrame
    width: int
    gram: np.ndarray | None = None

    def rotated(self, rotation: np.ndarray) -> DataFrame:
        """Return each ``id`` with its ``factors`` multiplied by the small ``rotation`` matrix."""

        @F.arrow_udf("array<double>")
        def rotate(factors: pa.Array) -> pa.Array:
            return arrays.vector_column(arrays.as_matrix(factors) @ rotation)

        return self.vectors.select("id", rotate("factors").alias("factors"))


@dataclass(frozen=True)
class Block:
    """Task-local data for a block of users or movies: their rows of the ``product`` and any previous state."""

    product: np.ndarray
    factors: np.ndarray
    memory: np.ndarray


# Returns a block's new factors and its solver state, or None if there is no state.
BlockUpdate = Callable[[Block], tuple[np.ndarray, np.ndarray | None]]


def max_cells_per_block(spark: SparkSession, width: int) -> int:
    """Return how many cells fit in a task if, in the worst case, each needs a distinct vector of ``width`` float32 values."""
    return max(4, 10 * TaskSizes.of(spark).tile_entries // max(width, 32))


def random_vector(side: str, width: int, seed: int) -> Column:
    """Build an array column of ``width`` random values between -0.5 and 0.5, keyed on the row's ``id``."""
    values = F.transform(
        F.sequence(F.lit(1), F.lit(width)),
        lambda dim: uniform(seed, side, "id", dim) - 0.5,
    )
    return values.cast("array<float>")


class BlockedMatrix:
    """A sparse matrix with entries ``cells.value``, partitioned for multiplication by vectors of length up to ``width``.

    Tiles below ``n_blocks`` are the rows' primary tiles. The next ``n_blocks`` are overflow tiles for chunks of long rows.
    """

    def __init__(self, matrix: RatingMatrix, cells: DataFrame, width: int):
        self.spark = cells.sparkSession
        cells_per_block = max_cells_per_block(self.spark, width)
        self.n_blocks = compute_task_count(
            self.spark, matrix.n_cells, cells_per_block, smallest_share=1 / 6
        )
        max_tasks = max(
            TASKS_PER_CORE * self.spark.sparkContext.defaultParallelism,
            get_shuffle_partitions(self.spark),
        )
        self.n_tasks = min(self.n_blocks, max_tasks)
        max_row_length = cells_per_block // 4
        self.has_long_rows = {
            side: matrix.longest(side) > max_row_length for side in OTHER_SIDE
        }
        for side, other_side in OTHER_SIDE.items():
            tile = hash_bucket(self.n_blocks, f"{side}_id")
            if self.has_long_rows[side]:
                cells = matrix.attach(cells, side, length="n_cells")
                chunk = hash_bucket(
                    F.ceil(8 * F.col("length") / max_row_length), f"{other_side}_id"
                )
                overflow_tile = self.n_blocks + (tile + chunk) % self.n_blocks
                tile = F.when(
                    F.col("length") > max_row_length, overflow_tile
                ).otherwise(tile)
            cells = cells.withColumn(f"{side}_tile", tile).drop("length")
        self.rows = dict(
            zip(
                OTHER_SIDE,
                run_in_parallel(
                    self.spark, [partial(self._pack, cells, s) for s in OTHER_SIDE]
                ),
            )
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        for rows in self.rows.values():
            rows.unpersist()

    def random(self, side: str, width: int, seed: int) -> Factors:
        """Initialise random factor vectors of length ``width``, deterministic for a given seed and id."""
        initial_factors = random_vector(side, width, seed)
        return Factors(
            self._at_home(side).select(
                "id", "readers", initial_factors.alias("factors")
            ),
            width,
        )

    def multiply(
        self,
        side: str,
        other_factors: Factors,
        update: BlockUpdate | None = None,
        previous: Factors | None = None,
    ) -> Factors:
        """Compute factors for ``side`` as X times ``other_factors``, optionally applying ``update`` to that and ``previous``."""
        # Extended precision keeps task completion order from affecting the sum.
        gram = self.spark.sparkContext.accumulator(
            np.longdouble(0), AddingAccumulatorParam(0.0)
        )
        compute_product = partial(_multiply_block, width=other_factors.width)
        map_cached_tiles = partial(map_tiles, tasks=self.n_tasks, left_is_dealt=True)

        def update_block(rows: pa.Table, inputs: pa.Table) -> Iterator[Columns]:
            rows, old_state = rows.sort_by("id"), _filter_by_role(
                inputs, "own"
            ).sort_by("id")
            block = Block(
                compute_product(rows, inputs),
                arrays.as_matrix(old_state["factors"]),
                arrays.as_matrix(old_state["memory"]),
            )
            factors, solver_state = update(block) if update else (block.product, None)
            factors = factors.astype(np.float32)
            gram.add(np.matmul(factors.T, factors, dtype=float))
            solver_state = (
                factors[:, :0] if solver_state is None else solver_state
            ).astype(np.float32)
            new_state = {
                "factors": arrays.vector_column(factors),
                "memory": arrays.vector_column(solver_state),
            }
            yield new_state | {
                name: rows[name].combine_chunks() for name in ("id", "readers")
            }

        def multiply_chunks(chunks: pa.Table, inputs: pa.Table) -> Iterator[Columns]:
            partials = compute_product(chunks, inputs).astype(np.float32)
            yield {
                "id": chunks["id"].to_numpy(),
                "factors": arrays.vector_column(partials),
            }

        def route_to_primary_tile(vectors: DataFrame, role: str) -> DataFrame:
            return vectors.drop("readers").withColumns(
                {"tile": hash_bucket(self.n_blocks, "id"), "role": F.lit(role)}
            )

        target_tile = F.explode("readers").alias("tile")
        inputs = other_factors.vectors.select(
            target_tile, F.lit("other").alias("role"), "id", "factors"
        )
        if self.has_long_rows[side]:
            is_overflow = F.col("tile") >= self.n_blocks
            chunks = self.rows[side].where(is_overflow)
            partials = map_cached_tiles(
                chunks, inputs.where(is_overflow), multiply_chunks, PARTIAL_SCHEMA
            )
            inputs = inputs.where(~is_overflow).unionByName(
                route_to_primary_tile(partials, "partial")
            )
        inputs = inputs.withColumn("memory", F.lit(None).cast("array<float>"))
        if previous is not None:
            inputs = inputs.unionByName(route_to_primary_tile(previous.vectors, "own"))
        # Blocks are updated in this job's result stage, where Spark applies each task's accumulator update exactly once.
        vectors = materialize(
            with_shuffle_cleanup(
                map_cached_tiles(
                    self._at_home(side), inputs, update_block, FACTOR_SCHEMA
                )
            )
        )
        return Factors(vectors, len(gram.value), gram.value.astype(float))

    def _at_home(self, side: str) -> DataFrame:
        return self.rows[side].where(F.col("tile") < self.n_blocks)

    def _pack(self, cells: DataFrame, side: str) -> DataFrame:
        """Group non-zero cells by ``id`` and ``tile``. Each long row gets an empty placeholder in its primary tile."""
        other_side = OTHER_SIDE[side]
        cell = F.when(
            F.col("value") != 0,
            F.struct(F.col(f"{other_side}_id").alias("other_id"), "value"),
        )
        rows = (
            cells.repartitionById(self.n_tasks, f"{side}_tile")
            .groupBy(
                F.col(f"{side}_tile").alias("tile"), F.col(f"{side}_id").alias("id")
            )
            .agg(
                F.sort_array(F.collect_list(cell)).alias("cells"),
                F.collect_set(
                    F.when(F.col("value") != 0, F.col(f"{other_side}_tile"))
                ).alias("readers"),
            )
        )
        rows = materialize(
            rows.select("tile", "id", "readers", "cells.other_id", "cells.value")
        )
        if self.has_long_rows[side]:
            all_tiles = F.sequence(F.lit(0), F.lit(2 * self.n_blocks - 1))
            long_ids = (
                rows.where(F.col("tile") >= self.n_blocks).select("id").distinct()
            )
            placeholders = long_ids.withColumns(
                {"tile": hash_bucket(self.n_blocks, "id"), "readers": all_tiles}
            )
            rows = rows.unionByName(placeholders, allowMissingColumns=True)
        rows = repartition_by_tile(rows, self.n_tasks).persist()
        # Spark only uses a cached DataFrame's partitioning once the cache is materialised.
        rows.write.format("noop").mode("append").save()
        return rows


def _filter_by_role(inputs: pa.Table, role: str) -> pa.Table:
    return inputs.filter(pc.equal(inputs["role"], role))


def _multiply_block(rows: pa.Table, inputs: pa.Table, width: int) -> np.ndarray:
    """Multiply the sparse ``rows`` by the other side's vectors and add any partial products for those rows."""
    other_factors = _filter_by_role(inputs, "other")
    partials = _filter_by_role(inputs, "partial")
    column_indices = arrays.lookup_positions(
        other_factors["id"].to_numpy(), arrays.flat(rows["other_id"])
    )
    sparse = arrays.SparseRows(
        arrays.list_lengths(rows["value"]),
        column_indices,
        arrays.flat(rows["value"]),
        width,
    )
    product = sparse @ arrays.as_matrix(other_factors["factors"]).reshape(-1, width)
    row_indices = arrays.lookup_positions(
        rows["id"].to_numpy(), partials["id"].to_numpy()
    )
    np.add.at(
        product, row_indices, arrays.as_matrix(partials["factors"]).reshape(-1, width)
    )
    return product
