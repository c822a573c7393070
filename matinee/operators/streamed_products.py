"""Multiplication of a sparse user-by-movie matrix X by user or item factors, without shuffling factor vectors.

When a matrix has many blocks, ``matinee.operators.products`` shuffles almost one vector per cell in every iteration.
Here each block's vectors are serialised as one packed part, and its cells are split into sub-blocks by the block they
reference on the other side. Each task streams those parts, sums the partial products, and writes its updated part.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.accumulators import AddingAccumulatorParam
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions import arrays
from matinee.functions.hashing import hash_bucket
from matinee.operators import grid
from matinee.operators.matrix import OTHER_SIDE, RatingMatrix
from matinee.operators.products import (
    Block,
    BlockedMatrix,
    Factors,
    BlockUpdate,
    random_vector,
)
from matinee.operators.tiles import Columns
from matinee.runtime import TaskSizes, run_in_parallel, compute_task_count
from matinee.sources.files import IterationCheckpoint


@dataclass(frozen=True, kw_only=True)
class PackedFactors(Factors):
    """Factors whose ``vectors`` are deserialised from ``parts``: one per block, with its ids, factors and memory."""

    parts: DataFrame

    @classmethod
    def of(
        cls, parts: DataFrame, width: int, gram: np.ndarray | None = None
    ) -> PackedFactors:
        def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for state in (
                _deserialize_part(part) for batch in batches for part in batch["part"]
            ):
                factors = arrays.vector_column(state["factors"].reshape(-1, width))
                yield pa.record_batch({"id": state["id"], "factors": factors})

        return cls(
            parts.mapInArrow(unpack, "id long, factors array<float>"),
            width,
            gram,
            parts=parts,
        )


class StreamedMatrix(AbstractContextManager):
    """A sparse matrix of ``cells.value`` in ``n_blocks`` blocks per side, multiplied like a ``BlockedMatrix``."""

    def __init__(self, matrix: RatingMatrix, cells: DataFrame, n_blocks: int):
        self.spark = cells.sparkSession
        self.matrix = matrix
        self.n_blocks = n_blocks
        jobs = [partial(self._pack, cells, side) for side in OTHER_SIDE]
        self.pieces = dict(zip(OTHER_SIDE, run_in_parallel(self.spark, jobs)))
        self._states = {side: IterationCheckpoint(self.spark) for side in OTHER_SIDE}

    def __exit__(self, *_: object) -> None:
        """Release references to the packed cells so that Spark can clean them up."""
        self.pieces.clear()

    def random(self, side: str, width: int, seed: int) -> PackedFactors:
        """Generate random factor vectors of length ``width`` that depend only on the seed and the id."""

        def build_initial_state(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by("id")
            return grid.to_single_row_table(
                id=rows["id"].to_numpy(),
                factors=arrays.flat(rows["factors"]),
                memory=np.zeros(0),
            )

        ids = self.matrix.margin(side).select(F.col(f"{side}_id").alias("id"))
        vectors = ids.withColumns(
            {
                "tile": hash_bucket(self.n_blocks, "id"),
                "factors": random_vector(side, width, seed),
            }
        )
        return PackedFactors.of(
            grid.packed(vectors, self.n_blocks, build_initial_state), width
        )

    def multiply(
        self,
        side: str,
        other_factors: PackedFactors,
        update: BlockUpdate | None = None,
        previous: PackedFactors | None = None,
    ) -> PackedFactors:
        """Compute new factors for ``side`` as X times ``other_factors``.

        If given, ``update`` derives the new factors from that product and the ``previous`` factors. The result
        replaces the side's previous checkpoint, which can no longer be read.
        """
        # Extended precision keeps task completion order from affecting the sum.
        gram = self.spark.sparkContext.accumulator(
            np.longdouble(0), AddingAccumulatorParam(0.0)
        )
        width = other_factors.width
        squared_norms = (
            self.matrix.count(OTHER_SIDE[side])
            if other_factors.gram is None
            else np.diag(other_factors.gram)
        )

        def update_block(
            pairs: Iterator[tuple[pa.Scalar, pa.Scalar]],
        ) -> Iterator[Columns]:
            header, block = _sum_partial_products(pairs, width, np.sqrt(squared_norms))
            factors, solver_state = update(block) if update else (block.product, None)
            factors = factors.astype(np.float32)
            gram.add(np.matmul(factors.T, factors, dtype=float))
            solver_state = (
                factors[:, :0] if solver_state is None else solver_state
            ).astype(np.float32)
            state = grid.to_single_row_table(
                id=header["id"], factors=factors, memory=solver_state
            )
            yield {
                "tile": header["tile"],
                "part": [grid.to_bytes(state, compression=None)],
            }

        empty_parts = self.spark.range(self.n_blocks, numPartitions=1).selectExpr(
            "int(id) AS tile", "binary(NULL) AS part"
        )
        previous_parts = (
            empty_parts if previous is None else previous.parts
        ).withColumn("tile", -1 - F.col("tile"))
        # Blocks are updated in this job's only stage, where Spark applies each task's accumulator update exactly once.
        updated = grid.map_matching_chunks(
            self.pieces[side],
            other_factors.parts.union(previous_parts),
            update_block,
            grid.PART_SCHEMA,
        )
        parts = self._states[side].replace(updated)
        return PackedFactors.of(parts, len(gram.value), gram.value.astype(float))

    def _pack(self, cells: DataFrame, side: str) -> DataFrame:
        rows = cells.selectExpr(
            f"{side}_id AS id", f"{OTHER_SIDE[side]}_id AS other_id", "value"
        )
        tile_columns = {
            "tile": hash_bucket(self.n_blocks, "id"),
            "other_tile": hash_bucket(self.n_blocks, "other_id"),
        }
        return grid.pack_tile_chunks(
            rows.withColumns(tile_columns), self.n_blocks, _split_into_sub_blocks
        )


Matrix = BlockedMatrix | StreamedMatrix


def build_block_matrix(matrix: RatingMatrix, cells: DataFrame, width: int) -> Matrix:
    """Build a block matrix from ``cells.value``.

    Large matrices are streamed, provided that each row fits in one block and each side fits in one stripe.
    """
    spark = cells.sparkSession
    task_sizes = TaskSizes.of(cells.sparkSession)
    workload = max(matrix.n_cells, width * max(map(matrix.count, OTHER_SIDE)) / 2)
    min_blocks = math.ceil(workload / task_sizes.tile_entries)
    max_row_length = max(map(matrix.longest, OTHER_SIDE))
    if (
        matrix.n_cells * width <= task_sizes.routed_products
        or min_blocks > grid.STRIPE_PARTS
        or max_row_length > task_sizes.tile_entries
    ):
        return BlockedMatrix(matrix, cells, width)
    return StreamedMatrix(
        matrix,
        cells,
        min(
            grid.STRIPE_PARTS,
            compute_task_count(spark, workload, task_sizes.tile_entries, 1 / 8),
        ),
    )


def _deserialize_part(part: pa.Scalar) -> dict[str, np.ndarray]:
    return grid.from_row(grid.from_bytes(part))


def _split_into_sub_blocks(cells: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    """Yield a header of row ids keyed by ``-1 - tile``, then sub-blocks of non-zero cells keyed by ``other_tile``."""
    ids, row_indices = arrays.factorize_ids(cells["id"].to_numpy())
    tile = cells["tile"][:1].to_numpy()
    n_rows = np.array([len(ids)])
    yield -1 - int(tile[0]), grid.to_single_row_table(tile=tile, id=ids, n_rows=n_rows)
    other_tiles, other_ids, values = (
        cells[name].to_numpy() for name in ("other_tile", "other_id", "value")
    )
    max_row_norm = np.sqrt(
        np.bincount(row_indices, np.ceil(values * values)).max(keepdims=True)
    )
    order = np.lexsort((other_ids, row_indices, other_tiles))
    order = order[values[order] != 0]
    block_ids, offsets = np.unique(other_tiles[order], return_index=True)
    for block_id, cell_indices in zip(block_ids.tolist(), np.split(order, offsets[1:])):
        (unique_rows, lengths), (column_ids, columns) = np.unique_counts(
            row_indices[cell_indices]
        ), arrays.factorize_ids(other_ids[cell_indices])
        index_arrays = {"rows": unique_rows, "lengths": lengths, "columns": columns}
        index_arrays = {
            name: array.astype(np.int32) for name, array in index_arrays.items()
        }
        yield block_id, grid.to_single_row_table(
            n_rows=n_rows,
            longest=max_row_norm,
            wanted=column_ids,
            values=values[cell_indices],
            **index_arrays,
        )


def _sum_partial_products(
    pairs: Iterator[tuple[pa.Scalar, pa.Scalar]], width: int, column_norms: np.ndarray
) -> tuple[dict[str, np.ndarray], Block]:
    """Return a block's header and a ``Block`` with the sum of its sub-block products and its previous state.

    Every sum is bounded by the largest row norm times the other side's ``column_norms``. Partial products are rounded
    to the precision of that bound, so their sum is exact and independent of the order in which parts arrive.
    """
    product, previous_state = None, [np.zeros((0, 0))] * 2
    for chunk, part in pairs:
        cells = _deserialize_part(chunk)
        if product is None:
            product = np.zeros((cells["n_rows"][0], width))
        if "id" in cells:
            header = cells
            if part.is_valid:
                previous_state = [
                    _deserialize_part(part)[name]
                    .reshape(len(product), -1)
                    .astype(float)
                    for name in ("factors", "memory")
                ]
        else:
            other_state = _deserialize_part(part)
            columns = other_state["id"].searchsorted(cells["wanted"])[cells["columns"]]
            sparse = arrays.SparseRows(
                cells["lengths"], columns, cells["values"], width
            )
            dense = other_state["factors"].reshape(-1, width)
            rounding_offset = np.ldexp(
                3.0, np.frexp(cells["longest"] * column_norms)[1]
            )
            for batch_rows, batch_columns, values in sparse.batches:
                partial_products = (
                    values @ dense.take(batch_columns, axis=0).astype(float)
                )[:, 0]
                product[cells["rows"][batch_rows]] += (
                    partial_products + rounding_offset
                ) - rounding_offset
    return header, Block(product, *previous_state)
