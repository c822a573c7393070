"""Apply a NumPy function to cogrouped tiles of two DataFrames."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matinee.runtime import get_shuffle_partitions, get_work_accumulator

MAX_TASKS = 200_000
# Load balancing does not improve beyond this many tasks per core or shuffle partition, so extra tiles share tasks.
MAX_WAVES = 8

# A batch of output rows, as one NumPy or Arrow array per column.
Columns = Mapping[str, Any]
TileFunction = Callable[[pa.Table, pa.Table], Iterable[Columns]]


def repartition_by_tile(df: DataFrame, tasks: int) -> DataFrame:
    """Repartition ``df`` by ``tile`` id, as ``map_tiles`` expects."""
    return df.repartitionById(min(tasks, MAX_TASKS), "tile")


def map_tiles(
    left: DataFrame,
    right: DataFrame,
    function: TileFunction,
    schema: str,
    tasks: int,
    left_is_dealt: bool = False,
) -> DataFrame:
    """Cogroup both DataFrames by ``tile`` and apply ``function`` to each tile that has rows in ``left``.

    Callers assign tile ids so that each tile holds a bounded amount of data. Tiles are distributed across ``tasks``
    partitions by id, not by hash: they are few and expensive, so a hash collision would double the stage's runtime.
    Null arrays are passed to ``function`` as empty arrays.
    """
    output_schema = StructType.fromDDL(schema)
    spark = left.sparkSession
    arrow_schema = to_arrow_schema(output_schema)
    work_accumulator = get_work_accumulator(spark)
    if not left_is_dealt:
        tasks = min(
            tasks,
            MAX_WAVES
            * max(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism),
        )

    def process_tile(left_table: pa.Table, right_table: pa.Table) -> pa.Table:
        results = function(left_table, right_table) if left_table.num_rows else ()
        batches = [
            pa.RecordBatch.from_pydict(result, arrow_schema) for result in results
        ]
        work_accumulator.add(
            Counter(
                tile_bytes=left_table.nbytes + right_table.nbytes,
                rows_returned=sum(map(len, batches)),
            )
        )
        return pa.Table.from_batches(batches, arrow_schema).combine_chunks()

    def group_by_tile(df: DataFrame, is_partitioned: bool = False) -> GroupedData:
        # Null arrays are ten times slower to convert to Arrow than empty ones. Aliasing assigns new expression ids,
        # without which column references are ambiguous when both sides of a cogroup derive from the same DataFrame.
        expressions = {
            name: f"coalesce({name}, array())" if "array" in dtype else name
            for name, dtype in df.dtypes
        }
        aliased_df = df.selectExpr(
            *(f"{expression} AS {name}" for name, expression in expressions.items())
        )
        return (
            aliased_df if is_partitioned else repartition_by_tile(aliased_df, tasks)
        ).groupBy("tile")

    return (
        group_by_tile(left, left_is_dealt)
        .cogroup(group_by_tile(right))
        .applyInArrow(process_tile, output_schema)
    )
