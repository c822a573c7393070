"""Run a NumPy function on the blocks of one table and the parts of another, storing each of them only once.

``map_tiles`` shuffles a copy of a row to every tile that needs it. Where many tiles need the same rows, these copies
fill the disks. Here both tables are packed into bounded parts, which the tasks of a cross join read where they lie.
That trades disk for reading, so no task is given more than a *stripe* of ``STRIPE_PARTS`` parts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matinee.functions import arrays
from matinee.operators.tiles import Columns
from matinee.runtime import materialize, get_work_accumulator

PART_SCHEMA = "tile int, part binary"
STRIPE_PARTS = 128
# Output leaves a task as soon as it has so many rows.
ROW_BATCH_SIZE = 1 << 16

GridFunction = Callable[[pa.Table, Iterator[pa.Table]], Iterable[Columns]]
PairFunction = Callable[[Iterator[tuple[pa.Scalar, pa.Scalar]]], Iterable[Columns]]


def to_single_row_table(**values: np.ndarray) -> pa.Table:
    """Arrays of any sizes as the lists of a single row."""
    return pa.table(
        {
            name: arrays.to_list_array(np.array([own.size]), own.ravel())
            for name, own in values.items()
        }
    )


def from_row(row: pa.Table) -> dict[str, np.ndarray]:
    """The arrays that went into ``as_row``, flattened."""
    return {name: arrays.flat(row[name]) for name in row.column_names}


def to_bytes(table: pa.Table, compression: str | None = "lz4") -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, table.schema, options=pa.ipc.IpcWriteOptions(compression=compression)
    ) as writer:
        writer.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


def from_bytes(value: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(value.as_buffer()).read_all()


def packed(
    rows: DataFrame,
    count: int,
    prepare: Callable[[pa.Table], pa.Table] = lambda table: table,
    codec: str = "lz4",
) -> DataFrame:
    """Store the rows of each ``tile`` below ``count``, or what ``prepare`` makes of them, as one ``part``."""
    return pack_tile_chunks(
        rows,
        count,
        lambda table: [(table["tile"][0].as_py(), prepare(table.drop("tile")))],
        codec,
    )


def pack_tile_chunks(
    rows: DataFrame,
    count: int,
    cut: Callable[[pa.Table], Iterable[tuple[int, pa.Table]]],
    codec: str = "lz4",
) -> DataFrame:
    """Store the numbered tables into which the rows of each ``tile`` below ``count`` are ``cut``.

    Every tile has a partition of its own. Callers number the tiles so that each holds a bounded amount of data.
    """

    def pack(table: pa.Table) -> pa.Table:
        numbers, pieces = zip(
            *((number, to_bytes(piece, codec)) for number, piece in cut(table))
        )
        return pa.table(
            {
                "tile": pa.array(numbers, pa.int32()),
                "part": pa.array(pieces, pa.binary()),
            }
        )

    return materialize(
        rows.repartitionById(count, "tile")
        .groupBy("tile")
        .applyInArrow(pack, PART_SCHEMA)
    )


def map_grid(
    blocks: DataFrame,
    parts: DataFrame,
    function: GridFunction,
    schema: str,
    n_stripes: int | None = 1,
) -> DataFrame:
    """Call ``function`` on each of the ``packed`` blocks with each stripe, whose ``parts`` arrive one by one.

    If ``n_stripes`` is None, every part is a stripe of its own.
    """
    meter = get_work_accumulator(blocks.sparkSession)

    def opened(value: pa.Scalar) -> pa.Table:
        table = from_bytes(value)
        meter.add(Counter(tile_bytes=table.nbytes))
        return table

    def run(pairs: Iterator[tuple[pa.Scalar, pa.Scalar]]) -> Iterator[Columns]:
        if first := next(pairs, None):
            yield from function(
                opened(first[0]), (opened(part) for _, part in chain([first], pairs))
            )

    if n_stripes is not None:
        parts = (
            parts.coalesce(1)
            if n_stripes == 1
            else parts.repartitionById(n_stripes, "tile")
        )
    return _map_pairs(_cross_join_partitions(parts, blocks), run, schema)


def map_matching_chunks(
    pieces: DataFrame, parts: DataFrame, function: PairFunction, schema: str
) -> DataFrame:
    """Call ``function`` for each tile of ``packed_in_pieces``, on every piece beside the part of the same number."""
    return _map_pairs(
        _cross_join_partitions(parts.coalesce(1), pieces).where(
            F.col("tile") == F.col("number")
        ),
        function,
        schema,
    )


def _cross_join_partitions(parts: DataFrame, blocks: DataFrame) -> DataFrame:
    """One partition for every two of the inputs. A cross join streams its left side and holds its right one."""
    return parts.crossJoin(
        blocks.selectExpr("tile AS number", "part AS block").hint(
            "shuffle_replicate_nl"
        )
    )


def _map_pairs(pairs: DataFrame, function: PairFunction, schema: str) -> DataFrame:
    output = StructType.fromDDL(schema)
    meter = get_work_accumulator(pairs.sparkSession)
    arrow_output = to_arrow_schema(output)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n_waiting = [], 0
        for columns in chain(
            function(pair for batch in batches for pair in zip(*batch.columns)), [None]
        ):
            if columns is not None:
                waiting.append(pa.RecordBatch.from_pydict(columns, arrow_output))
                n_waiting += len(waiting[-1])
            if columns is None or n_waiting >= ROW_BATCH_SIZE:
                meter.add(Counter(rows_returned=n_waiting))
                yield from pa.Table.from_batches(
                    waiting, arrow_output
                ).combine_chunks().to_batches()
                waiting, n_waiting = [], 0

    return pairs.select("block", "part").mapInArrow(run, output)
