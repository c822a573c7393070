"""Helpers for applying NumPy kernels to text columns in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.functions.names import unique_column_name

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20
# Bytes of text per chunk, sized so that intermediate arrays fit in the CPU cache.
CACHE_BYTES = 1 << 18

Kernel = Callable[[pa.Array], pa.Array]


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with the Unicode replacement character."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the session's maximum Arrow batch size in bytes, unless it is already configured.

    Spark's default is sized for narrow rows, and would make a Python worker hold hundreds of megabytes of documents.
    """
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, BATCH_BYTES)


def apply_kernel(
    kernel: Kernel, return_type: str, column: Column, chunk_size: int = CACHE_BYTES
) -> Column:
    """Apply ``kernel`` as an Arrow UDF to non-null texts or lists, about ``chunk_size`` bytes or elements at a time."""
    limit_arrow_batch_size(SparkSession.active())

    def compute(batch: pa.Array) -> pa.Array:
        result = pa.concat_arrays(
            [kernel(chunk) for chunk in slice_batch(batch, chunk_size)]
        )
        # Python workers are reused across jobs, so release the memory that Arrow's pool would otherwise retain.
        pa.default_memory_pool().release_unused()
        return result

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    return F.arrow_udf(compute, return_type).asNondeterministic()(column)


def with_derived_columns(
    df: DataFrame, expr: Column, derive_columns: Callable[[Column], dict[str, Column]]
) -> DataFrame:
    """Add the columns that ``derive_columns`` builds from ``expr``, evaluating ``expr`` only once per row."""
    temp_col = unique_column_name("value", df)
    return (
        df.withColumn(temp_col, expr)
        .withColumns(derive_columns(F.col(temp_col)))
        .drop(temp_col)
    )


def slice_batch(batch: pa.Array, chunk_size: int) -> Iterator[pa.Array]:
    """Split ``batch`` at row boundaries into chunks of about ``chunk_size`` bytes or list elements."""
    offsets = _offsets(batch)
    target_offsets = np.linspace(
        offsets[0],
        offsets[-1],
        round((offsets[-1] - offsets[0]) / chunk_size),
        endpoint=False,
    )
    boundaries = np.unique([0, *np.searchsorted(offsets, target_offsets), len(batch)])
    return (batch[start:stop] for start, stop in zip(boundaries, boundaries[1:]))


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their start offsets, with the total length as a final offset."""
    offsets = _offsets(texts)
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from ``data`` and ``offsets``. Inverse of ``to_byte_buffer``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _offsets(batch: pa.Array) -> np.ndarray:
    dtype = np.int64 if str(batch.type).startswith("large_") else np.int32
    return np.frombuffer(batch.buffers()[1], dtype, batch.offset + len(batch) + 1)[
        batch.offset :
    ].astype(np.int64)
