"""Joins and row numbering that keep partitions balanced under key skew."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matinee.functions.hashing import hash_bucket, explode_buckets
from matinee.functions.names import quoted, unique_column_name
from matinee.runtime import (
    TaskSizes,
    materialize,
    measured,
    get_shuffle_partitions,
    compute_task_count,
)

# Hot-key splits are smaller than one task's workload, so a task that receives a few extra is not overloaded.
PIECES_PER_TASK = 16


@dataclass(frozen=True)
class HotKeys:
    """Skewed keys with too many rows for a single task.

    A key is hot if its row count exceeds both ``hot_key_rows`` and the split size, a fraction of the average number of
    such rows per task. This leaves fewer than ``PIECES_PER_TASK`` hot keys per shuffle partition, so their table can
    be broadcast.

    Attributes:
        table: the hot keys, with the number of splits for each in ``pieces``.
        busiest: the row count of the most frequent key.
    """

    keys: list[str]
    table: DataFrame
    busiest: int

    @classmethod
    def among(cls, counts: DataFrame, keys: list[str]) -> HotKeys | None:
        """Detect hot keys from a table with each key's row ``count``. Return None if there are none."""
        spark, count = counts.sparkSession, F.col("count")
        threshold = TaskSizes.of(spark).hot_key_rows
        candidates, stats = measured(
            counts.select(*keys, count).where(count > threshold),
            rows=F.sum(count),
            most=F.max(count),
        )
        if not stats["rows"]:
            return None
        split_size = (
            max(threshold, stats["rows"] / get_shuffle_partitions(spark))
            / PIECES_PER_TASK
        )
        return cls(
            keys,
            candidates.where(count > split_size).select(
                *keys, F.ceil(count / split_size).alias("pieces")
            ),
            stats["most"],
        )

    def mark(self, rows: DataFrame, name: str) -> DataFrame:
        """Add column ``name`` with the number of splits for each row's key, which is 1 unless the key is hot."""
        key_aliases = [f"{name}_key_{i}" for i in range(len(self.keys))]
        join_condition = [
            F.col(key).eqNullSafe(F.col(alias))
            for key, alias in zip(self.keys, key_aliases)
        ]
        joined = rows.join(
            F.broadcast(self.table.toDF(*key_aliases, name)), join_condition, "left"
        )
        return joined.drop(*key_aliases).withColumn(name, F.coalesce(name, F.lit(1)))


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str | Sequence[str],
    how: str = "inner",
    busiest: int | None = None,
    keys_from: DataFrame | None = None,
    table_rows: int | None = None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with few rows per key, salting the join keys that are hot in ``rows``.

    Detecting hot keys costs one scan of ``rows``, or of ``keys_from`` if that is cheaper, or of ``counts`` if each
    key's ``count`` is precomputed. Pass an upper bound on the rows per key as ``busiest`` to skip the scan when no key
    can be hot. Pass the row count of a narrow ``table`` as ``table_rows`` to use a broadcast join instead when the
    table is small enough.
    """
    task_sizes = TaskSizes.of(rows.sparkSession)
    join_keys = [key] if isinstance(key, str) else list(key)
    if table_rows is not None and table_rows <= task_sizes.broadcast_rows:
        return rows.join(F.broadcast(table), join_keys, how)
    if busiest is not None and busiest <= task_sizes.hot_key_rows:
        return rows.join(table, join_keys, how)
    if counts is None:
        counts = (rows if keys_from is None else keys_from).groupBy(*join_keys).count()
    hot_keys = HotKeys.among(counts, join_keys)
    if hot_keys is None:
        return rows.join(table, join_keys, how)
    salt = unique_column_name("salt", rows, table)
    salted = hot_keys.mark(rows, salt).withColumn(
        salt, hash_bucket(F.col(salt), *_row_identity_columns(rows, join_keys))
    )
    return salted.join(
        hot_keys.mark(table, salt).withColumn(salt, explode_buckets(F.col(salt))),
        [*join_keys, salt],
        how,
    ).drop(salt)


def _row_identity_columns(rows: DataFrame, keys: list[str]) -> list[Column]:
    """Return columns that distinguish rows with the same key and are deterministic across task retries.

    The input partition id separates exact duplicates. Doubles are excluded because floating-point sums vary slightly
    between runs, and strings are used only when no cheaper column is available.
    """
    non_key_dtypes = [
        (name, dtype)
        for name, dtype in rows.dtypes
        if name not in keys and rows.columns.count(name) == 1
    ]
    exact_columns = [
        name
        for name, dtype in non_key_dtypes
        if dtype in ("bigint", "int", "timestamp")
    ]
    return [
        F.spark_partition_id(),
        *map(
            quoted,
            exact_columns
            or [name for name, dtype in non_key_dtypes if dtype == "string"],
        ),
    ]


def with_running_total(
    rows: DataFrame, order_by: Sequence[str], amount: Column, name: str
) -> DataFrame:
    """Add column ``name`` with the sum of ``amount`` over all preceding rows, and materialise the result.

    ``order_by`` must have no ties. Range partitions are summed separately, so only one row per range goes through the
    single-partition window.
    """
    partitioned = materialize(
        rows.repartitionByRange(*order_by).withColumn("range", F.spark_partition_id())
    )
    totals = partitioned.groupBy("range").agg(F.sum(amount).alias("total"))
    offsets = totals.select(
        "range",
        (F.sum("total").over(Window.orderBy("range")) - F.col("total")).alias("shift"),
    )
    running_window = (
        Window.partitionBy("range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_total = F.col("shift") + F.sum(amount).over(running_window) - amount
    return materialize(
        partitioned.join(F.broadcast(offsets), "range").select(
            *rows.columns, preceding_total.alias(name)
        )
    )


def with_row_positions(
    rows: DataFrame,
    sort_hash: Column,
    tiebreakers: list[str],
    group_key: str | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Number rows per group, or globally, ordered by the hexadecimal ``sort_hash`` and then ``tiebreakers``.

    Adds a zero-based ``position`` and ``group_size``. Groups too large for one task are split into hash ranges, which
    are numbered separately and then offset by the sizes of the preceding ranges. Passing ``n_rows``, if it is known,
    can save a scan.
    """
    if group_key is None:
        n_rows = rows.count() if n_rows is None else n_rows
        numbered = _number_by_ranges(
            rows.withColumn("everything", F.lit(0)),
            sort_hash,
            "everything",
            tiebreakers,
            n_rows,
        )
    else:
        may_have_hot_keys = (
            n_rows is None or n_rows > TaskSizes.of(rows.sparkSession).hot_key_rows
        )
        hot_keys = (
            HotKeys.among(rows.groupBy(group_key).count(), [group_key])
            if may_have_hot_keys
            else None
        )
        marked = (
            hot_keys.mark(rows, "pieces")
            if hot_keys
            else rows.withColumn("pieces", F.lit(1))
        )
        # The hash is wider than a rating and does not compress, so compute it after the shuffle.
        hashed = (
            marked.where("pieces = 1")
            .repartition(group_key)
            .withColumn("draw", sort_hash)
        )
        ordered_window = Window.partitionBy(group_key).orderBy("draw", *tiebreakers)
        group_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        numbered = hashed.withColumns(
            {
                "position": F.row_number().over(ordered_window).cast("long") - 1,
                "group_size": F.count("*").over(group_window),
            }
        )
        if hot_keys:
            numbered_hot_rows = _number_by_ranges(
                marked.where("pieces > 1"),
                sort_hash,
                group_key,
                tiebreakers,
                hot_keys.busiest,
            )
            numbered = numbered.drop("draw").unionByName(numbered_hot_rows)
    return numbered.select(*rows.columns, "position", "group_size")


def _number_by_ranges(
    rows: DataFrame,
    sort_hash: Column,
    group_key: str,
    tiebreakers: list[str],
    max_group_size: int,
) -> DataFrame:
    """Number rows by hash range. Exact duplicates share a hash, so they are collapsed first and exploded afterwards."""
    spark = rows.sparkSession
    rows_per_task = TaskSizes.of(spark).hot_key_rows
    hash_fraction = F.conv(F.substring(sort_hash, 1, 8), 16, 10).cast("long") / 16**8
    deduplicated, stats = measured(
        rows.groupBy(*rows.columns)
        .agg(F.count("*").alias("copies"))
        .withColumn(
            "range",
            F.floor(
                hash_fraction * compute_task_count(spark, max_group_size, rows_per_task)
            ),
        ),
        most_copies=F.coalesce(F.max("copies"), F.lit(0)),
    )
    group_window = Window.partitionBy(group_key)
    offsets = (
        deduplicated.groupBy(group_key, "range")
        .agg(F.sum("copies").alias("size"))
        .select(
            group_key,
            "range",
            (F.sum("size").over(group_window.orderBy("range")) - F.col("size")).alias(
                "shift"
            ),
            F.sum("size").over(group_window).alias("group_size"),
        )
    )
    running_window = (
        Window.partitionBy(group_key, "range")
        .orderBy("draw", *tiebreakers)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    last_position = F.col("last")
    runs = (
        deduplicated.repartition(group_key, "range")
        .join(offsets.hint("shuffle_hash"), [group_key, "range"])
        .withColumn("draw", sort_hash)
        .withColumn("last", F.col("shift") + F.sum("copies").over(running_window) - 1)
        .withColumn(
            "first",
            F.explode(
                F.sequence(
                    last_position - F.col("copies") + 1,
                    last_position,
                    F.lit(rows_per_task),
                )
            ),
        )
    )
    if stats["most_copies"] > rows_per_task:
        # Set the partition count explicitly, or Spark would coalesce these few rows without knowing their exploded size.
        runs = runs.repartition(
            compute_task_count(spark, max_group_size, rows_per_task), group_key, "first"
        )
    positions = F.sequence(
        "first", F.least(F.col("first") + (rows_per_task - 1), last_position)
    )
    return runs.select(
        *rows.columns, F.explode(positions).alias("position"), "group_size"
    )
