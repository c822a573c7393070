"""Spark session setup, task sizing, reliable checkpointing and concurrent job execution."""

from __future__ import annotations

import math
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, fields
from typing import Any, TypeVar

from pyspark import Accumulator, inheritable_thread_target
from pyspark.accumulators import AddingAccumulatorParam
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

T = TypeVar("T")

STATE_STORE_PACKAGE = "org.apache.spark.sql.execution.streaming.state"
INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Start every shuffle with enough partitions for a large input; AQE coalesces the small ones.
    INITIAL_PARTITIONS_KEY: "8192",
    # Apply window group limits before and after the shuffle, even for top-N queries with a large N.
    "spark.sql.optimizer.windowGroupLimitThreshold": "100000",
    # Iterative training leaves a stale checkpoint after every iteration.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A task's Gram matrix counts toward spark.driver.maxResultSize only if it is too large for a direct result.
    "spark.task.maxDirectResultSize": "64m",
    # Streaming state for every user, movie and request is too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": f"{STATE_STORE_PACKAGE}.RocksDBStateStoreProvider",
    # A training run repeats a few hundred distinct stages, which should be compiled only once.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording the call site of every column expression makes building a plan five times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Inputs are small in local mode, so use smaller partitions and less initial task memory than on a cluster.
LOCAL_DEFAULTS = {
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.buffer.pageSize": "4m",
    "spark.sql.streaming.stateStore.providerClass": f"{STATE_STORE_PACKAGE}.HDFSBackedStateStoreProvider",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
}
SETTINGS_PREFIX = "spark.matinee."
MAX_CONCURRENT_JOBS = 8
# Sharded tables are partitioned on disk by this column.
PARTITION_COLUMN = "shard"


class LocalLock(threading.Semaphore):
    """A picklable lock that is recreated when a class that references it is serialized to an executor."""

    def __reduce__(self) -> tuple:
        return threading.Semaphore, ()


_setup_lock = LocalLock()


def create_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended config. All jobs also run on an externally created session."""
    return (
        SparkSession.builder.appName("matinee")
        .config(map=SESSION_DEFAULTS | (overrides or {}))
        .getOrCreate()
    )


def local_session(
    cores: int, memory: str = "4g", overrides: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session for development and tests."""
    local_conf = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
        INITIAL_PARTITIONS_KEY: str(cores),
    }
    return create_session(LOCAL_DEFAULTS | local_conf | (overrides or {}))


@dataclass(frozen=True)
class TaskSizes:
    """Task sizing thresholds. They control how work is partitioned and never change the result of an exact job.

    Each can be overridden by the session config ``spark.matinee.<name>``.

    Attributes:
        hot_key_rows: row count above which a key is treated as skewed and split across several tasks.
        broadcast_rows: maximum row count for broadcasting a narrow numeric table.
        tile_entries: number of sparse matrix entries per NumPy task.
        tile_side: number of vectors along each dimension of a user-by-movie scoring tile.
        list_piece: number of entries per chunk of an inverted list.
        routed_products: estimated number of products above which tasks read packed parts instead of receiving
            replicated rows through a shuffle. See ``matinee.operators.grid``.
    """

    hot_key_rows: int = 250_000
    broadcast_rows: int = 500_000
    tile_entries: int = 4_000_000
    tile_side: int = 16_384
    list_piece: int = 2_048
    routed_products: int = 100_000_000

    @classmethod
    def of(cls, spark: SparkSession) -> TaskSizes:
        return cls(
            **{
                f.name: int(spark.conf.get(SETTINGS_PREFIX + f.name, str(f.default)))
                for f in fields(cls)
            }
        )


def get_work_accumulator(spark: SparkSession) -> Accumulator[Counter]:
    """Return the session's accumulator of tile metrics. Retried tasks may be double-counted.

    It tracks ``tile_bytes`` sent and ``rows_returned``, plus ``pairs_met`` and ``pairs_scored`` for searches.
    """
    sc = spark.sparkContext
    with _setup_lock:
        if not hasattr(sc, "matinee_meter"):
            sc.matinee_meter = sc.accumulator(
                Counter(), AddingAccumulatorParam(Counter())
            )
    return sc.matinee_meter


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(
        spark.conf.get(INITIAL_PARTITIONS_KEY, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )


def compute_task_count(
    spark: SparkSession,
    total_work: float,
    per_task: float,
    smallest_share: float = 1 / 64,
) -> int:
    """Return the task count that keeps each task within ``per_task`` units of work, rounded up to full task waves.

    Smaller inputs are still spread across idle cores, provided each task gets ``smallest_share`` of ``per_task``.
    """
    cores = spark.sparkContext.defaultParallelism
    n_waves = math.ceil(total_work / per_task / cores)
    return max(
        2, min(n_waves * cores, math.ceil(total_work / (per_task * smallest_share)))
    )


def ensure_parallelism(rows: DataFrame, key: str) -> DataFrame:
    """Repartition ``rows`` by ``key`` across all cores, unless there is already at least one input file per core."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows if len(rows.inputFiles()) >= cores else rows.repartition(cores, key)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder. A cluster without it is refused, because
    files on one machine would be lost with that machine.
    """
    sc = spark.sparkContext
    with _setup_lock:
        checkpoint_dir = sc.getCheckpointDir()
        shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
        if shared_dir is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that every executor can reach"
                )
            shared_dir = tempfile.mkdtemp(prefix="matinee-")
        if checkpoint_dir is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def scratch_folder(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared directory, for output with no caller-specified location."""
    return f"{get_shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def with_shuffle_cleanup(rows: DataFrame) -> DataFrame:
    """Return ``rows`` as a single-use DataFrame whose shuffle files are removed when its action completes.

    Shuffle files otherwise remain until driver GC, so a long job needs disk space for all its stages at once. Spark
    reads the config when a DataFrame is created, so the session's previous value is restored immediately.
    """
    if vars(rows).get("is_single_use"):
        return rows
    conf = rows.sparkSession.conf
    with _setup_lock:
        previous = conf.get(SHUFFLE_CLEANUP_KEY, None)
        conf.set(SHUFFLE_CLEANUP_KEY, "true")
        try:
            single_use_df = rows.select("*")
            single_use_df.is_single_use = True
            return single_use_df
        finally:
            (
                conf.unset(SHUFFLE_CLEANUP_KEY)
                if previous is None
                else conf.set(SHUFFLE_CLEANUP_KEY, previous)
            )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so reuse is cheap and survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return with_shuffle_cleanup(rows).checkpoint()


def write_table(rows: DataFrame, path: str, sharded: bool) -> None:
    """Write a new Parquet table. If ``sharded``, partition it by shard to enable partition pruning."""
    if sharded:
        rows.hint("rebalance", PARTITION_COLUMN).write.partitionBy(
            PARTITION_COLUMN
        ).parquet(path)
    else:
        rows.write.parquet(path)


def written(rows: DataFrame, name: str, sharded: bool = False) -> DataFrame:
    """Materialize ``rows`` as a persistent Parquet table in the shared directory, with accurate size statistics.

    A checkpoint retains Spark's size estimate, which for a join is the product of both sides. With iterative
    self-joins, that estimate soon has so many digits that query planning takes longer than execution.
    """
    path = scratch_folder(rows.sparkSession, name)
    write_table(rows, path, sharded)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def measured(
    rows: DataFrame,
    store: Callable[[DataFrame], DataFrame] = materialize,
    /,
    **aggregates: Column,
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` with ``store`` and compute global ``aggregates`` in the same pass."""
    observation = Observation()
    materialized_df = store(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return materialized_df, observation.get


def counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and compute the row count in the same pass."""
    materialized_df, metrics = measured(rows, n_rows=F.count("*"))
    return materialized_df, metrics["n_rows"]


def run_in_parallel(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently, so that small stages do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
