"""Small-file I/O and directory listing on any Hadoop-compatible file system."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from matinee.runtime import scratch_folder


class IterationCheckpoint:
    """A checkpoint that retains only the latest iteration. Spark would keep earlier checkpoints until driver GC."""

    def __init__(self, spark: SparkSession):
        self._spark, self._folder = spark, None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to a new scratch directory, delete the previous checkpoint and read the new one back."""
        folder = scratch_folder(self._spark, "rolling")
        # Snappy compresses poorly on numeric data with scattered zeros, such as non-negative factors.
        rows.write.option("parquet.enable.dictionary", "false").parquet(
            folder, compression="zstd"
        )
        previous_folder, self._folder = self._folder, folder
        if previous_folder is not None:
            fs, hadoop_path = _resolve_path(self._spark, previous_folder)
            fs.delete(hadoop_path, True)
        return self._spark.read.schema(rows.schema).parquet(folder)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def create_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a new file, failing if it already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    fs, target = _resolve_path(spark, new_path)
    if not (
        fs.mkdirs(target.getParent())
        and fs.rename(_resolve_path(spark, path)[1], target)
    ):
        raise OSError(f"Could not rename {path} to {new_path}")


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    create_file(spark, path, json.dumps(content, indent=2) + "\n")


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
