"""Versioned outputs with atomic commits, so readers never see a partial write.

A job writes to a new directory and then commits it by creating an empty marker file named after it. Directories
without a marker are ignored, so an interrupted job leaves the previous version current. Nothing is ever overwritten
or deleted. Each output assumes a single writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matinee.sources import files

MARKERS_DIR = "_published"
WHOLE, CHANGES = "whole", "changes"
# After this many delta batches, a keyed table is compacted into a full snapshot to keep reads cheap.
COMPACT_AFTER = 32

# An aggregate that merges a column's values for one key across batches.
MergeRule = Callable[[str], Column]


def newest(column: str) -> Column:
    return F.max_by(column, "version")


def oldest(column: str) -> Column:
    return F.min_by(column, "version")


@dataclass(frozen=True)
class Version:
    folder: str
    kind: str
    batch: str


class VersionedFolder:
    """A directory that stores successive versions of a model or a report."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def versions(self) -> list[Version]:
        """Return the published versions, oldest first."""
        markers = (
            name.split("_", 3)
            for name in files.list_folder(self.spark, f"{self.path}/{MARKERS_DIR}")
        )
        return [
            Version(f"{self.path}/{number}_{run_id}", kind, unquote(batch))
            for number, run_id, kind, batch in markers
        ]

    def latest(self) -> str:
        """Return the directory of the current version."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"Nothing has been published at {self.path}")
        return versions[-1].folder

    def has_batch(self, batch: str) -> bool:
        if not batch:
            raise ValueError("A batch needs a name")
        return any(version.batch == batch for version in self.versions())

    @contextmanager
    def publish(self, batch: str = "", kind: str = WHOLE) -> Iterator[str]:
        """Yield a new directory path and commit it as the current version only if the block succeeds."""
        version_name = f"{len(self.versions()):09d}_{uuid.uuid4().hex[:8]}"
        yield f"{self.path}/{version_name}"
        files.create_file(
            self.spark,
            f"{self.path}/{MARKERS_DIR}/{version_name}_{kind}_{quote(batch, safe='')}",
        )


class Table(VersionedFolder):
    """A merge-on-read Parquet table that applies each named batch exactly once.

    A batch writes only its own rows, at most one per ``key``, so write cost scales with the batch, not the table.
    Reads merge rows with the same key using the per-column ``rules``, which default to ``newest``. A table without a
    key is append-only.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = (),
        rules: Mapping[str, MergeRule] | None = None,
    ):
        super().__init__(spark, path)
        self.schema = StructType.fromDDL(schema)
        self.key = list(key)
        self.rules = rules or {}

    def read(self) -> DataFrame:
        versions = get_active_versions(self.versions())
        return (
            self._merged(versions).select(*self.schema.names)
            if self.key and versions[1:]
            else self._scan(*versions)
        )

    def after(self, batch: str) -> DataFrame:
        """Read the table as of ``batch``, with a ``status`` of 'inserted', 'updated' or 'kept' for each row."""
        versions = self.versions()
        versions = get_active_versions(
            versions[: [version.batch for version in versions].index(batch) + 1]
        )
        batch_version = len(versions) - 1
        status = (
            F.when(F.max("version") < batch_version, "kept")
            .when(F.min("version") < batch_version, "updated")
            .otherwise("inserted")
        )
        return self._merged(versions, status.alias("status"))

    def replace(self, rows: DataFrame) -> None:
        """Replace the table contents by publishing ``rows`` as a full snapshot."""
        self._write(rows, "", WHOLE)

    def apply(self, rows: DataFrame, batch: str) -> None:
        """Upsert or append ``rows``, unless ``batch`` has already been applied."""
        if self.has_batch(batch):
            return
        self._write(rows, batch, CHANGES)
        if self.key and len(get_active_versions(self.versions())) > COMPACT_AFTER:
            self.replace(self.read())

    def _write(self, rows: DataFrame, batch: str, kind: str) -> None:
        typed_df = rows.select(
            *(F.col(field.name).cast(field.dataType) for field in self.schema)
        )
        with self.publish(batch, kind) as version_dir:
            # Sorted files let a filter on the key skip most row groups.
            (
                typed_df.sortWithinPartitions(self.key[0]) if self.key else typed_df
            ).write.parquet(version_dir)

    def _scan(self, *versions: Version) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *(version.folder for version in versions)
        )

    def _merged(self, versions: list[Version], *extra_aggs: Column) -> DataFrame:
        version_dfs = (
            self._scan(version).withColumn("version", F.lit(number))
            for number, version in enumerate(versions)
        )
        merge_aggs = [
            self.rules.get(name, newest)(name).alias(name)
            for name in self.schema.names
            if name not in self.key
        ]
        return (
            reduce(DataFrame.unionByName, version_dfs)
            .groupBy(*self.key)
            .agg(*merge_aggs, *extra_aggs)
        )


def get_active_versions(versions: list[Version]) -> list[Version]:
    """Return the latest full snapshot and all subsequent deltas."""
    return versions[
        max(
            (i for i, version in enumerate(versions) if version.kind == WHOLE),
            default=0,
        ) :
    ]
