"""Tests that shuffle files are cleaned up after a DataFrame is materialized."""

import time
from pathlib import Path

from matinee.runtime import materialize


def test_materialize_cleans_up_shuffle_files(spark):
    def list_shuffle_files() -> set[Path]:
        local_dirs = (
            spark.sparkContext._jsc.sc()
            .env()
            .blockManager()
            .diskBlockManager()
            .localDirsString()
        )
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).rglob("shuffle_*")
        }

    files_before = list_shuffle_files()
    conf_before = spark.conf.getAll
    materialized_df = materialize(spark.range(1000).repartition(3))
    deadline = time.monotonic() + 10
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - files_before
    assert sorted(row.id for row in materialized_df.collect()) == list(range(1000))
    assert spark.conf.getAll == conf_before
