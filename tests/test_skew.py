"""Test salted joins, checkpoint directory resolution and task sizing."""

from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from matinee.operators.skew import HotKeys, lookup, with_running_total
from matinee.runtime import (
    INITIAL_PARTITIONS_KEY,
    get_shared_folder,
    compute_task_count,
)
from tests.comparing import assert_rows_equal


@pytest.fixture
def skewed(spark, task_sizes):
    """Return a skewed DataFrame (a third of its keys are 1, a third null) and a lookup table covering most keys."""
    task_sizes(hot_key_rows=100)
    key = F.when(F.col("id") % 3 == 0, 1).when(F.col("id") % 3 == 1, F.col("id") + 1)
    df = spark.range(3000, numPartitions=12).withColumn("key", key)
    return df, spark.range(2000).selectExpr("id AS key", "-id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(skewed, how):
    df, lookup_df = skewed
    assert_rows_equal(lookup(df, lookup_df, "key", how), df.join(lookup_df, "key", how))


@pytest.mark.parametrize("partitions", [1, 12])
def test_hot_key_is_spread_across_partitions(skewed, settings, partitions):
    df, lookup_df = skewed
    settings({"spark.sql.adaptive.enabled": "false"})
    joined = lookup(df.coalesce(partitions), lookup_df.hint("merge"), "key").withColumn(
        "task", F.spark_partition_id()
    )
    rows_per_partition = [
        row["count"]
        for row in joined.groupBy("task", "key").count().collect()
        if row.key == 1
    ]
    assert sum(rows_per_partition) == 1000 and max(rows_per_partition) <= 600


def test_salted_join_supports_arbitrary_column_names_and_composite_keys(skewed):
    df, lookup_df = (side.withColumn("part", F.col("key") % 2) for side in skewed)
    df = df.withColumns(
        {"salt": F.lit("pinch"), "a.b": F.lit(1), "pieces": F.create_map("id", "id")}
    )
    assert_rows_equal(
        lookup(df, lookup_df, ["key", "part"], "left"),
        df.join(lookup_df, ["key", "part"], "left"),
    )


def test_supports_thousands_of_hot_keys(spark, task_sizes, settings):
    task_sizes(hot_key_rows=100)
    settings({INITIAL_PARTITIONS_KEY: "2000"})
    hot_keys = HotKeys.among(
        spark.range(3000).selectExpr("id AS key", "200 AS count"), ["key"]
    )
    assert hot_keys.table.where("pieces > 1").count() == 3000


def test_broadcast_hint_applies_only_within_row_threshold(skewed, task_sizes, capsys):
    df, lookup_df = skewed
    task_sizes(broadcast_rows=2000)
    for table_rows in (2000, 2001):
        lookup(df.where("key > 1"), lookup_df, "key", table_rows=table_rows).explain(
            extended=True
        )
        assert ("strategy=broadcast" in capsys.readouterr().out) == (table_rows == 2000)


def mock_cluster_session(conf: dict) -> Mock:
    """Return a mock SparkSession for a YARN cluster."""
    return Mock(
        sparkContext=Mock(
            master="yarn", defaultParallelism=100, getCheckpointDir=lambda: None
        ),
        conf=conf,
    )


def test_cluster_requires_configured_checkpoint_dir():
    assert (
        get_shared_folder(
            mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_cluster_session({}))


@pytest.mark.parametrize(
    ("work", "tasks"),
    [(0, 2), (500, 32), (50_000, 100), (100_001, 200), (10**9, 10**6)],
)
def test_task_count_scales_with_workload(work, tasks):
    assert compute_task_count(mock_cluster_session({}), work, per_task=1000) == tasks


def test_running_total_continues_across_range_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(1000).selectExpr("id * 7 % 1000 AS place")
    totals = with_running_total(df, ["place"], F.col("place"), "before")
    assert_rows_equal(
        totals, [(position, sum(range(position))) for position in range(1000)]
    )
