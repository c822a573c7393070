"""Skew-tolerant group aggregates and connected components that never collect a whole group in one task."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.operators.skew import lookup
from matinee.runtime import materialize, measured, written

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each step. Intended for steps that write their results to shared storage.

    Otherwise the files remain until the next garbage collection, and a long job needs disk for all its steps at once.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def with_group_aggregates(
    df: DataFrame, *keys: str, min_count: int = 1, **aggregates: Column
) -> DataFrame:
    """Add each group's ``count`` and ``aggregates`` to its rows, dropping groups with fewer than ``min_count`` rows.

    Works like a window function but scales to any group size, using partial aggregation and salting hot keys for the
    join back. ``df`` is evaluated twice, and the ``keys`` columns must not contain nulls.
    """
    agg_exprs = [
        expr.alias(name) for name, expr in {"count": F.count("*"), **aggregates}.items()
    ]
    groups_df = df.groupBy(*keys).agg(*agg_exprs).where(F.col("count") >= min_count)
    groups_df, stats = measured(groups_df, busiest=F.max("count"))
    return lookup(df, groups_df, keys, busiest=stats["busiest"] or 0, counts=groups_df)


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Label each ``node`` in an edge list with its ``component``, the smallest node id reachable from it.

    ``pairs_df`` has two non-null numeric columns. Large-star and small-star steps (Kiveris et al., 2014)
    alternate until the graph is a set of stars, which takes a logarithmic number of steps even for long chains.
    """
    edges_df = pairs_df.select(
        F.greatest(*pairs_df.columns).alias("child"),
        F.least(*pairs_df.columns).alias("node"),
    )
    while True:
        edges_df = written(edges_df.where("child != node").distinct(), "links")
        adjacency_df = edges_df.selectExpr(
            "stack(2, child, node, node, child) AS (node, other)"
        )
        nodes_df, stats = measured(
            adjacency_df.groupBy("node").agg(
                F.least("node", F.min("other")).alias("component"),
                F.count("*").alias("count"),
            ),
            tangled=F.count_if(F.expr("component < node AND count > 1")),
            busiest=F.max("count"),
        )
        if not stats["tangled"]:
            return nodes_df.select("node", "component")
        large_star_df = lookup(
            edges_df, nodes_df, "node", busiest=stats["busiest"], counts=nodes_df
        ).select("child", "component")
        small_star_df = with_group_aggregates(
            materialize(large_star_df), "child", node=F.min("component")
        )
        edges_df = small_star_df.select(
            F.explode(F.array("child", "component")).alias("child"), "node"
        )
