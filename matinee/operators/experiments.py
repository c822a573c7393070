"""Offline A/B tests: paired significance tests that compare models' recommendations for the same users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.arguments import require_positive

# Two-sided critical z-value at the 5% significance level.
CRITICAL_VALUE = 1.96
MODEL_PAIR = ["model_a", "model_b"]


def paired_precision_test(
    recommendations: DataFrame,
    relevant: DataFrame,
    k: int = 10,
    z: float = CRITICAL_VALUE,
) -> DataFrame:
    """Compare precision at ``k`` for each model pair, over users with recommendations from both and a ``relevant`` movie.

    Returns one row per pair, with ``model_a`` sorting first: ``n_users``, both mean precisions (0 without users), each
    model's per-user win count, and the ``std_error`` of the mean difference (null below two users). ``winner`` is the
    model that leads by more than ``z`` standard errors, or null. Each user's intermediate row holds one hit count per
    model, and all sums are integers.
    """
    require_positive(k=k)
    labeled = recommendations.where(F.col("rank") <= k).join(
        relevant.withColumn("hit", F.lit(1)), ["user_id", "item_id"], "left"
    )
    eligible = labeled.join(relevant.select("user_id").distinct(), "user_id")
    hit_counts = eligible.groupBy("user_id", "model_name").agg(
        F.count("hit").alias("hits")
    )
    hits_a = F.col("hits_a")
    hits_b = F.col("hits_b")
    n_users = F.col("n_users")
    pair_stats = (
        _explode_model_pairs(
            hit_counts.groupBy("user_id").agg(_collect_model_hits(F.col("hits")))
        )
        .union(
            _explode_model_pairs(
                recommendations.agg(_collect_model_hits(F.lit(None).cast("long")))
            )
        )
        .groupBy(*MODEL_PAIR)
        .agg(
            F.count(hits_a).alias("n_users"),
            F.sum(hits_a).alias("hits_a"),
            F.sum(hits_b).alias("hits_b"),
            F.count_if(hits_a > hits_b).alias("wins_a"),
            F.count_if(hits_b > hits_a).alias("wins_b"),
            F.sum((hits_a - hits_b) * (hits_a - hits_b)).alias("squares"),
        )
    )
    mean_diff = F.try_divide(hits_a - hits_b, n_users)
    variance = F.greatest(
        F.col("squares") - mean_diff * (hits_a - hits_b), F.lit(0.0)
    ) / (n_users - 1)
    std_error = F.when(n_users > 1, F.sqrt(variance / n_users))
    return pair_stats.select(
        *MODEL_PAIR,
        n_users,
        F.zeroifnull(F.try_divide(hits_a, k * n_users)).alias("precision_a"),
        F.zeroifnull(F.try_divide(hits_b, k * n_users)).alias("precision_b"),
        "wins_a",
        "wins_b",
        (std_error / k).alias("std_error"),
        F.when(mean_diff > z * std_error, F.col("model_a"))
        .when(-mean_diff > z * std_error, F.col("model_b"))
        .alias("winner"),
    )


def _collect_model_hits(hits: Column) -> Column:
    return F.sort_array(
        F.collect_set(F.struct("model_name", hits.alias("hits")))
    ).alias("models")


def _explode_model_pairs(df: DataFrame) -> DataFrame:
    return (
        df.selectExpr("models", "posexplode(models) AS (place, a)")
        .selectExpr("a", "explode(slice(models, place + 2, size(models))) AS b")
        .selectExpr(
            "a.model_name AS model_a",
            "b.model_name AS model_b",
            "a.hits AS hits_a",
            "b.hits AS hits_b",
        )
    )
