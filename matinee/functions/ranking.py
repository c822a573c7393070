"""The sort order shared by all rankings: score rounded to nine decimals descending, then id ascending.

Floating-point sums differ in their low-order bits between runs. Rounding before comparing prevents that error from
changing which movies are recommended.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCORE_SCALE = 1e9
TIE_MARGIN = 2 / SCORE_SCALE


def round_score(score_col: str) -> Column:
    """Round ``score_col`` to nine decimals, avoiding the decimal arithmetic that ``round`` uses."""
    score = F.col(score_col)
    return F.when(
        F.abs(score) < SCORE_SCALE, F.rint(score * SCORE_SCALE) / SCORE_SCALE
    ).otherwise(score)


def score_desc_order(
    score_col: str = "score", tiebreaker_col: str = "item_id"
) -> list[Column]:
    return [round_score(score_col).desc(), F.col(tiebreaker_col)]


def top_n(
    df: DataFrame,
    partition_by: Sequence[str | Column],
    order_by: Sequence[str | Column],
    n: int,
) -> DataFrame:
    """Return the top ``n`` rows per group, with a 1-based ``rank`` column.

    Spark applies the limit before and after the shuffle (for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so a skewed group shuffles at most ``n`` rows per input task.
    """
    rank = F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
    return df.withColumn("rank", rank).where(F.col("rank") <= n)


def depth_limit(df: DataFrame, n: int) -> Column:
    """Return the per-row result limit: the ``depth`` column if present (assumed to be at most ``n``), else ``n``."""
    return (F.col("depth") if "depth" in df.columns else F.lit(n)).alias("depth")


def optional_depth_column(df: DataFrame) -> list[str]:
    """Return a select list that passes through the ``depth`` column if it exists."""
    return ["depth"] if "depth" in df.columns else []


def top_n_items(scores: DataFrame, n: int) -> DataFrame:
    """Return the global top ``n`` rows by ``score``, with ties broken by ``item_id`` and a 1-based ``rank`` column."""
    entry = F.struct(
        (-round_score("score")).alias("order"),
        F.col("item_id").alias("tie"),
        *scores.columns,
    )
    return (
        scores.orderBy(*score_desc_order())
        .limit(n)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .select(F.posexplode("entries").alias("position", "entry"))
        .select(
            (F.col("position") + 1).alias("rank"),
            *(f"entry.{name}" for name in scores.columns),
        )
    )


def with_top_n_items(df: DataFrame, scores: DataFrame, n: int) -> DataFrame:
    """Pair every row with the same ``top_n_items``, passed as one array of up to ``n`` entries by a scalar subquery."""
    entries = top_n_items(scores, n).agg(F.collect_list(F.struct("*"))).scalar()
    return df.withColumn("entries", entries).select(*df.columns, F.inline("entries"))
