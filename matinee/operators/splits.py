"""Reproducible divisions of rating rows, of exact size and independent of partitioning and row order.

A caller that has counted the rows passes ``n_rows`` to save a job.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.hashing import seeded_md5
from matinee.operators.skew import with_row_positions


def train_test_split(
    ratings: DataFrame,
    test_size: float = 0.2,
    seed: int = 42,
    n_rows: int | None = None,
) -> DataFrame:
    """Add ``split``: 'test' for a random ``test_size`` of each user's rows, rounded up, and 'train' for the rest.

    Every user keeps at least one row for training.
    """
    if not 0 < test_size < 1:
        raise ValueError(f"test_size must lie between 0 and 1, not {test_size}")
    # Compared as integers, because 0.2 * 15 is a little over 3 in floating point and would be rounded up to 4.
    share = Fraction(test_size).limit_denominator(1_000_000)
    position = F.col("position")
    size = F.col("group_size")
    held_out = (position * share.denominator < size * share.numerator) & (
        position < size - 1
    )
    return _with_random_positions(ratings, seed, "user_id", n_rows).select(
        *ratings.columns, F.when(held_out, "test").otherwise("train").alias("split")
    )


def kfold_split(
    ratings: DataFrame, n_folds: int = 5, seed: int = 42, n_rows: int | None = None
) -> DataFrame:
    """Add ``fold``, from 1 to ``n_folds``, regardless of user. Folds are equally large; the last takes the rest."""
    if n_folds < 2:
        raise ValueError(f"n_folds must be at least 2, not {n_folds}")
    run = F.expr(f"position div nullif(group_size div {n_folds:d}, 0)")
    fold = F.least(run + 1, F.lit(n_folds)).cast("int")
    return _with_random_positions(ratings, seed, None, n_rows).select(
        *ratings.columns, fold.alias("fold")
    )


def _with_random_positions(
    ratings: DataFrame, seed: int, group: str | None, n_rows: int | None
) -> DataFrame:
    keys = [
        name for name in ("user_id", "item_id", "rated_at") if name in ratings.columns
    ]
    return with_row_positions(
        ratings, seeded_md5(seed, *keys), ["rating"], group, n_rows
    )
