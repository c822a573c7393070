"""Rating scale constants and predicates for valid and liked ratings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_RATING = 1.0
MAX_RATING = 5.0
LIKED_RATING = 4.0
NEUTRAL_RATING = 3.5


def is_valid_rating() -> Column:
    """Check that ``user_id`` and ``item_id`` are non-null and ``rating`` is in range."""
    in_range = F.col("rating").between(MIN_RATING, MAX_RATING)
    return F.col("user_id").isNotNull() & F.col("item_id").isNotNull() & in_range


def is_liked() -> Column:
    return F.col("rating") >= LIKED_RATING


def clip_rating(score: Column) -> Column:
    """Clip ``score`` to the rating range, preserving nulls."""
    return (
        F.when(score < MIN_RATING, MIN_RATING)
        .when(score > MAX_RATING, MAX_RATING)
        .otherwise(score)
    )
