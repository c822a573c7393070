"""Arithmetic on dense vectors (arrays of doubles) and sparse vectors (parallel arrays of terms and weights)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Check that ``value`` is neither NaN nor infinite. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < float("inf")


def is_vector(column: str, dimension: int) -> Column:
    """Check that ``column`` is an array of exactly ``dimension`` finite numbers."""
    # array_contains returns null rather than false for arrays containing null, so those are rejected too.
    return (
        (F.size(column) == dimension)
        & is_finite(F.array_max(column))
        & ~F.array_contains(column, float("-inf"))
    )


def dot(left: str, right: str) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )


def squared_norm(vector: str | Column) -> Column:
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x)


def norm(vector: str | Column) -> Column:
    return F.sqrt(squared_norm(vector))


def scale_vector(vector: str | Column, factor: Column) -> Column:
    """Multiply ``vector`` by ``factor``, evaluating the factor once rather than per element."""
    return F.zip_with(
        vector,
        F.array_repeat(factor, F.size(vector)),
        lambda x, multiplier: x * multiplier,
    )


def sparse_dot(left: str, right: str) -> Column:
    """Return the dot product of two term-to-weight maps, or null if either is null."""
    products = F.map_values(F.map_zip_with(left, right, lambda _, a, b: a * b))
    return F.aggregate(
        products, F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0))
    )
