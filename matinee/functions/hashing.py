"""Deterministic hash-based replacements for random numbers, so retried tasks produce identical results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNIFORM_STEPS = 2**52


def hash_bucket(n_buckets: int | Column, *keys: str | Column) -> Column:
    """Hash ``keys`` to a deterministic bucket id from 0 to ``n_buckets`` - 1."""
    return F.pmod(F.xxhash64(*keys), F.lit(n_buckets)).cast("int")


def explode_buckets(n_buckets: int | Column) -> Column:
    """Replicate each row once per bucket id from 0 to ``n_buckets`` - 1."""
    return F.explode(F.sequence(F.lit(0), (F.lit(n_buckets) - 1).cast("int")))


def uniform(seed: int, salt: str, *keys: str | Column) -> Column:
    """Return a uniform value in the open interval (0, 1), independent across seeds, salts and keys."""
    return (
        F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), *keys), F.lit(_UNIFORM_STEPS)) + 0.5
    ) / _UNIFORM_STEPS


def seeded_md5(seed: int, *keys: str) -> Column:
    """Return the MD5 of the pipe-delimited seed and keys (null as empty), for a shuffle order any tool can reproduce."""
    key_strings = [F.coalesce(F.col(key).cast("string"), F.lit("")) for key in keys]
    return F.md5(F.concat_ws("|", F.lit(str(seed)), *key_strings))
