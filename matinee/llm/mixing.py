"""Resample sources to target weights by Poisson replication, using only built-in Spark functions.

Sources are upsampled with a repetition rate above 1 and downsampled with a rate below 1. Each document's number of
copies is drawn from a Poisson distribution with that rate as its mean. Draws are hash-based, so documents are sampled
independently and task retries are deterministic.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions.hashing import uniform
from matinee.functions.names import unique_column_name
from matinee.operators.skew import lookup
from matinee.runtime import measured, get_shuffle_partitions

# Tail cutoff, in multiples of (standard deviation + 1) from the mean. Counts beyond it are too unlikely to be drawn.
POISSON_TAIL_WIDTH = 10
# Above this rate, a document's copies are generated across multiple tasks, in chunks of this size.
POISSON_CHUNK_SIZE = 64


def repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | float,
    budget: float | None = None,
) -> DataFrame:
    """Compute the document ``count``, ``size`` in characters and repetition ``rate`` of each ``source``.

    ``weights`` maps each source to its target share of characters and need not be normalised. Omitted sources are
    dropped, and the key None matches a null source. A scalar is treated as an exponent on the source sizes: 1 keeps
    the original proportions, and 0 weights all sources equally. ``budget`` is the expected output size in characters
    and defaults to the corpus size. The weight of a source with no characters is redistributed to the others.
    """
    source, size = F.col("source"), F.col("size")
    if isinstance(weights, Mapping):
        if not all(0 <= weight < math.inf for weight in weights.values()):
            raise ValueError("Weights must be finite and not negative")
        weight_cases = [
            F.when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        weight = F.coalesce(*weight_cases, F.lit(0.0))
    else:
        weight = size**weights
    n_chars = F.coalesce(F.sum(F.length("text")), F.lit(0))
    sources = docs.groupBy(source).agg(
        F.count("*").alias("count"), n_chars.alias("size")
    )
    sources, totals = measured(
        sources.withColumn("weight", F.when(size > 0, weight)),
        size=F.sum(size),
        weight=F.sum("weight"),
    )
    target_size = F.try_divide("weight", F.lit(totals["weight"])) * F.lit(
        totals["size"] if budget is None else budget
    )
    return sources.select(
        source,
        "count",
        size,
        F.coalesce(F.try_divide(target_size, size), F.lit(0.0)).alias("rate"),
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | float,
    budget: float | None = None,
    seed: int = 42,
) -> DataFrame:
    """Replicate documents at their ``repetition_rates``, add a zero-based ``copy`` index and shuffle globally.

    Rows are sorted by the added ``shuffle_key``. That key and the number of copies depend only on the seed and the
    doc_id, or the text if the id is null. Duplicate rows therefore get the same number of copies, and their copies
    share sort keys and end up adjacent.
    """
    rates, totals = measured(
        repetition_rates(docs, weights, budget),
        rows=F.count("*"),
        busiest=F.max("count"),
        rate=F.max("rate"),
    )
    key_col, rate_col, id_col = (
        unique_column_name(name, docs) for name in ("key", "rate", "identity")
    )
    copies_col = unique_column_name("copies", docs)
    start_col = unique_column_name("run", docs)
    source_hash = F.xxhash64("source", F.col("source").isNull())
    rate_lookup = rates.select(
        source_hash.alias(key_col), "count", F.col("rate").alias(rate_col)
    )
    keyed = docs.withColumns(
        {key_col: source_hash, id_col: F.coalesce("doc_id", F.xxhash64("text"))}
    )
    join_stats = {
        "busiest": totals["busiest"],
        "table_rows": totals["rows"],
        "counts": rate_lookup,
    }
    sampled = lookup(
        keyed, rate_lookup.drop("count"), key_col, **join_stats
    ).withColumn(
        copies_col, poisson_quantile(uniform(seed, "copies", id_col), F.col(rate_col))
    )
    last = F.col(copies_col) - 1
    chunks = sampled.withColumn(
        start_col,
        F.explode(
            F.when(last >= 0, F.sequence(F.lit(0), last, F.lit(POISSON_CHUNK_SIZE)))
        ),
    )
    if (totals["rate"] or 0) > POISSON_CHUNK_SIZE:
        chunks = chunks.repartition(
            get_shuffle_partitions(docs.sparkSession), id_col, start_col
        )
    return (
        chunks.withColumn(
            "copy",
            F.explode(
                F.sequence(
                    start_col,
                    F.least(F.col(start_col) + (POISSON_CHUNK_SIZE - 1), last),
                )
            ),
        )
        .withColumn(
            "shuffle_key", F.xxhash64(F.lit(seed), F.lit("order"), id_col, "copy")
        )
        .drop(key_col, rate_col, id_col, copies_col, start_col)
        .orderBy("shuffle_key")
    )


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF is at least ``probability``.

    Probabilities are accumulated from the lower tail cutoff, relative to the probability at that cutoff, and normalised
    by their total. This avoids underflow for large means, and the cost grows only with the square root of the mean.
    """
    tail_width = POISSON_TAIL_WIDTH * (F.sqrt(mean) + 1)
    min_count = F.greatest(F.floor(mean - tail_width), F.lit(0))
    counts = F.sequence(min_count + 1, F.ceil(mean + tail_width))

    def accumulate_until(target: Column) -> Column:
        def make_state(
            count: Column, term: Column, total: Column, target: Column
        ) -> Column:
            return F.struct(
                count.alias("at"),
                term.alias("term"),
                total.alias("total"),
                target.alias("goal"),
            )

        def add_term(acc: Column, count: Column) -> Column:
            term = acc.term * mean / count
            next_state = make_state(count, term, acc.total + term, acc.goal)
            return F.when(acc.total < acc.goal, next_state).otherwise(acc)

        return F.aggregate(
            counts, make_state(min_count, F.lit(1.0), F.lit(1.0), target), add_term
        )

    return accumulate_until(probability * accumulate_until(F.lit(math.inf)).total).at
