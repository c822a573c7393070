"""Exact deduplication, so downstream steps process each distinct text only once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions.names import unique_column_name
from matinee.llm.batches import sanitize_text
from matinee.operators.skew import lookup
from matinee.runtime import materialize, measured

# Bloom filter sizing: the maximum number of 64-bit rows, and the number of bits each key sets within one row. With ten
# million keys, the false positive rate is about 1 in 18.
FILTER_ROWS, FILTER_BITS = 1 << 20, 3


def text_key() -> Column:
    """Return a 16-byte content hash (truncated SHA-256) of the ``text`` column."""
    # The hash is never null. Coalesce marks it non-nullable, so Spark does not recompute it for a pre-join null check.
    return F.coalesce(
        F.substring(F.unhex(F.sha2(sanitize_text(), 256)), 1, 16), F.lit(b"")
    )


@dataclass(frozen=True)
class DistinctTexts:
    """The distinct texts in ``docs``, keyed by content hash, so document ids may be null or duplicated.

    Attributes:
        table: one row per distinct text, with its ``text_key``, a numeric ``text_id``, its row ``count``, the smallest
            doc_id as ``first_id``, and the summary fields. The text itself is not stored.
        most_copies: the maximum ``count``.
    """

    docs: DataFrame
    table: DataFrame
    most_copies: int

    @classmethod
    def of(cls, docs: DataFrame, summary: Column) -> DistinctTexts:
        """Group ``docs`` by content hash in one scan. ``summary`` must be a struct that depends only on the text."""
        distinct_df, metrics = measured(
            docs.select(
                "doc_id", text_key().alias("text_key"), summary.alias("summary")
            )
            .groupBy("text_key")
            .agg(
                F.count("*").alias("count"),
                F.min("doc_id").alias("first_id"),
                F.first("summary").alias("summary"),
            )
            .select(
                F.monotonically_increasing_id().alias("text_id"),
                "text_key",
                "count",
                "first_id",
                "summary.*",
            ),
            most_copies=F.max("count"),
        )
        return cls(docs, distinct_df, metrics["most_copies"] or 0)

    def fetch(self, requested_df: DataFrame) -> DataFrame:
        """Rescan the documents to add ``text`` to ``requested_df``, which must have one row per ``text_id``.

        A fixed-size Bloom filter drops unrequested texts before the shuffle, apart from false positives.
        """
        requested_df = materialize(
            requested_df.join(self.table.select("text_id", "text_key"), "text_id")
        )
        key_hash = F.xxhash64("text_key")
        bit_masks = (
            F.call_function(
                "shiftleft", F.lit(1).cast("long"), _base64_digit(key_hash, i)
            )
            for i in range(FILTER_BITS)
        )
        row_index = F.pmod(key_hash, F.lit(FILTER_ROWS))
        key_mask = reduce(lambda a, b: a.bitwiseOR(b), bit_masks)
        bloom_filter = F.broadcast(
            requested_df.groupBy(row_index.alias("row")).agg(
                F.bit_or(key_mask).alias("bits")
            )
        )
        texts_df = self.docs.select(
            text_key().alias("text_key"), sanitize_text().alias("text")
        )
        texts_df = texts_df.join(
            bloom_filter,
            (row_index == F.col("row"))
            & (F.col("bits").bitwiseAND(key_mask) == key_mask),
            "left_semi",
        )
        return (
            texts_df.dropDuplicates(["text_key"])
            .join(requested_df, "text_key")
            .drop("text_key")
        )

    def annotate(
        self,
        annotations_df: DataFrame,
        derive_columns: Callable[[Column], dict[str, Column]],
    ) -> DataFrame:
        """Left-join per-text annotations to the documents and add the columns built by ``derive_columns``.

        ``annotations_df`` has at most one row per ``text_key``. ``derive_columns`` gets that row as a struct, or null.
        The annotations grow with the corpus, so they are not broadcast. Skewed join keys are salted.
        """
        annotations_df = materialize(annotations_df)
        join_key = unique_column_name("text_key", self.docs)
        struct_col = unique_column_name("found", self.docs)
        joined_df = lookup(
            self.docs.withColumn(join_key, text_key()),
            annotations_df.select(
                F.col("text_key").alias(join_key),
                F.struct(*annotations_df.drop("text_key").columns).alias(struct_col),
            ),
            join_key,
            "left",
            busiest=self.most_copies,
            counts=self.table.select(F.col("text_key").alias(join_key), "count"),
        )
        return joined_df.withColumns(derive_columns(F.col(struct_col))).drop(
            join_key, struct_col
        )


def _base64_digit(value: Column, index: int) -> Column:
    """Extract the 6-bit digit at ``index`` from a 64-bit integer, counting from the most significant end."""
    return F.shiftrightunsigned(value, 58 - 6 * index).bitwiseAND(63).cast("int")
