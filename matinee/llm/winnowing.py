"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003), using only built-in Spark functions.

Every n-gram of ``gram`` tokens is hashed, and the minimum of every ``window`` consecutive hashes is selected. Two texts
that share ``gram + window - 1`` consecutive tokens are guaranteed to share a selected hash, whose positions locate the
match. Matches shorter than ``gram`` tokens are never reported.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.arguments import require_choice, require_positive
from matinee.llm.batches import sanitize_text
from matinee.llm.words import WHITESPACE_CHARS, let

TOKEN_PATTERNS = {
    "word": f"[^{WHITESPACE_CHARS}]+",
    "character": f"[^{WHITESPACE_CHARS}]",
}
# Spark copies an array on every append, so the rolling hash runs over fixed-size blocks of n-grams, not full texts.
BLOCK_BITS = 4
BLOCK = 1 << BLOCK_BITS


@dataclass(frozen=True)
class Winnower:
    """Computes fingerprints that ignore case and whitespace. Use ``unit='character'`` for scripts without spaces."""

    gram: int = 5
    window: int = 8
    unit: str = "word"

    def __post_init__(self) -> None:
        require_positive(gram=self.gram, window=self.window)
        require_choice("unit", self.unit, TOKEN_PATTERNS)
        if self.gram >= 64:
            raise ValueError("gram must be under 64, the width of the rolling hash")

    def fingerprint_documents(self, docs: DataFrame) -> DataFrame:
        """Add a ``fingerprint`` column computed from each document's full text."""
        return docs.withColumn("fingerprint", self.fingerprint(sanitize_text()))

    def fingerprint(self, text: Column) -> Column:
        """Return the selected n-grams in text order, as structs of zero-based start token ``position`` and ``hash``.

        Ties within a window go to the rightmost minimum. A text shorter than one n-gram or one window is treated as
        a single one, so only null or blank texts have an empty fingerprint.
        """
        tokens = F.regexp_extract_all(
            F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN_PATTERNS[self.unit]), 0
        )
        empty_fingerprint = F.array().cast("array<struct<position: int, hash: long>>")
        return let(
            F.transform(tokens, lambda token: F.xxhash64(token)),
            lambda token_hashes: F.when(
                F.size(token_hashes) > 0,
                let(self.gram_hashes(token_hashes), self.picks),
            ).otherwise(empty_fingerprint),
        )

    def gram_hashes(self, token_hashes: Column) -> Column:
        """Compute the cyclic polynomial rolling hash of every n-gram (Cohen, 1997).

        Each step rotates the hash, adds the incoming token and removes the outgoing one. All blocks advance together:
        lane n holds the n-th hash of every block.
        """
        last_start = F.greatest(F.size(token_hashes) - self.gram, F.lit(0))

        def hash_first_gram(block_start: Column) -> Column:
            gram = F.slice(token_hashes, block_start + 1, self.gram)
            return F.aggregate(
                gram,
                F.lit(0).cast("long"),
                lambda acc, token_hash: _rotate_left(acc, 1).bitwiseXOR(token_hash),
            )

        def append_next_lane(lanes: Column, lane_index: Column) -> Column:
            def roll_hash(previous_hash: Column, block_index: Column) -> Column:
                start = F.shiftleft(block_index, BLOCK_BITS).bitwiseOR(lane_index)
                outgoing = F.get(token_hashes, start)
                incoming = F.get(token_hashes, start + self.gram)
                return (
                    _rotate_left(previous_hash, 1)
                    .bitwiseXOR(incoming)
                    .bitwiseXOR(_rotate_left(outgoing, self.gram))
                )

            return F.concat(
                lanes, F.array(F.transform(F.get(lanes, lane_index), roll_hash))
            )

        def restore_text_order(lanes: Column) -> Column:
            def hash_at(start: Column) -> Column:
                return F.get(
                    F.get(lanes, start.bitwiseAND(BLOCK - 1)),
                    F.shiftright(start, BLOCK_BITS),
                )

            return F.transform(F.sequence(F.lit(0), last_start), hash_at)

        first_lane = F.transform(
            F.sequence(F.lit(0), last_start, F.lit(BLOCK)), hash_first_gram
        )
        return F.aggregate(
            F.sequence(F.lit(0), F.lit(BLOCK - 2)),
            F.array(first_lane),
            append_next_lane,
            restore_text_order,
        )

    def picks(self, hashes: Column) -> Column:
        """Select the rightmost minimum of every window over a non-empty ``hashes`` array, once per position.

        A hash is selected if a window fits between the nearest smaller hash on its left and the nearest smaller or
        equal hash on its right. These are usually within two positions, so comparisons are few and no window is copied.
        """
        last_index = F.size(hashes) - 1
        max_span = self.window - 1

        def measure_span(is_boundary: Callable[[int], Column]) -> Column:
            span = F.when(is_boundary(1), 0)
            for step in range(1, max_span):
                span = span.when(is_boundary(step + 1), step)
            return span.otherwise(max_span)

        def select_if_minimum(gram_hash: Column, position: Column) -> Column:
            left_span = F.least(
                measure_span(lambda step: F.get(hashes, position - step) < gram_hash),
                position,
            )
            right_span = F.least(
                measure_span(lambda step: F.get(hashes, position + step) <= gram_hash),
                last_index - position,
            )
            is_window_minimum = left_span + right_span >= F.least(
                last_index, F.lit(max_span)
            )
            return F.when(
                is_window_minimum,
                F.struct(position.alias("position"), gram_hash.alias("hash")),
            )

        return F.array_compact(F.transform(hashes, select_if_minimum))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of the hashes in two fingerprints, or 1.0 if both are empty."""
    intersection = F.array_intersect(left["hash"], right["hash"])
    union = F.array_union(left["hash"], right["hash"])
    return F.coalesce(F.try_divide(F.size(intersection), F.size(union)), F.lit(1.0))


def shared_fingerprint_entries(left: Column, right: Column) -> Column:
    """Return the entries of ``left`` whose hash also appears in ``right``. Their positions locate shared passages."""
    shared_hashes = F.array_intersect(left["hash"], right["hash"])
    return let(
        shared_hashes,
        lambda hashes: F.filter(
            left, lambda entry: F.array_contains(hashes, entry["hash"])
        ),
    )


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as space-separated ``position:hash`` pairs with hexadecimal hashes."""
    pairs = F.transform(
        fingerprint,
        lambda entry: F.concat_ws(":", entry.position, F.hex(entry["hash"])),
    )
    return F.array_join(pairs, " ")


def _rotate_left(value: Column, bits: int) -> Column:
    return F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, 64 - bits))
