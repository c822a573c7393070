"""Exact substring deduplication using seed-and-extend.

*Seed.* In each window of words, winnowing selects the n-gram with the smallest hash as the *anchor*. The selection
depends only on the window's content, so identical windows share an anchor, and three anchors per window length suffice.

*Extend.* Each occurrence of a shared anchor is joined to one representative occurrence, the *lead*, and the match is
extended word by word in both directions. Windows that differ from the lead's may still match each other, so they are
grouped by their extensions. This finds every repeat without a pairwise self-join of an anchor's occurrences.

Matches of at least one window are then merged into maximal repeats. Hashes are used only to generate candidates:
anchors and extensions are verified by comparing their words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matinee.arguments import require_positive
from matinee.functions.arrays import to_list_array, concat_ranges, start_offsets
from matinee.llm.batches import (
    to_byte_buffer,
    apply_kernel,
    to_struct_array,
    sanitize_text,
)
from matinee.llm.copies import DistinctTexts
from matinee.llm.groups import short_lived_shuffles, with_group_aggregates
from matinee.llm.words import WHITESPACE_CHARS, Words, let, sums_per_text, split_words
from matinee.runtime import materialize


@dataclass(frozen=True)
class RepeatedPassages:
    """Finds all words covered by a sequence of ``window`` words that occurs more than once in the corpus.

    This includes repeats within a document and across rows with identical text. Words are not normalized.
    """

    window: int = 50

    def __post_init__(self) -> None:
        require_positive(window=self.window)

    @property
    def anchor_words(self) -> int:
        """Anchor length: a third of a window. Shorter anchors are selected less often, but give more chance matches."""
        return (self.window + 2) // 3

    @property
    def flank_words(self) -> int:
        """Number of words in a window, excluding its anchor."""
        return self.window - self.anchor_words

    def remove(self, docs: DataFrame) -> DataFrame:
        """Remove all occurrences of repeated passages from ``text``, adding ``n_removed`` (in words) and ``repeats``.

        Repeats are maximal spans, given as zero-based ``start`` and ``stop`` word offsets into the input. Whitespace in
        the remaining text is preserved. Texts without repeats, including null texts, are unchanged.
        """
        schema = "n_words int, anchors array<long>, positions array<int>, n_before array<int>, n_after array<int>"
        with short_lived_shuffles(docs.sparkSession):
            texts = DistinctTexts.of(
                docs, apply_kernel(self.anchors, schema, sanitize_text())
            )
            matches = self._matches(self._seeds(texts))
        duplicates = texts.table.where(
            f"count > 1 AND n_words >= {self.window}"
        ).selectExpr("text_id", "0", "n_words")
        repeats = _merged(matches.union(duplicates))
        repeats_by_key = repeats.join(
            texts.table.select("text_id", "text_key"), "text_id"
        ).drop("text_id")

        def build_output_columns(match: Column) -> dict[str, Column]:
            spans = F.coalesce(
                match.repeats, F.array().cast("array<struct<start: int, stop: int>>")
            )
            return {
                "text": F.when(match.isNull(), F.col("text")).otherwise(
                    _remove_spans(sanitize_text(), spans)
                ),
                "n_removed": F.aggregate(
                    spans,
                    F.lit(0).cast("long"),
                    lambda acc, span: acc + span.stop - span.start,
                ),
                "repeats": spans,
            }

        return texts.annotate(repeats_by_key, build_output_columns)

    def anchors(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's anchor hashes and positions, and how far each anchor's windows extend on either side."""
        words = Words.split(*to_byte_buffer(texts))
        gram_hashes, n_grams = words.grams(self.anchor_words)
        text_starts = start_offsets(n_grams)
        n_windows = np.maximum(words.counts - self.window + 1, 0)
        window_starts = concat_ranges(text_starts, n_windows)
        min_indices = _sliding_argmin(gram_hashes, self.flank_words + 1)[window_starts]
        is_run_start = np.diff(min_indices, prepend=-1) != 0
        is_run_end = np.diff(min_indices, append=-1) != 0
        counts = sums_per_text(is_run_start, n_windows)
        anchor_indices = min_indices[is_run_start]
        position_fields = {
            "positions": anchor_indices - np.repeat(text_starts, counts),
            "n_before": anchor_indices - window_starts[is_run_start],
            "n_after": window_starts[is_run_end] + self.flank_words - anchor_indices,
        }
        return to_struct_array(
            n_words=words.counts.astype(np.int32),
            anchors=to_list_array(counts, gram_hashes[anchor_indices].view(np.int64)),
            **{
                name: to_list_array(counts, values.astype(np.int32))
                for name, values in position_fields.items()
            },
        )

    def _seeds(self, texts: DistinctTexts) -> DataFrame:
        """Return each occurrence of a repeated anchor hash, with its ``anchor``, ``before`` and ``after`` words."""
        fields = ["anchor", "position", "n_before", "n_after"]
        anchors = texts.table.select(
            "text_id",
            F.inline(F.arrays_zip("anchors", "positions", "n_before", "n_after")),
        )
        hits = with_group_aggregates(
            anchors.toDF("text_id", *fields), "anchor", min_count=2
        )
        hits_by_text = hits.groupBy("text_id").agg(
            F.collect_list(F.struct(*fields)).alias("hits")
        )

        def add_context(words: Column, hit: Column) -> Column:
            before = F.reverse(
                F.slice(words, hit.position - hit.n_before + 1, hit.n_before)
            )
            after = F.slice(words, hit.position + self.anchor_words + 1, hit.n_after)
            slices = {
                "anchor": F.slice(words, hit.position + 1, self.anchor_words),
                "before": before,
                "after": after,
            }
            for name, word_slice in slices.items():
                hit = hit.withField(name, F.array_join(word_slice, " "))
            return hit

        seeds = let(
            split_words(F.col("text")),
            lambda words: F.transform("hits", lambda hit: add_context(words, hit)),
        )
        return materialize(texts.fetch(hits_by_text).select("text_id", F.inline(seeds)))

    def _matches(self, seeds: DataFrame) -> DataFrame:
        """Return the ``text_id``, ``start`` and ``stop`` of matches that together cover every repeated window."""
        flank = self.flank_words
        left = F.col("left")
        right = F.col("right")
        widest_seed = F.max(
            F.struct(
                F.expr("n_before + n_after"), "text_id", "position", "before", "after"
            )
        )
        extended = (
            with_group_aggregates(seeds, "anchor", lead=widest_seed)
            .where("text_id != lead.text_id OR position != lead.position")
            .withColumns(
                {
                    "left": _match_extension_length("before"),
                    "right": _match_extension_length("after"),
                }
            )
        )

        def hash_unmatched(before: Column, after: Column) -> Column:
            """Hash the windows that differ from the lead's. Each starts ``offset`` words before the anchor."""
            offsets = F.sequence(flank - F.col("n_after"), "n_before")
            return F.transform(
                F.filter(
                    offsets, lambda offset: (offset > left) | (flank - offset > right)
                ),
                lambda offset: F.struct(
                    (F.col("position") - offset).alias("start"),
                    F.xxhash64(
                        offset,
                        F.slice(before, 1, offset),
                        F.slice(after, 1, flank - offset),
                    ).alias("extension"),
                ),
            )

        unmatched = let(
            F.array(F.split("before", " "), F.split("after", " ")),
            lambda x: hash_unmatched(x[0], x[1]),
        )
        # With only two occurrences, a window that differs from the lead's has nothing else to match.
        may_match_others = F.expr("count > 2 AND (left < n_before OR right < n_after)")
        extended = materialize(
            extended.select(
                *("text_id", "position", "left", "right"),
                F.col("lead.text_id").alias("lead_id"),
                F.col("lead.position").alias("lead_position"),
                F.when(may_match_others, unmatched).alias("others"),
                F.when(may_match_others, F.struct("before", "after")).alias("flanks"),
            )
        )
        full_matches = extended.where(left + right >= flank)
        leads = full_matches.groupBy("lead_id", "lead_position").agg(
            F.max(left), F.max(right)
        )
        lead_matches = full_matches.select("text_id", "position", left, right).union(
            leads
        )
        return lead_matches.selectExpr(
            "text_id",
            "position - left AS start",
            f"position + {self.anchor_words} + right AS stop",
        ).union(
            self._equal_to_others(extended).selectExpr(
                "text_id", "start", f"start + {self.window}"
            )
        )

    def _equal_to_others(self, extended: DataFrame) -> DataFrame:
        """Find windows that match each other but not their lead's, grouping by hash and then verifying the words."""
        lead_key = ["lead_id", "lead_position"]
        seed_key = ["text_id", "position"]
        offset = F.col("position") - F.col("start")
        hits = with_group_aggregates(
            extended.select(*lead_key, *seed_key, F.inline("others")),
            *lead_key,
            "extension",
            min_count=2,
        )
        starts = hits.groupBy(*seed_key).agg(F.collect_list("start").alias("starts"))
        flanks = extended.where("flanks IS NOT NULL").select(
            *lead_key, *seed_key, "flanks.*"
        )
        lengths = {"before": offset, "after": self.flank_words - offset}
        words = {
            side: F.call_function("substring_index", side, F.lit(" "), count)
            for side, count in lengths.items()
        }
        windows = (
            materialize(flanks.join(starts, seed_key))
            .withColumn("start", F.explode("starts"))
            .withColumns(words)
        )
        return with_group_aggregates(
            windows.drop("starts"), *lead_key, *words, min_count=2
        )


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of ``width`` values, taking the rightmost on ties."""
    indices, current_width = np.arange(len(values)), 1
    while current_width < width:
        shift = min(current_width, width - current_width)
        mask = values[shift:] <= values[:-shift]
        values = np.minimum(values[shift:], values[:-shift])
        indices = np.where(mask, indices[shift:], indices[:-shift])
        current_width += shift
    return indices


def _match_extension_length(side: str) -> Column:
    """Count the consecutive words that match the lead on one side. Flank words are ordered from the anchor outwards."""
    flank = F.col(side)
    lead_flank = F.col("lead")[side]
    is_equal = F.zip_with(
        F.split(flank, " "), F.split(lead_flank, " "), lambda a, b: a.eqNullSafe(b)
    )
    return F.when(flank == lead_flank, F.col(f"n_{side}")).otherwise(
        F.array_position(is_equal, False).cast("int") - 1
    )


def _merged(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted array of maximal ``repeats`` per ``text_id``."""
    window_spec = Window.partitionBy("text_id").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_span_start = F.when(
        F.col("start") > F.coalesce(prev_max_stop, F.lit(-1)), F.col("start")
    )
    return (
        spans.withColumn("opening", new_span_start)
        .withColumn("start", F.max("opening").over(window_spec))
        .groupBy("text_id", "start")
        .agg(F.max("stop").alias("stop"))
        .groupBy("text_id")
        .agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("repeats"))
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove the words in the sorted ``spans`` from ``text``, along with their leading whitespace."""

    def get_remaining_words(words: Column) -> Column:
        starts = F.array_prepend(spans.stop, 0)
        stops = F.array_append(spans.start, F.size(words))
        return F.flatten(
            F.zip_with(
                starts,
                stops,
                lambda start, stop: F.slice(words, start + 1, stop - start),
            )
        )

    words_with_whitespace = F.regexp_extract_all(
        text, F.lit(rf"\G[{WHITESPACE_CHARS}]*+[^{WHITESPACE_CHARS}]+"), 0
    )
    return F.ltrim(
        F.array_join(let(words_with_whitespace, get_remaining_words), ""),
        F.lit(" \t\n\v\f\r"),
    )
