"""Word tokenisation and n-grams: as Spark columns, and as hashes or exact integer IDs for NumPy kernels.

A word is a run of characters other than the space, tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from matinee.functions.arrays import concat_ranges, start_offsets
from matinee.llm.batches import to_byte_buffer, from_byte_buffer

WHITESPACE_CHARS = r"\x20\x09-\x0D"
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, FIRST_MIX, SECOND_MIX = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def split_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"[^{WHITESPACE_CHARS}]+"), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise re-evaluate it per array element."""
    return F.transform(F.array(value), body)[0]


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | between(data, "\t", "\r")


def between(data: np.ndarray, lower: str, upper: str) -> np.ndarray:
    return (data >= ord(lower)) & (data <= ord(upper))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * FIRST_MIX
    values = (values ^ (values >> 27)) * SECOND_MIX
    return values ^ (values >> 31)


@dataclass(frozen=True)
class Words:
    """A tokenised batch of texts: each word's byte range in ``data``, in order, and the word ``counts`` per text."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    @classmethod
    def split(
        cls,
        data: np.ndarray,
        offsets: np.ndarray,
        separator_mask: np.ndarray | None = None,
    ) -> Words:
        """Split the texts that start at ``offsets`` on whitespace, or on the bytes flagged in ``separator_mask``."""
        in_word = ~(is_space(data) if separator_mask is None else separator_mask)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:])
        return cls(
            data, starts, ends + 1 - starts, np.diff(np.searchsorted(starts, offsets))
        )

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Hash each word, or only its first ``prefix_bytes`` bytes. Words are read in 8-byte chunks."""
        lengths = (
            self.lengths
            if prefix_bytes is None
            else np.minimum(self.lengths, prefix_bytes)
        )
        chunks = np.ndarray(
            len(self.data) + 1, "<u8", np.pad(self.data, (0, 8)), strides=(1,)
        )

        def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            remaining = remaining.astype(np.uint64)
            return mix64(
                (chunks[starts] << (64 - 8 * np.minimum(remaining, 8)))
                + remaining * GOLDEN
            )

        hashes = hash_chunks(self.starts, lengths)
        long_idx = np.flatnonzero(lengths > 8)
        n_extra = (lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, n_extra)
        offsets = 8 * concat_ranges(np.ones_like(n_extra), n_extra)
        hashes[long_idx] += np.add.reduceat(
            hash_chunks(self.starts[word_idx] + offsets, lengths[word_idx] - offsets),
            start_offsets(n_extra),
        )
        return hashes

    def spelled(self) -> pa.Array:
        """Return the words as an Arrow array of byte strings."""
        bounds = np.append(
            np.column_stack([self.starts, self.starts + self.lengths]), len(self.data)
        )
        return from_byte_buffer(self.data, bounds).take(
            np.arange(0, 2 * len(self.starts), 2)
        )

    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a byte buffer of space-terminated words, and their start offsets followed by the total length."""
        word_bytes, offsets = to_byte_buffer(self.spelled())
        return np.insert(word_bytes, offsets[1:], ord(" ")), offsets + np.arange(
            len(offsets)
        )

    def grams(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return word ``k``-gram hashes and their count per text. A shorter, non-empty text yields one k-gram.

        Hash collisions can be constructed, so equal hashes do not guarantee equal k-grams.
        """
        word_hashes, gram_starts, counts = self._padded(self.hashes(), k)
        gram_hashes = np.zeros(len(word_hashes) - k, np.uint64)
        for offset in range(k):
            gram_hashes *= FIRST_MIX
            gram_hashes += word_hashes[offset : offset + len(gram_hashes)]
        return mix64(gram_hashes[gram_starts]), counts

    def numbered_grams(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Like ``grams``, but return collision-free integer IDs. IDs are only comparable within this batch."""
        encoded = self.spelled().dictionary_encode()
        word_ids, gram_starts, counts = self._padded(
            encoded.indices.to_numpy().astype(np.int64) + 1, k
        )
        gram_ids = np.zeros(len(word_ids) - k, np.int64)
        base = len(encoded.dictionary) + 1
        for offset in range(k):
            if gram_ids.max(initial=0) >= 2**62 // base:
                gram_ids = pd.factorize(gram_ids)[0]
            gram_ids = gram_ids * base + word_ids[offset : offset + len(gram_ids)]
        return gram_ids[gram_starts], counts

    def _padded(
        self, word_values: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Zero-pad short, non-empty texts to ``k`` words. Return the values, k-gram offsets and k-grams per text."""
        padded_lengths = np.where(self.counts > 0, np.maximum(self.counts, k), 0)
        text_starts = start_offsets(padded_lengths)
        gram_counts = np.maximum(padded_lengths - k + 1, 0)
        padded = np.zeros(padded_lengths.sum() + k, word_values.dtype)
        padded[concat_ranges(text_starts, self.counts)] = word_values
        return padded, concat_ranges(text_starts, gram_counts), gram_counts


def distinct_per_text(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate ``values`` within each text. Return the distinct values and their count per text."""
    values = values.copy()
    starts = start_offsets(counts)
    for start, count in zip(starts.tolist(), counts.tolist()):
        values[start : start + count].sort()
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    is_first[starts[counts > 0]] = True
    return values[is_first], sums_per_text(is_first, counts)


def sums_per_text(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum ``values`` per text, where ``counts`` gives the length of each text's contiguous segment."""
    sums = np.zeros(len(counts), np.result_type(values, np.int64))
    sums[counts > 0] = np.add.reduceat(
        values, start_offsets(counts)[counts > 0], dtype=sums.dtype
    )
    return sums
