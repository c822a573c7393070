"""Character trigram model, trained on high-quality documents, that separates natural language from random letters."""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.llm.batches import (
    CACHE_BYTES,
    to_byte_buffer,
    from_byte_buffer,
    limit_arrow_batch_size,
    slice_batch,
)
from matinee.llm.words import sums_per_text

# Each byte maps to a symbol: a separator, one of 26 case-insensitive letters, or part of a non-ASCII character.
GAP, FOREIGN, N_SYMBOLS = 0, 27, 28
# A trigram is unlikely if its conditional probability is this many times below the unigram or the uniform probability.
UNLIKELY_RATIO = 8
# Pseudo-count given to the lower-order model when smoothing a higher-order one.
SMOOTHING = 2.0
# Index of coincidence thresholds: random text falls below the first, and natural language above the second.
NOISE_COINCIDENCE = 0.045
LANGUAGE_COINCIDENCE = 0.055
# Pseudo-count added to the noise ratio's denominator so that one unusual word does not flag a very short text.
DAMPING_LETTERS = 40

_SYMBOLS = np.where(np.arange(256) < 128, GAP, FOREIGN).astype(np.uint16)
_SYMBOLS[list(string.ascii_letters.encode())] = np.tile(np.arange(1, FOREIGN), 2)


def find_unlikely_trigrams(texts: DataFrame) -> np.ndarray:
    """Return a mask of the trigrams that are unlikely in the ``text`` column. Collects only one count per trigram.

    No trigrams are flagged if the input is empty, and non-Latin scripts are never flagged.
    """

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(N_SYMBOLS**3, np.int64)
        for chunk in (
            chunk
            for batch in batches
            for chunk in slice_batch(batch["text"], CACHE_BYTES)
        ):
            counts += np.bincount(
                _encode_trigrams(*to_byte_buffer(chunk))[0], minlength=len(counts)
            )
        yield pa.record_batch(
            [np.flatnonzero(counts), counts[counts > 0]], ["trigram", "count"]
        )

    limit_arrow_batch_size(texts.sparkSession)
    partial_counts = texts.select("text").mapInArrow(
        count_trigrams, "trigram long, count long"
    )
    totals = partial_counts.groupBy("trigram").agg(F.sum("count")).toArrow()
    counts = np.bincount(
        *(column.to_numpy() for column in totals.columns), N_SYMBOLS**3
    ).reshape([N_SYMBOLS] * 3)

    def smooth(observed: np.ndarray, prior: np.ndarray | float) -> np.ndarray:
        return (observed + SMOOTHING * prior) / (
            observed.sum(axis=-1, keepdims=True) + SMOOTHING
        )

    unigram_probs = smooth(counts.sum(axis=(0, 1)), 1 / N_SYMBOLS)
    trigram_probs = smooth(counts, smooth(counts.sum(axis=0), unigram_probs))
    is_unlikely = trigram_probs * UNLIKELY_RATIO < np.maximum(
        unigram_probs, 1 / N_SYMBOLS
    )
    is_unlikely[:, :, [GAP, FOREIGN]] = False
    return is_unlikely.ravel()


def noise_ratios(
    data: np.ndarray, offsets: np.ndarray, is_unlikely: np.ndarray
) -> np.ndarray:
    """Return the fraction of letters that end an unlikely trigram, for each text delimited by ``offsets``.

    Languages absent from the training data also have many unlikely trigrams. All natural languages have skewed letter
    frequencies, however, so the fraction is weighted by how uniform the text's letter distribution is.
    """
    (trigrams, symbols), lengths = _encode_trigrams(data, offsets), np.diff(offsets)
    bins = np.repeat(N_SYMBOLS * np.arange(len(lengths)), lengths) + symbols
    letter_counts = (
        np.bincount(bins, minlength=N_SYMBOLS * len(lengths))
        .reshape(-1, N_SYMBOLS)[:, 1:]
        .astype(float)
    )
    n_letters = letter_counts.sum(axis=1)
    coincidence = (letter_counts * (letter_counts - 1)).sum(axis=1) / np.maximum(
        n_letters * (n_letters - 1), 1
    )
    uniformity = np.interp(
        coincidence, (NOISE_COINCIDENCE, LANGUAGE_COINCIDENCE), (1, 0)
    )
    return (
        uniformity
        * sums_per_text(is_unlikely.take(trigrams), lengths)
        / (n_letters + DAMPING_LETTERS)
    )


def with_random_letters(texts: pa.Array) -> pa.Array:
    """Replace each ASCII letter with a random one, seeding each text's generator from its content."""
    data, offsets = to_byte_buffer(texts)
    generators = (
        np.random.default_rng(zlib.crc32(text))
        for text in np.split(data, offsets[1:-1])
    )
    sampled = np.concatenate(
        [
            rng.integers(1, FOREIGN, n, np.uint8)
            for rng, n in zip(generators, np.diff(offsets))
        ]
    )
    # The top three bits of an ASCII letter encode its case, and the low five its position in the alphabet.
    return from_byte_buffer(
        np.where(_SYMBOLS[data] % FOREIGN != GAP, data & 0xE0 | sampled, data), offsets
    )


def _encode_trigrams(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the id of the trigram ending at each byte, and each byte's symbol. Texts are left-padded with ``GAP``."""
    symbols = _SYMBOLS.take(data)
    trigrams = symbols
    for _ in range(2):
        prefixes = np.append(np.uint16(GAP), trigrams)
        prefixes[offsets] = GAP
        trigrams = prefixes[:-1] * N_SYMBOLS + symbols
    return trigrams, symbols
