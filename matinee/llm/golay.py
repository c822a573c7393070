"""Fuzzy matching keys for 23-bit words, based on the perfect binary Golay code (Berkovich and El-Qawasmeh, 2000).

Every word is within Hamming distance 3 of exactly one of the 4,096 codewords, identified by its top 12 bits (its
*index*). A word's keys are the indices that it and its 23 neighbours decode to: six keys, or one if it is close to
its codeword. Two words within Hamming distance 2 share a neighbour, and therefore a key.
"""

from __future__ import annotations

from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions.names import unique_column_name

WORD_BITS, CHECK_BITS, CORRECTED_BITS = 23, 11, 3
# The code's generator polynomial: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101


def compute_syndrome(word: int) -> int:
    """Return ``word`` modulo the generator polynomial, which is 0 for a codeword."""
    while word >> CHECK_BITS:
        word ^= GENERATOR << (word.bit_length() - GENERATOR.bit_length())
    return word


def build_correction_masks() -> dict[int, set[int]]:
    """Map each syndrome to the XOR masks that turn a word's top 12 bits into its keys."""
    bit_syndromes = {1 << bit: compute_syndrome(1 << bit) for bit in range(WORD_BITS)}
    error_patterns = (
        sum(bits)
        for weight in range(CORRECTED_BITS + 1)
        for bits in combinations(bit_syndromes, weight)
    )
    errors = {compute_syndrome(pattern): pattern for pattern in error_patterns}
    return {
        syndrome: {
            (flip ^ errors[syndrome ^ delta]) >> CHECK_BITS
            for flip, delta in bit_syndromes.items()
        }
        for syndrome in errors
    }


def with_golay_keys(df: DataFrame, word: Column, name: str) -> DataFrame:
    """Expand each row into one row per Golay key of its ``word``, with the key in column ``name``."""
    syndrome_col = unique_column_name("syndrome", df)
    mask_rows = [
        {syndrome_col: syndrome, name: mask}
        for syndrome, masks in build_correction_masks().items()
        for mask in masks
    ]
    parity_masks = (
        sum(
            (compute_syndrome(1 << bit) >> check & 1) << bit for bit in range(WORD_BITS)
        )
        for check in range(CHECK_BITS)
    )
    parities = (
        F.shiftleft(F.bit_count(word.bitwiseAND(bits)) % 2, check)
        for check, bits in enumerate(parity_masks)
    )
    # Safe to broadcast: the lookup table has at most six rows for each of the 2,048 syndromes.
    masks_df = F.broadcast(
        df.sparkSession.createDataFrame(pa.Table.from_pylist(mask_rows))
    )
    decoded_df = (
        df.withColumn(syndrome_col, sum(parities))
        .join(masks_df, syndrome_col)
        .drop(syndrome_col)
    )
    return decoded_df.withColumn(
        name, F.shiftright(word, CHECK_BITS).bitwiseXOR(F.col(name))
    )
