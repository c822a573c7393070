"""SentencePiece BPE encoding using a prefix table, and the corresponding decoding.

A piece sequence is the encoding of its text if and only if every adjacent pair is *compatible*: encoding the pair's
concatenated text returns the same two pieces. Each prefix of a text therefore has exactly one possible last piece, the
match that is compatible with the preceding last piece. A forward pass fills this table, and backtracking recovers the
ids (van Antwerpen and Neubeck, 2024). No merges are applied to the input, and the runtime is linear in its length.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.arrays import to_list_array, start_offsets
from matinee.llm.batches import (
    to_byte_buffer,
    apply_kernel,
    from_byte_buffer,
    to_struct_array,
    sanitize_text,
    with_derived_columns,
)
from matinee.llm.vocabulary import SPACE_MARK, Vocabulary, fragment_end_indices
from matinee.llm.words import sums_per_text

# Batch size in bytes. Each distinct word is encoded only once per batch.
ENCODE_BATCH_BYTES = 1 << 20
# Fragments longer than this many bytes are too rare to benefit from vectorization.
LONG_FRAGMENT = 40
MAX_CACHED_PAIRS = 400_000


def encode(docs: DataFrame, vocabulary: Vocabulary, add_end: bool = True) -> DataFrame:
    """Add the token ``ids`` of each full text, exactly matching the sentencepiece library with sampling disabled.

    If ``add_end`` is set, the EOS id is appended, so a null or empty text encodes to just that id.
    """
    broadcast_table = docs.sparkSession.sparkContext.broadcast(PrefixTable(vocabulary))
    ids = apply_kernel(
        lambda texts: broadcast_table.value.encode(texts, add_end),
        "array<int>",
        sanitize_text(),
        ENCODE_BATCH_BYTES,
    )
    return docs.withColumn("ids", ids)


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` column, exactly matching the sentencepiece library.

    Null lists are treated as empty. Like control ids, null and out-of-vocabulary ids produce no text.
    """
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)
    ids = F.coalesce("ids", F.array().cast("array<int>"))
    return df.withColumn(
        "decoded",
        apply_kernel(
            lambda id_lists: decoded(id_lists, broadcast_vocab.value), "string", ids
        ),
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, add_end: bool = True
) -> DataFrame:
    """Apply ``encode`` followed by ``decode``, using one Python worker per task instead of two."""
    broadcast_table = docs.sparkSession.sparkContext.broadcast(PrefixTable(vocabulary))

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        ids = broadcast_table.value.encode(texts, add_end)
        return to_struct_array(
            ids=ids, decoded=decoded(ids, broadcast_table.value.vocabulary)
        )

    result = apply_kernel(
        encode_and_decode,
        "ids array<int>, decoded string",
        sanitize_text(),
        ENCODE_BATCH_BYTES,
    )
    return with_derived_columns(
        docs, result, lambda result: {"ids": result.ids, "decoded": result.decoded}
    )


class PrefixTable:
    """Batch text encoder with bounded caches of merge histories and pair compatibility."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.n_pieces = len(vocabulary.surfaces)
        self.histories: dict[int, list[tuple[str, str, float]]] = {}
        self.verdicts: dict[int, bool] = {}

    def encode(self, texts: pa.Array, add_end: bool) -> pa.ListArray:
        data, offsets = to_byte_buffer(pc.replace_substring(texts, SPACE_MARK, " "))
        non_empty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][non_empty], ord(" "))
        offsets = offsets + np.append(0, np.cumsum(non_empty))
        boundaries = self.vocabulary.automaton.boundaries(data, offsets)
        fragments = from_byte_buffer(data, boundaries).dictionary_encode()
        pieces = self._encode_fragments(fragments.dictionary).take(fragments.indices)
        ids = pieces.values.to_numpy()
        id_offsets = pieces.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
        if add_end:
            ids = np.insert(ids, id_offsets[1:], self.vocabulary.end_id)
        return to_list_array(np.diff(id_offsets) + add_end, ids)

    def _encode_fragments(self, fragments: pa.Array) -> pa.ListArray:
        is_long = pc.binary_length(fragments).to_numpy() > LONG_FRAGMENT
        encoded_short = self._encode_in_step(fragments.filter(~is_long))
        encoded_long = pa.array(
            map(self._encode_one, fragments.filter(is_long).to_pylist()),
            encoded_short.type,
        )
        original_order = (
            np.where(
                is_long, len(encoded_short) + np.cumsum(is_long), np.cumsum(~is_long)
            )
            - 1
        )
        return pa.concat_arrays([encoded_short, encoded_long]).take(original_order)

    def _encode_one(self, fragment: bytes) -> list[int]:
        automaton = self.vocabulary.automaton
        piece_length = self.vocabulary.lengths.item
        # EOS never merges, so it serves as a sentinel before the first piece.
        last_pieces, state = [self.vocabulary.end_id], 0
        for byte in fragment:
            state = automaton.moves.item(state, byte)
            piece = automaton.longest.item(state)
            while not self._compatible(
                last_pieces[-piece_length(piece)] * self.n_pieces + piece
            ):
                piece = automaton.shorter.item(piece)
            last_pieces.append(piece)
        ids, prefix_length = [], len(fragment)
        while prefix_length:
            ids.append(last_pieces[prefix_length])
            prefix_length -= piece_length(last_pieces[prefix_length])
        return ids[::-1]

    def _encode_in_step(self, fragments: pa.Array) -> pa.ListArray:
        """Encode a batch of fragments. This is the vectorized equivalent of ``_encode_one``."""
        automaton = self.vocabulary.automaton
        lengths = self.vocabulary.lengths
        end_id = self.vocabulary.end_id
        end_indices = fragment_end_indices(fragments)
        last_pieces = np.full(end_indices.max(initial=-1) + 1, end_id)
        for prefixes, pieces in automaton.longest_matches(fragments):
            while len(prefixes):
                last_pieces[prefixes] = pieces
                pair_indices, pair_keys = pd.factorize(
                    last_pieces[prefixes - lengths[pieces]] * self.n_pieces + pieces
                )
                incompatible = ~np.fromiter(
                    map(self._compatible, pair_keys.tolist()), bool
                )[pair_indices]
                prefixes = prefixes[incompatible]
                pieces = automaton.shorter[pieces[incompatible]]
        selected = np.zeros(len(last_pieces), bool)
        prefixes = end_indices
        while len(prefixes):
            selected[prefixes] = True
            prefixes = prefixes - lengths[last_pieces[prefixes]]
            prefixes = prefixes[last_pieces[prefixes] != end_id]
        return to_list_array(
            sums_per_text(selected, np.diff(end_indices, prepend=-1)),
            last_pieces[selected].astype(np.int32),
        )

    def _compatible(self, pair_key: int) -> bool:
        is_compatible = self.verdicts.get(pair_key)
        if is_compatible is None:
            if len(self.verdicts) >= MAX_CACHED_PAIRS:
                self.verdicts.clear()
            is_compatible = self.verdicts[pair_key] = self._stay_apart(
                *divmod(pair_key, self.n_pieces)
            )
        return is_compatible

    def _stay_apart(self, left: int, right: int) -> bool:
        """Replay the merges of two adjacent pieces and check that no merge across their boundary takes priority."""
        vocabulary = self.vocabulary
        if not vocabulary.is_ordinary[right]:
            return True
        right_history = self._history(right)
        if right_history[-1][0].encode() != vocabulary.surfaces[right]:
            return False
        if not vocabulary.is_ordinary[left]:
            return True
        left_history, i, j = self._history(left), 0, 0
        while True:
            (_, tail, left_score), (head, _, right_score) = (
                left_history[i],
                right_history[j],
            )
            boundary_score = vocabulary.scores.get(tail + head, -math.inf)
            # Ties are broken in favour of the leftmost merge.
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            i, j = (i + 1, j) if left_score >= right_score else (i, j + 1)

    def _history(self, piece: int) -> list[tuple[str, str, float]]:
        """Return the first symbol, last symbol and next merge score at each stage of a piece's merge history."""
        if piece not in self.histories:
            symbols = list(self.vocabulary.surfaces[piece].decode())
            stages = []
            while not stages or stages[-1][2] > -math.inf:
                scores = [
                    self.vocabulary.scores.get(a + b, -math.inf)
                    for a, b in zip(symbols, symbols[1:])
                ]
                stages.append((symbols[0], symbols[-1], max(scores, default=-math.inf)))
                if scores:
                    merge_index = scores.index(stages[-1][2])
                    symbols[merge_index : merge_index + 2] = [
                        symbols[merge_index] + symbols[merge_index + 1]
                    ]
            self.histories[piece] = stages
        return self.histories[piece]


def decoded(id_lists: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    """Decode a batch of token id lists into strings."""
    ids = id_lists.flatten().fill_null(vocabulary.end_id).to_numpy()
    ids = np.where(
        (ids >= 0) & (ids < len(vocabulary.surfaces)), ids, vocabulary.end_id
    )
    counts = id_lists.value_lengths().to_numpy()
    has_surface = vocabulary.lengths[ids] > 0
    # Byte pieces must not combine into a character across a control id.
    offsets = np.append(0, np.cumsum(counts))
    boundaries = np.union1d(offsets, np.flatnonzero(~has_surface))
    segments = pc.binary_join(
        to_list_array(np.diff(boundaries), pa.array(vocabulary.surfaces).take(ids)), b""
    ).to_pylist()
    segments = to_list_array(
        np.diff(np.searchsorted(boundaries, offsets)),
        pa.array(map(_decode_utf8, segments), pa.string()),
    )
    texts = pc.binary_join(segments, "")
    # Encoding prepends a space (the dummy prefix). Strip it only if it belongs to an ordinary piece.
    first_ids = np.append(ids[has_surface], vocabulary.end_id)[
        start_offsets(sums_per_text(has_surface, counts))
    ]
    has_dummy_prefix = pc.and_(
        vocabulary.is_ordinary[first_ids], pc.starts_with(texts, " ")
    )
    return pc.if_else(has_dummy_prefix, pc.utf8_replace_slice(texts, 0, 1, ""), texts)


def _decode_utf8(data: bytes) -> str:
    """Decode UTF-8, emitting one replacement character per invalid byte."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return re.sub(
            "[\udc80-\udcff]",
            "\N{REPLACEMENT CHARACTER}",
            data.decode(errors="surrogateescape"),
        )
