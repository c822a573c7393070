"""A fixed SentencePiece vocabulary, and an automaton that matches its pieces across a batch of strings."""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from matinee.llm.batches import to_byte_buffer

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
NO_PIECE = -1


@dataclass(frozen=True)
class Vocabulary:
    """The pieces of a BPE model with byte fallback, indexed by id.

    Attributes:
        surfaces: the surface form of each piece as bytes, with plain spaces. Empty for control pieces.
        scores: the merge score of each ordinary piece, keyed by its text. Higher scores are merged first.
        ids: the piece id for each surface form. A byte piece is used only if no ordinary piece matches that byte.
    """

    surfaces: list[bytes]
    scores: dict[str, float]
    ids: dict[bytes, int]
    is_ordinary: np.ndarray
    end_id: int

    @classmethod
    def load(cls, model_file: str | None = None) -> Vocabulary:
        """Load a model, defaulting to ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``.

        Only the driver needs the file. Raises ``ValueError`` if the model is not BPE, lacks byte fallback or
        applies any normalisation other than prepending a space.
        """
        model = SentencePieceProcessor(
            model_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        )
        surfaces = []
        scores = {}
        ordinary_ids = {}
        fallback_ids = {}
        for piece in range(model.vocab_size()):
            text = model.id_to_piece(piece).replace(SPACE_MARK, " ")
            if model.is_byte(piece):
                surfaces.append(bytes([int(text.strip("<>"), 16)]))
                fallback_ids[surfaces[piece]] = piece
            elif model.is_control(piece) or model.is_unknown(piece):
                surfaces.append(model.decode([piece]).encode())
            else:
                surfaces.append(text.encode())
                ordinary_ids[surfaces[piece]], scores[text] = piece, model.get_score(
                    piece
                )
        probe = " A\N{LATIN SMALL LIGATURE FI}  \n"
        if (
            len(fallback_ids) < 256
            or model.normalize(probe) != f" {probe}".replace(" ", SPACE_MARK)
            or not all(score.is_integer() for score in scores.values())
            or not scores.keys() >= set("".join(scores))
        ):
            raise ValueError(
                "Only merge-type models with byte fallback and without normalisation are supported"
            )
        is_ordinary = np.isin(np.arange(len(surfaces)), list(ordinary_ids.values()))
        return cls(
            surfaces, scores, fallback_ids | ordinary_ids, is_ordinary, model.eos_id()
        )

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.array([len(surface) for surface in self.surfaces])

    @cached_property
    def automaton(self) -> Automaton:
        """The piece matcher, built lazily. A broadcast vocabulary builds it once per Python worker."""
        return Automaton(self.ids, len(self.surfaces))


class Automaton:
    """A byte-level Aho-Corasick automaton. Every byte is a piece, so at least one match ends at every position.

    Attributes:
        shorter: for each piece, the longest piece that is a proper suffix of it, or ``NO_PIECE``.
    """

    def __init__(self, ids: dict[bytes, int], n_pieces: int):
        prefixes = sorted(
            {surface[:length] for surface in ids for length in range(len(surface) + 1)},
            key=len,
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        self.moves = np.zeros((len(states), 256), np.min_scalar_type(len(states)))
        self.longest = np.full(len(states), NO_PIECE)
        self.shorter = np.full(n_pieces, NO_PIECE)
        self.apart = np.ones((256, 256), bool)
        for prefix in prefixes[1:]:
            self.moves[states[prefix[:-1]], prefix[-1]] = states[prefix]
        for prefix in prefixes[1:]:
            state = states[prefix]
            failure_state = next(
                states[prefix[start:]]
                for start in range(1, len(prefix) + 1)
                if prefix[start:] in states
            )
            # Longer prefixes have higher state ids, so a state's own transitions override inherited ones.
            np.maximum(
                self.moves[state], self.moves[failure_state], out=self.moves[state]
            )
            self.longest[state] = ids.get(prefix, self.longest[failure_state])
            if prefix in ids:
                self.shorter[ids[prefix]] = self.longest[failure_state]
            if len(prefix) > 1:
                self.apart[prefix[-2], prefix[-1]] = False

    def boundaries(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return ``offsets`` plus every position between two bytes that are never adjacent within a piece.

        Every segmentation splits at these positions, so the resulting fragments can be processed independently. Most
        fragments are single words.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self.apart.ravel()[
            (data[:-1].astype(np.uint16) << 8) | data[1:]
        ]
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def longest_matches(
        self, fragments: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Scan all ``fragments`` one byte at a time, yielding prefix indices and the longest piece ending each prefix.

        Prefixes are indexed by fragment and then by length, starting with the empty prefix.
        """
        data, offsets = to_byte_buffer(fragments)
        active = np.arange(len(fragments))
        positions = offsets[:-1]
        states = np.zeros(len(fragments), int)
        while len(active):
            states = self.moves[states, data[positions]]
            positions = positions + 1
            yield positions + active, self.longest[states]
            has_more = positions < offsets[active + 1]
            active = active[has_more]
            positions = positions[has_more]
            states = states[has_more]


def fragment_end_indices(fragments: pa.Array) -> np.ndarray:
    """Return the index of each fragment's full-length prefix, using the indexing of ``longest_matches``."""
    return to_byte_buffer(fragments)[1][1:] + np.arange(len(fragments))
