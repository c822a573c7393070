"""Language identification using unigram models marginalised over all segmentations.

Each language assigns a probability to every piece of a shared, fixed vocabulary. The likelihood of a text is the sum,
over all its segmentations, of the product of the piece probabilities, computed in one pass by the forward algorithm.
The probabilities are fitted by expectation maximisation (EM; Kudo, 2018); the vocabulary itself is never trained.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.arguments import require_positive
from matinee.llm.batches import (
    BATCH_BYTES,
    to_byte_buffer,
    apply_kernel,
    from_byte_buffer,
    limit_arrow_batch_size,
    slice_batch,
    to_struct_array,
    sanitize_text,
    with_derived_columns,
)
from matinee.llm.vocabulary import NO_PIECE, Vocabulary, fragment_end_indices
from matinee.llm.words import is_space, sums_per_text
from matinee.runtime import materialize

UNDETERMINED = "und"
# Fragments up to this many bytes are processed in vectorised batches, longer ones individually. Results are the same.
LONG_FRAGMENT = 256
# Size limit (prefixes x languages) for the tables of one forward pass.
LATTICE_CELLS = 1 << 21


@dataclass(frozen=True)
class LanguageModel:
    """Unigram model with a log prior and a column of piece log probabilities (``log_pieces``) for each language."""

    vocabulary: Vocabulary
    languages: list[str]
    log_priors: np.ndarray
    log_pieces: np.ndarray

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        vocabulary: Vocabulary,
        iterations: int = 3,
        smoothing: float = 0.01,
        max_languages: int = 256,
    ) -> LanguageModel:
        """Fit the model on the ``text`` of all documents with a non-null ``lang``.

        Texts are scanned once to build word counts, and the EM ``iterations`` run on those. Only one value per language
        and piece is collected. ``smoothing`` is the fraction of each language's probability mass spread uniformly.
        The model is broadcast, so more than ``max_languages`` distinct ``lang`` values raise a ``ValueError``.
        """
        require_positive(iterations=iterations)
        sc = docs_df.sparkSession.sparkContext
        n_pieces = len(vocabulary.surfaces)
        labelled_df = docs_df.where(F.col("lang").isNotNull()).select(
            "lang", sanitize_text().alias("text")
        )
        doc_counts = dict(
            sorted(
                labelled_df.groupBy("lang").count().limit(max_languages + 1).collect()
            )
        )
        if len(doc_counts) > max_languages:
            raise ValueError(
                f"The column lang has more than {max_languages} different values"
            )
        languages = list(doc_counts)
        vocabulary_bc = sc.broadcast(vocabulary)
        counts_df = materialize(_count_fragments(labelled_df, languages, vocabulary_bc))
        log_probs = np.full((n_pieces, len(languages)), -np.log(n_pieces))
        for _ in range(iterations):
            piece_counts = _expected_piece_counts(
                counts_df, vocabulary_bc, sc.broadcast(log_probs)
            )
            log_probs = np.log(
                (1 - smoothing) * piece_counts / np.maximum(piece_counts.sum(axis=0), 1)
                + smoothing / n_pieces
            )
        return cls(
            vocabulary,
            languages,
            np.log([count / sum(doc_counts.values()) for count in doc_counts.values()]),
            log_probs,
        )

    def identify(self, docs_df: DataFrame) -> DataFrame:
        """Add the most likely language of each full text as ``lang_pred`` and its posterior probability as ``score``.

        Ties go to the language that sorts first. Texts that are null or contain no letters get ``und`` with score 0,
        as does every text if the model has no languages.
        """
        if not self.languages:
            return docs_df.withColumns(
                {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
            )
        model_bc = docs_df.sparkSession.sparkContext.broadcast(self)
        scorable_text = F.when(
            sanitize_text().rlike(r"\p{L}"), sanitize_text()
        ).otherwise("")
        prediction = apply_kernel(
            lambda texts: model_bc.value._best(texts),
            "lang string, score double",
            scorable_text,
            BATCH_BYTES,
        )
        return with_derived_columns(
            docs_df,
            prediction,
            lambda pred: {"lang_pred": pred.lang, "score": pred.score},
        )

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return a matrix of log likelihoods with shape (texts, languages)."""
        fragments, counts = _split_fragments(texts, self.vocabulary)
        scores = np.empty((len(fragments.dictionary), len(self.languages)))
        for indices, lattice in _build_lattices(
            fragments.dictionary, self.vocabulary, len(self.languages)
        ):
            scores[indices] = lattice.totals(self.log_pieces)
        return np.column_stack(
            [
                sums_per_text(column[fragments.indices.to_numpy()], counts)
                for column in scores.T
            ]
        )

    def _best(self, texts: pa.Array) -> pa.StructArray:
        log_joint = self.log_likelihoods(texts) + self.log_priors
        is_empty = pc.binary_length(texts).to_numpy() == 0
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        labels = pc.if_else(
            is_empty,
            UNDETERMINED,
            pa.array(self.languages).take(log_joint.argmax(axis=1)),
        )
        return to_struct_array(lang=labels, score=np.where(is_empty, 0, posterior))


class _Lattice:
    """Segmentation lattice for a batch of fragments. ``edges`` are piece matches linking prefixes, left to right."""

    def __init__(self, fragments: pa.Array, vocabulary: Vocabulary):
        self.wholes = fragment_end_indices(fragments)
        self.edges = []
        for prefixes, pieces in vocabulary.automaton.longest_matches(fragments):
            while len(prefixes):
                self.edges.append(
                    (prefixes - vocabulary.lengths[pieces], prefixes, pieces)
                )
                pieces = vocabulary.automaton.shorter[pieces]
                prefixes = prefixes[pieces != NO_PIECE]
                pieces = pieces[pieces != NO_PIECE]

    def totals(self, log_probs: np.ndarray) -> np.ndarray:
        """Return the log likelihood of each fragment."""
        return self._forward(log_probs)[self.wholes]

    def expected_uses(self, log_probs: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the expected piece counts for one language, weighting the fragments by ``counts``."""
        forward = self._forward(log_probs)
        backward = np.full_like(forward, -np.inf)
        piece_counts = np.zeros(len(log_probs))
        backward[self.wholes] = np.log(counts) - forward[self.wholes]
        for starts, ends, pieces in reversed(self.edges):
            suffix_scores = log_probs[pieces] + backward[ends]
            backward[starts] = np.logaddexp(backward[starts], suffix_scores)
            np.add.at(piece_counts, pieces, np.exp(forward[starts] + suffix_scores))
        return piece_counts

    def _forward(self, log_probs: np.ndarray) -> np.ndarray:
        forward = np.full((self.wholes[-1] + 1, *log_probs.shape[1:]), -np.inf)
        forward[np.append(0, self.wholes[:-1] + 1)] = 0
        for starts, ends, pieces in self.edges:
            prefix_scores = forward.take(starts, axis=0) + log_probs.take(
                pieces, axis=0
            )
            forward[ends] = np.logaddexp(forward.take(ends, axis=0), prefix_scores)
        return forward


class _LongLattice:
    """Like ``_Lattice``, for one fragment of any length. Stores the ``longest`` piece ending at each position."""

    def __init__(self, fragment: bytes, vocabulary: Vocabulary):
        automaton, self.endings = vocabulary.automaton, {}
        self.longest = automaton.longest[
            np.fromiter(accumulate(fragment, automaton.moves.item, initial=0), int)[1:]
        ]
        for piece in np.unique(self.longest):
            pieces = [piece]
            while automaton.shorter[pieces[-1]] != NO_PIECE:
                pieces.append(automaton.shorter[pieces[-1]])
            self.endings[piece] = np.array(pieces), vocabulary.lengths[pieces]

    def totals(self, log_probs: np.ndarray) -> np.ndarray:
        buffer_size = max(lengths[0] for _, lengths in self.endings.values())
        return self._forward(log_probs, buffer_size)[len(self.longest) % buffer_size]

    def expected_uses(self, log_probs: np.ndarray, count: int) -> np.ndarray:
        forward = self._forward(log_probs, len(self.longest) + 1)
        backward = np.full_like(forward, -np.inf)
        piece_counts = np.zeros(len(log_probs))
        backward[-1] = np.log(count) - forward[-1]
        for end in range(len(self.longest), 0, -1):
            pieces, lengths = self.endings[self.longest[end - 1]]
            starts = end - lengths
            suffix_scores = log_probs[pieces] + backward[end]
            backward[starts] = np.logaddexp(backward[starts], suffix_scores)
            piece_counts[pieces] += np.exp(forward[starts] + suffix_scores)
        return piece_counts

    def _forward(self, log_probs: np.ndarray, buffer_size: int) -> np.ndarray:
        """Return the log likelihoods of the last prefixes in a ring buffer indexed by length modulo ``buffer_size``."""
        transitions = {
            piece: (log_probs[pieces], lengths)
            for piece, (pieces, lengths) in self.endings.items()
        }
        forward = np.zeros((buffer_size, *log_probs.shape[1:]))
        for end, piece in enumerate(self.longest, start=1):
            scores, lengths = transitions[piece]
            forward[end % buffer_size] = np.logaddexp.reduce(
                forward.take(end % buffer_size - lengths, axis=0) + scores
            )
        return forward


def _build_lattices(
    fragments: pa.Array, vocabulary: Vocabulary, n_languages: int
) -> Iterator[tuple[np.ndarray | int, _Lattice | _LongLattice]]:
    """Yield (fragment indices, lattice) pairs that cover all ``fragments`` with lattices of bounded size."""
    is_long = pc.binary_length(fragments).to_numpy() > LONG_FRAGMENT
    for index in np.flatnonzero(is_long):
        yield index, _LongLattice(fragments[index].as_py(), vocabulary)
    indices = np.flatnonzero(~is_long)
    for chunk in slice_batch(fragments.take(indices), LATTICE_CELLS // n_languages):
        yield indices[: len(chunk)], _Lattice(chunk, vocabulary)
        indices = indices[len(chunk) :]


def _split_fragments(
    texts: pa.Array, vocabulary: Vocabulary
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return fragments and their count per text, after lowercasing, mapping whitespace to spaces and prepending one."""
    data, offsets = to_byte_buffer(pc.utf8_lower(texts))
    data = np.insert(np.where(is_space(data), ord(" "), data), offsets[:-1], ord(" "))
    offsets = offsets + np.arange(len(offsets))
    boundaries = vocabulary.automaton.boundaries(data, offsets)
    return from_byte_buffer(data, boundaries).dictionary_encode(), np.diff(
        np.searchsorted(boundaries, offsets)
    )


def _count_fragments(
    labelled_df: DataFrame, languages: list[str], vocabulary_bc: Broadcast
) -> DataFrame:
    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                fragments, _ = _split_fragments(
                    batch["text"].filter(pc.equal(batch["lang"], lang)),
                    vocabulary_bc.value,
                )
                counts = np.bincount(fragments.indices)
                columns = [
                    np.full(len(counts), languages.index(lang)),
                    fragments.dictionary.cast(pa.binary()),
                    counts,
                ]
                yield pa.record_batch(columns, ["language", "fragment", "count"])

    limit_arrow_batch_size(labelled_df.sparkSession)
    counts_df = labelled_df.mapInArrow(
        count_per_batch, "language long, fragment binary, count long"
    )
    return counts_df.groupBy("language", "fragment").agg(F.sum("count").alias("count"))


def _expected_piece_counts(
    counts_df: DataFrame, vocabulary_bc: Broadcast, log_probs_bc: Broadcast
) -> np.ndarray:
    """Run the E-step: compute each piece's expected count per language, over all segmentations of all words."""

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros_like(log_probs_bc.value)
        for batch in batches:
            for language in batch["language"].unique().to_pylist():
                language_batch = batch.filter(pc.equal(batch["language"], language))
                log_probs = log_probs_bc.value[:, language]
                fragment_counts = language_batch["count"].to_numpy()
                for indices, lattice in _build_lattices(
                    language_batch["fragment"], vocabulary_bc.value, 1
                ):
                    piece_counts[:, language] += lattice.expected_uses(
                        log_probs, fragment_counts[indices]
                    )
        cells = np.flatnonzero(piece_counts)
        yield pa.record_batch([cells, piece_counts.flat[cells]], ["cell", "uses"])

    partial_df = counts_df.mapInArrow(compute_partial_counts, "cell long, uses double")
    totals = partial_df.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    piece_counts = np.zeros_like(log_probs_bc.value)
    piece_counts.flat[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
    return piece_counts
