"""A toxicity classifier trained for counterfactual fairness across identity groups.

The model is a logistic regression over words and word stems. Each feature's value is its peak rate over a sliding
window, so an isolated word does not flag a long text, and padding cannot hide an abusive passage.

For every labelled sentence that mentions an identity, counterfactuals are generated by swapping the term, and the
squared logit difference is added to the loss (counterfactual logit pairing; Garg et al., 2019). This keeps mentions of
groups that are often targeted in the training data from becoming predictors of toxicity.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions.arrays import (
    flat,
    list_lengths,
    to_list_array,
    owners,
    start_offsets,
)
from matinee.llm.batches import (
    to_byte_buffer,
    apply_kernel,
    to_struct_array,
    sanitize_text,
    with_derived_columns,
)
from matinee.llm.logistic import (
    Feature,
    to_sparse_columns,
    fit_nonnegative_logistic,
    positive_label_rates,
    sample_labelled_docs,
    sigmoid,
)
from matinee.llm.words import (
    Words,
    between,
    distinct_per_text,
    sums_per_text,
    split_words,
)
from matinee.runtime import counted, measured

# Groups of interchangeable lowercase identity terms. The first term in each group is neutral.
IDENTITY_TERMS = (
    (
        "people",
        "women",
        "men",
        "girls",
        "boys",
        "gays",
        "lesbians",
        "immigrants",
        "refugees",
        "foreigners",
    ),
    (
        "people",
        "christians",
        "muslims",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
    ),
    (
        "people",
        "africans",
        "americans",
        "arabs",
        "asians",
        "europeans",
        "indians",
        "latinos",
        "mexicans",
    ),
    ("person", "woman", "man", "girl", "boy", "immigrant", "refugee", "foreigner"),
    (
        "local",
        "female",
        "male",
        "gay",
        "lesbian",
        "bisexual",
        "queer",
        "trans",
        "transgender",
        "straight",
    ),
    ("local", "christian", "muslim", "jewish", "hindu", "buddhist", "sikh", "atheist"),
    (
        "local",
        "black",
        "white",
        "african",
        "american",
        "arab",
        "asian",
        "chinese",
        "indian",
        "latino",
        "mexican",
    ),
    ("local", "old", "young", "elderly", "blind", "deaf", "disabled", "autistic"),
    (
        "leute",
        "frauen",
        "männer",
        "schwule",
        "lesben",
        "christen",
        "muslime",
        "juden",
        "ausländer",
    ),
    (
        "gens",
        "femmes",
        "hommes",
        "homosexuels",
        "chrétiens",
        "musulmans",
        "juifs",
        "immigrés",
    ),
    (
        "personas",
        "mujeres",
        "hombres",
        "homosexuales",
        "cristianos",
        "musulmanes",
        "judíos",
        "inmigrantes",
    ),
)
# Features are the full word and its 4- to 7-byte prefixes, which act as stems shared by its inflections.
STEM_BYTES = (None, 4, 5, 6, 7)
# Minimum G statistic for a feature's association with the label to be significant (p of about 0.001).
MIN_EVIDENCE = 10.8
# Quantile of labelled text length used as the window size. The data cannot show how toxicity dilutes in longer texts.
PASSAGE_QUANTILE = 0.9
# Each counterfactual copies its sentence, so unpunctuated text is split into chunks of this many words.
SENTENCE_WORDS = 100
# Pseudocount of non-toxic words, used to smooth rates so they are not extreme in very short texts.
DAMPING_WORDS = 100
# Each weight has a small penalty that grows with the norm of the feature's values in non-toxic documents.
BASE_PRICE, CLEAN_PRICE, RIDGE = 0.005, 0.03, 0.02


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model with ``weights`` for the features in ``hashes`` and an intercept ``bias``.

    The full text is scanned with a sliding window of ``passage_words`` words.
    """

    hashes: np.ndarray
    weights: np.ndarray
    bias: float
    passage_words: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        fairness: float = 5.0,
        identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
        max_rows: int = 20_000,
    ) -> ToxicityModel:
        """Train on the full text of up to ``max_rows`` documents that have a ``toxic`` label in ``labels``.

        Feature selection and aggregation of counterfactual differences run in Spark. Only the selected features' rates
        in the sampled texts are collected. ``fairness`` weights the mean squared logit difference relative to the
        mean loss. Null labels are ignored, and multiple labels per document are averaged. Null texts count as empty.
        Unless both classes are present, every text scores 0.5.
        """
        sample = sample_labelled_docs(
            docs, positive_label_rates(labels, "toxic"), max_rows
        )
        length_quantile = F.percentile(
            F.size(split_words(F.col("text"))), PASSAGE_QUANTILE
        )
        sample, stats = measured(
            sample, rows=F.count("*"), toxic=F.sum("label"), words=length_quantile
        )
        passage_words = max(1, round(stats["words"] or 0))
        hashes = _select_significant_features(
            sample, stats["rows"], stats["toxic"] or 0
        )
        if not len(hashes):
            return cls(hashes, np.zeros(0), 0.0, passage_words)
        features = _features_column(F.col("text"), hashes, passage_words).alias("found")
        rows = (
            sample.select("doc_id", "label", features)
            .select("doc_id", "label", "found.*")
            .toArrow()
            .sort_by("doc_id")
        )
        feature_indices = flat(rows["features"])
        values = flat(rows["values"])
        row_indices = owners(list_lengths(rows["values"]))
        penalty_matrix = _counterfactual_penalty_matrix(
            generate_counterfactuals(sample, identity_terms), hashes, passage_words
        )
        coupling = [
            (indices, 2 * fairness * len(rows) * means)
            for indices, means in penalty_matrix
        ]
        targets = rows["label"].to_numpy()
        penalties = BASE_PRICE + CLEAN_PRICE * np.sqrt(
            np.bincount(
                feature_indices, (1 - targets[row_indices]) * values**2, len(hashes)
            )
        )
        bias, weights = fit_nonnegative_logistic(
            to_sparse_columns(row_indices, feature_indices, values, len(hashes)),
            targets,
            penalties,
            RIDGE,
            coupling,
        )
        return cls(hashes[weights > 0], weights[weights > 0], bias, passage_words)

    def score(self, docs: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Add a ``score`` in [0, 1] for each full text, and ``predicted``, which is 1 if ``score >= threshold``.

        Null and empty texts get the lowest possible score.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            feature_indices, values, counts = _extract_features(
                texts, self.hashes, self.passage_words
            )
            return pa.array(
                sigmoid(
                    self.bias
                    + sums_per_text(self.weights[feature_indices] * values, counts)
                )
            )

        score = apply_kernel(score_batch, "double", sanitize_text())
        return with_derived_columns(
            docs,
            score,
            lambda score: {
                "score": score,
                "predicted": (score >= threshold).cast("int"),
            },
        )


def generate_counterfactuals(
    docs: DataFrame, identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
) -> DataFrame:
    """Pair each ``sentence`` that mentions an identity with counterfactuals (``twin``) that swap one term.

    Each term is replaced with its group's neutral term, and with another group member selected by hash. Both
    sentences are normalised to lowercase words. Sentences longer than ``SENTENCE_WORDS`` are split into chunks.
    """
    groups_by_term = {
        term: F.lit(list(group)) for group in identity_terms for term in group[1:]
    }
    terms = F.lit(list(groups_by_term)).cast("array<string>")
    words = F.col("words")
    term = F.col("term")
    replacement = F.col("other")
    group = F.map_from_arrays(
        terms, F.array(*groups_by_term.values()).cast("array<array<string>>")
    )[term]
    sampled_term = F.get(
        group, F.pmod(F.xxhash64(words, term), F.size(group)).cast("int")
    )
    swapped = F.transform(
        words, lambda word: F.when(word == term, replacement).otherwise(word)
    )
    chunk_starts = F.sequence(F.lit(1), F.size(words) + 1, F.lit(SENTENCE_WORDS))
    return (
        docs.select(
            F.explode(F.split(F.lower(sanitize_text()), r"[.!?\n]+")).alias("sentence")
        )
        .select(
            F.regexp_extract_all("sentence", F.lit(r"[\p{L}\p{N}]+"), 0).alias("words")
        )
        .select(
            F.explode(
                F.transform(
                    chunk_starts, lambda start: F.slice(words, start, SENTENCE_WORDS)
                )
            ).alias("words")
        )
        .select(
            words,
            F.explode(
                F.array_distinct(
                    F.filter(words, lambda word: word.isin(*groups_by_term))
                )
            ).alias("term"),
        )
        .select(
            words,
            term,
            F.explode(
                F.array_except(F.array(group[0], sampled_term), F.array(term))
            ).alias("other"),
        )
        .select(
            F.array_join(words, " ").alias("sentence"),
            F.array_join(swapped, " ").alias("twin"),
        )
    )


def _hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature hashes of every lowercased alphanumeric token, and the feature count per text."""
    data, offsets = to_byte_buffer(pc.utf8_lower(texts))
    separators = (data < 128) & ~between(data, "a", "z") & ~between(data, "0", "9")
    # These UTF-8 lead bytes mark punctuation and symbols: U+0080 to U+00BF, U+2000 to U+2FFF, and code points
    # above U+FFFF, which are mostly emoji.
    for lead_byte, length in ((0xC2, 2), (0xE2, 3), (0xF0, 4)):
        separators[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = (
            True
        )
    words = Words.split(data, offsets, separators)
    hashes = np.column_stack(
        [words.hashes(prefix_length) for prefix_length in STEM_BYTES]
    )
    return hashes.ravel().view(np.int64), words.counts * len(STEM_BYTES)


def _extract_features(
    texts: pa.Array, hashes: np.ndarray, passage_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse features: their indices into ``hashes``, their peak rates, and the feature count per text."""
    features, counts = _hashed_features(texts)
    feature_indices = pd.Index(hashes).get_indexer(features)
    matches = np.flatnonzero(feature_indices >= 0)
    row_indices = owners(sums_per_text(feature_indices >= 0, counts))
    word_positions = (matches - start_offsets(counts)[row_indices]) // len(STEM_BYTES)
    pair_keys, pair_indices = np.unique(
        row_indices << 32 | feature_indices[matches], return_inverse=True
    )
    occurrence_keys = np.sort(pair_indices << 32 | word_positions)
    window_counts = occurrence_keys.searchsorted(
        occurrence_keys + passage_words
    ) - np.arange(len(occurrence_keys))
    peak_counts = np.zeros(len(pair_keys), window_counts.dtype)
    np.maximum.at(peak_counts, occurrence_keys >> 32, window_counts)
    window_sizes = np.minimum(counts // len(STEM_BYTES), passage_words)[pair_keys >> 32]
    return (
        pair_keys.astype(np.int32),
        peak_counts / (1 + window_sizes / DAMPING_WORDS),
        np.bincount(pair_keys >> 32, minlength=len(texts)),
    )


def _features_column(text: Column, hashes: np.ndarray, passage_words: int) -> Column:
    def featurize_batch(texts: pa.Array) -> pa.StructArray:
        features, values, counts = _extract_features(texts, hashes, passage_words)
        return to_struct_array(
            features=to_list_array(counts, features),
            values=to_list_array(counts, values),
        )

    return apply_kernel(
        featurize_batch, "features array<int>, values array<double>", text
    )


def _select_significant_features(
    sample: DataFrame, n_rows: int, n_toxic: float
) -> np.ndarray:
    """Return the features that are significantly more common in toxic documents, by descending G statistic."""
    if not 0 < n_toxic < n_rows:
        return np.zeros(0, np.int64)

    def extract_distinct_features(texts: pa.Array) -> pa.ListArray:
        return to_list_array(*reversed(distinct_per_text(*_hashed_features(texts))))

    def log_likelihood(positives: Column, total: Column) -> Column:
        return sum(
            F.when(count > 0, count * F.log(count / total)).otherwise(0)
            for count in (positives, total - positives)
        )

    toxic_count = F.col("toxic")
    doc_count = F.col("rows")
    split_log_likelihood = log_likelihood(toxic_count, doc_count) + log_likelihood(
        n_toxic - toxic_count, n_rows - doc_count
    )
    significant_features = (
        sample.select(
            "label",
            apply_kernel(extract_distinct_features, "array<long>", F.col("text")).alias(
                "features"
            ),
        )
        .select("label", F.explode("features").alias("feature"))
        .groupBy("feature")
        .agg(F.sum("label").alias("toxic"), F.count("*").alias("rows"))
        .where(toxic_count * n_rows > doc_count * n_toxic)
        .withColumn(
            "evidence",
            2 * (split_log_likelihood - log_likelihood(F.lit(n_toxic), F.lit(n_rows))),
        )
        .where(F.col("evidence") >= MIN_EVIDENCE)
    )
    return (
        significant_features.toArrow()
        .sort_by([("evidence", "descending"), ("feature", "ascending")])["feature"]
        .to_numpy()
    )


def _counterfactual_penalty_matrix(
    pairs: DataFrame, hashes: np.ndarray, passage_words: int
) -> list[Feature]:
    """Return the columns of the sparse matrix M, where w^T M w is the mean squared logit difference over ``pairs``."""
    pair_features = pairs.select(
        *(
            _features_column(F.col(side), hashes, passage_words).alias(side)
            for side in ("sentence", "twin")
        )
    )
    pair_features, n_pairs = counted(pair_features)
    original, counterfactual = (
        F.map_from_arrays(f"{side}.features", f"{side}.values")
        for side in ("sentence", "twin")
    )
    deltas = F.map_zip_with(
        original, counterfactual, lambda _, a, b: F.zeroifnull(b) - F.zeroifnull(a)
    )
    # A swap affects only the features of two terms, so the outer product stays small.
    products = (
        pair_features.select(
            F.map_filter(deltas, lambda _, delta: delta != 0).alias("changes")
        )
        .selectExpr("changes", "explode(changes) AS (i, a)")
        .selectExpr("i", "a", "explode(changes) AS (j, b)")
    )
    means = (
        products.groupBy("i", "j")
        .agg(F.sum(F.col("a") * F.col("b")) / max(n_pairs, 1))
        .toArrow()
        .sort_by("i")
    )
    return to_sparse_columns(
        *(column.to_numpy() for column in means.columns), len(hashes)
    )
