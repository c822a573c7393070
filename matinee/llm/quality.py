"""Document quality scoring that combines a text classifier with a prior from other documents on the same site.

The classifier maps junk signals in the text to a likelihood ratio. One signal is learned: the fraction of letter
trigrams that are rare in good documents. Labels rarely cover pure noise, so copies of good documents with randomised
letters are added as junk examples (noise-contrastive estimation; Gutmann and Hyvärinen, 2010).

The prior comes from the document's section (a path on a host), shrunk toward the host and then toward the whole corpus.
The prior therefore decides ambiguous texts, while the text evidence dominates in clear cases.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions.arrays import flat, start_offsets, vector_column
from matinee.functions.names import unique_column_name
from matinee.llm.batches import Kernel, to_byte_buffer, apply_kernel, sanitize_text
from matinee.llm.logistic import (
    fit_nonnegative_logistic,
    positive_label_rates,
    sample_labelled_docs,
)
from matinee.llm.shrinkage import with_posterior_rates
from matinee.llm.spelling import (
    noise_ratios,
    find_unlikely_trigrams,
    with_random_letters,
)
from matinee.llm.words import Words, between, distinct_per_text, is_space, sums_per_text
from matinee.operators.skew import lookup
from matinee.runtime import materialize, measured, written

SIGNALS = (
    "capitals",
    "digits",
    "symbols",
    "symbol_words",
    "overlong_words",
    "stutter",
    "repeated_phrases",
    "noise",
)
# Each signal gets one ramp feature per pair of adjacent knots, so its effect can be any non-decreasing curve.
KNOTS = np.array([0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.65, 0.8, 1.0])
# ASCII punctuation that is rare in prose.
SYMBOLS = b"!#$%&*+/<=>@[\\]^_`{|}~"
OVERLONG_BYTES, PHRASE_WORDS = 40, 3
SPARSITY, RIDGE = 0.1, 0.1
# One in NOISE_EVERY good documents gets a copy with random letters, if it is long enough for the noise to be detectable.
NOISE_EVERY, NOISE_LENGTH = 16, 200


@dataclass(frozen=True)
class QualityModel:
    """Models the log likelihood ratio of junk as ``bias`` plus ``weights`` times the ramp features of ``SIGNALS``.

    ``unlikely`` flags the letter trigrams that count as spelling noise.
    """

    weights: np.ndarray
    bias: float
    good_share: float
    unlikely: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_rows: int = 20_000
    ) -> QualityModel:
        """Train on the full text of up to ``max_rows`` documents that have a ``quality`` in ``labels``.

        Null labels are ignored, and multiple labels for a document are averaged. Unless both classes are present, the
        text evidence is neutral. Null text is treated as empty.
        """
        sample = materialize(
            sample_labelled_docs(
                docs, positive_label_rates(labels, "quality"), max_rows
            )
        )
        unlikely_trigrams = find_unlikely_trigrams(sample.where("label > 0.5"))

        def featurize(
            df: DataFrame, transform: Kernel = lambda texts: texts
        ) -> tuple[np.ndarray, np.ndarray]:
            def signal_kernel(texts: pa.Array) -> pa.Array:
                return vector_column(
                    compute_junk_signals(transform(texts), unlikely_trigrams)[0]
                )

            signals = df.select(
                "doc_id",
                "label",
                apply_kernel(signal_kernel, "array<double>", F.col("text")).alias(
                    "shares"
                ),
            )
            signals = signals.toArrow().sort_by("doc_id")
            return signals["label"].to_numpy(), _ramp_features(
                flat(signals["shares"]).reshape(-1, len(SIGNALS))
            )

        quality, ramps = featurize(sample)
        if 0 < quality.sum() < len(quality):
            to_corrupt = sample.where(
                f"label > 0.5 AND length(text) >= {NOISE_LENGTH} AND hash(text) % {NOISE_EVERY} = 0"
            )
            ramps = np.vstack([ramps, featurize(to_corrupt, with_random_letters)[1]])
        features = [(np.flatnonzero(ramp), ramp[ramp > 0]) for ramp in ramps.T]
        bias, weights = fit_nonnegative_logistic(
            features,
            1 - np.pad(quality, (0, len(ramps) - len(quality))),
            SPARSITY,
            RIDGE,
        )
        return cls(
            weights,
            bias,
            float(quality.sum() + 1) / (len(quality) + 2),
            unlikely_trigrams,
        )

    def evidence(self) -> Column:
        """Return the log likelihood ratio that ``text`` is good, or null if it has no words."""

        def compute_log_ratios(texts: pa.Array) -> pa.Array:
            signals, n_words = compute_junk_signals(texts, self.unlikely)
            return pa.array(
                -self.bias - (_ramp_features(signals) * self.weights).sum(axis=1),
                mask=n_words == 0,
            )

        return apply_kernel(compute_log_ratios, "double", sanitize_text())

    def score(
        self,
        docs: DataFrame,
        host: Column,
        section: Column,
        threshold: float = 0.5,
        keep_text: bool = True,
    ) -> DataFrame:
        """Add each document's ``text_score``, ``site_prior``, posterior ``score`` and ``kept`` flag.

        ``host`` and ``section`` identify a document's site; nulls are grouped as a separate site. Each text score also
        contributes to other documents' priors, so the evidence is needed twice. It is persisted unless ``keep_text``
        is set, in which case texts are read twice to avoid persisting the corpus. A document is kept if its score is
        at least ``threshold``. Documents with no words score 0 and do not affect their site's prior.
        """
        key_col, site_col, evidence_col = (
            unique_column_name(name, docs) for name in ("section", "site", "evidence")
        )
        site_json = F.to_json(F.struct(host.alias("host"), section.alias("section")))
        keyed = docs.withColumns(
            {
                key_col: F.xxhash64(site_json),
                site_col: F.xxhash64(host),
                evidence_col: self.evidence(),
            }
        )
        keyed = keyed if keep_text else written(keyed.drop("text"), "evidence")
        evidence = F.col(evidence_col)
        text_score = _posterior(evidence, F.lit(self.good_share))
        counts = keyed.groupBy(F.col(site_col).alias("host"), key_col).agg(
            F.count("*").alias("count"),
            F.sum(text_score).alias("hits"),
            F.count(evidence).alias("trials"),
        )
        sites = with_posterior_rates(counts, ["host", key_col]).select(
            key_col, "count", F.struct("alpha", "beta").alias(site_col)
        )
        sites, totals = measured(sites, rows=F.count("*"), busiest=F.max("count"))
        join_stats = {
            "busiest": totals["busiest"],
            "table_rows": totals["rows"],
            "counts": sites,
        }

        # Use a leave-one-out prior to avoid double-counting the document's own text.
        alpha = F.col(site_col).alpha
        beta = F.col(site_col).beta
        prior = (alpha - text_score) / (alpha + beta - evidence.isNotNull().cast("int"))
        score = _posterior(evidence, prior)
        outputs = {
            "text_score": text_score,
            "site_prior": prior,
            "score": score,
            "kept": F.round(score, 9) >= threshold,
        }
        joined = lookup(
            keyed.drop(site_col), sites.drop("count"), key_col, "left", **join_stats
        )
        return joined.withColumns(outputs).drop(key_col, site_col, evidence_col)


def compute_junk_signals(
    texts: pa.Array, unlikely_trigrams: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of ``SIGNALS`` ratios per text, and each text's word count.

    Ratios are smoothed with a pseudocount of a few clean words, so one odd word cannot flag a very short text as junk.
    """
    data, offsets = to_byte_buffer(texts)
    spaces = is_space(data)
    symbols = np.isin(np.arange(256), list(SYMBOLS))[data]
    words = Words.split(data, offsets, spaces)
    n_bytes = np.diff(offsets)
    hashes, (phrases, n_phrases) = words.hashes(), words.grams(PHRASE_WORDS)
    repeats_previous = hashes == np.roll(hashes, 1)
    repeats_previous[start_offsets(words.counts)[words.counts > 0]] = False
    # Scripts written without spaces naturally have long words, so only ASCII words count.
    overlong_bytes = words.lengths * (
        (words.lengths > OVERLONG_BYTES) & (data[words.starts] < 128)
    )
    n_nonspace = n_bytes - sums_per_text(spaces, n_bytes) + 12
    n_words = words.counts + 2
    signals = {
        "capitals": sums_per_text(between(data, "A", "Z"), n_bytes) / n_nonspace,
        "digits": sums_per_text(between(data, "0", "9"), n_bytes) / n_nonspace,
        "symbols": sums_per_text(symbols, n_bytes) / n_nonspace,
        "symbol_words": sums_per_text(
            symbols[words.starts + words.lengths - 1], words.counts
        )
        / n_words,
        "overlong_words": sums_per_text(overlong_bytes, words.counts) / n_nonspace,
        "stutter": sums_per_text(repeats_previous, words.counts) / n_words,
        "repeated_phrases": (n_phrases - distinct_per_text(phrases, n_phrases)[1])
        / n_words,
        "noise": noise_ratios(data, offsets, unlikely_trigrams),
    }
    return np.column_stack([signals[name] for name in SIGNALS]), words.counts


def _ramp_features(signals: np.ndarray) -> np.ndarray:
    ramps = np.clip((signals[:, :, None] - KNOTS[:-1]) / np.diff(KNOTS), 0, 1)
    return ramps.reshape(len(signals), len(SIGNALS) * (len(KNOTS) - 1))


def _posterior(evidence: Column, prior: Column) -> Column:
    """Return the probability that a document is good given a log likelihood ratio and a prior; 0 for a null ratio."""
    return F.coalesce(
        F.try_divide(prior, prior + (1 - prior) * F.exp(-evidence)), F.lit(0.0)
    )
