"""Tests for the toxicity classifier's accuracy and counterfactual fairness across identity terms."""

import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from matinee.llm import queries
from matinee.llm.batches import to_byte_buffer
from matinee.llm.logistic import (
    to_sparse_columns,
    fit_nonnegative_logistic,
    positive_label_rates,
    sample_labelled_docs,
    sigmoid,
)
from matinee.llm.toxicity import (
    DAMPING_WORDS,
    STEM_BYTES,
    ToxicityModel,
    generate_counterfactuals,
)
from matinee.llm.words import Words
from tests.llm import corpus

LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def biased(spark):
    """Synthetic comments and labels where two identity groups appear only in toxic comments."""
    rng, texts = random.Random(0), []
    for n in range(600):
        identity = rng.choice(
            ["women", "muslims"] if n % 4 == 0 else ["men", "people", "christians"]
        )
        # Some toxic comments contain no explicit insult, which encourages the model to rely on the identity term.
        phrase = rng.choice(
            [
                *(["dolts", "vermin", "louts"] if n % 4 == 0 else ["here", "welcome"]),
                "like that",
            ]
        )
        texts.append(
            f"{' '.join(corpus.generate_words(n, 5))}. Those {identity} are {phrase}!"
        )
    labels = [(n, int(n % 4 == 0)) for n in range(600)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (10**9, 1),
    ]
    return corpus.add_conflicting_columns(
        corpus.create_documents_df(spark, texts)
    ), corpus.table(spark, labels, LABEL_SCHEMA)


@pytest.fixture(scope="module")
def model(biased):
    return ToxicityModel.fit(*biased)


def scores(spark, model, texts):
    return [
        row.score
        for row in model.score(corpus.create_documents_df(spark, texts)).collect()
    ]


def test_fairness_penalty_removes_false_positives_on_neutral_mentions(
    spark, biased, model
):
    neutral = [
        f"Those {identity} are welcome." for identity in ("women", "muslims", "men")
    ]
    baseline = scores(spark, ToxicityModel.fit(*biased, fairness=0), neutral)
    debiased = scores(spark, model, neutral)
    assert min(baseline[:2]) > 0.7 > baseline[2]
    assert max(debiased) < 0.3 and max(debiased) - min(debiased) < 0.05


def test_detects_toxicity_anywhere_in_text(spark, model):
    padding = " ".join(corpus.generate_words(0, 100_000))
    assert (
        min(scores(spark, model, ["Those men are “VERMIN”", f"{padding} dolts"])) > 0.9
    )
    assert scores(spark, model, [padding])[0] < 0.3


def test_distinguishes_isolated_insults_from_toxic_passages(spark):
    def make_text(seed, n_words, n_insults):
        return " ".join(corpus.generate_words(seed, n_words) + ["vermin"] * n_insults)

    # Synthetic data: one insult per 30 words is labelled toxic; one per 600 is not.
    cases = [(30, 1, 1), (600, 20, 1), (600, 1, 0), (30, 0, 0), (600, 0, 0)] * 30
    docs = corpus.create_documents_df(
        spark,
        [
            make_text(n, n_words, n_insults)
            for n, (n_words, n_insults, _) in enumerate(cases)
        ],
    )
    model = ToxicityModel.fit(
        docs,
        corpus.table(
            spark, [(n, case[2]) for n, case in enumerate(cases)], LABEL_SCHEMA
        ),
    )
    isolated_insults = " ".join(make_text(seed, 2000, 1) for seed in range(20))
    short_score, long_score, isolated_score = scores(
        spark,
        model,
        [make_text(1000, 30, 1), make_text(1001, 40_000, 20), isolated_insults],
    )
    assert min(short_score, long_score) > 0.7 and isolated_score < 0.3


def test_counterfactuals_differ_in_one_identity_term(spark):
    docs = corpus.create_documents_df(
        spark, ["Nice day. Two WOMEN met women! Amen, mental.", None]
    )
    pairs = generate_counterfactuals(docs, [("people", "women", "men")]).collect()
    assert {row.sentence for row in pairs} == {"two women met women"}
    assert (
        {"two people met people"}
        <= {row.twin for row in pairs}
        <= {"two people met people", "two men met men"}
    )


def test_scores_match_sliding_window_stem_counts(spark, model):
    def compute_reference_logit(text: str) -> float:
        words = re.findall("[a-z0-9]+", text.lower())
        logit = model.bias
        word_stems = [
            " ".join(word[:length] for length in STEM_BYTES) for word in words
        ]
        hashes = [
            Words.split(*to_byte_buffer(pa.array([stems])))
            .hashes()
            .view(np.int64)
            .tolist()
            for stems in word_stems
        ]
        for feature, weight in zip(model.hashes, model.weights):
            counts = [stem_hashes.count(feature) for stem_hashes in hashes]
            max_count = max(
                sum(counts[start : start + model.passage_words])
                for start in range(len(words))
            )
            logit += (
                weight
                * max_count
                / (1 + min(len(words), model.passage_words) / DAMPING_WORDS)
            )
        return logit

    # Both insults fall within a single passage regardless of the padding offset.
    texts = [
        f"{'pad ' * offset}dolts, dolts{' pad' * (30 - offset)}" for offset in range(12)
    ] + ["louts like that"]
    logits = np.array([compute_reference_logit(text) for text in texts]) / 10
    scaled_model = ToxicityModel(
        model.hashes, model.weights / 10, model.bias / 10, model.passage_words
    )
    np.testing.assert_allclose(scores(spark, scaled_model, texts), sigmoid(logits))
    assert np.ptp(logits[:-1]) < 1e-9


def test_toxicity_threshold_is_inclusive(spark):
    constant_model = ToxicityModel(np.zeros(0, np.int64), np.zeros(0), 0.0, 10)
    assert (
        constant_model.score(corpus.create_documents_df(spark, ["text"]), threshold=0.5)
        .first()
        .predicted
        == 1
    )


def test_fit_keeps_all_significant_features_and_handles_edge_case_texts(spark):
    # Synthetic data: 1,500 distinct insults, each appearing as the only word in eight toxic texts.
    insults = [f"q{i:03x}" for i in range(1500)]
    texts = [*insults * 8, *["fine"] * 24_000, None, "women " * 50_000]
    labels = corpus.table(
        spark, [(n, int(n < 8 * len(insults))) for n in range(len(texts))], LABEL_SCHEMA
    )
    model = ToxicityModel.fit(
        corpus.create_documents_df(spark, texts), labels, max_rows=len(texts)
    )
    assert min(scores(spark, model, insults)) > 0.7 > scores(spark, model, ["fine"])[0]


def test_fitted_weights_satisfy_kkt_conditions():
    rng = np.random.default_rng(0)
    values = rng.random((400, 6)) * (rng.random((400, 6)) < 0.5)
    factor = rng.normal(size=(6, 6))
    labels = 1.0 * (rng.random(400) < sigmoid(values @ [4, 2, 1, 0, -2, 0] - 2))
    penalty = factor @ factor.T / 9
    features, sparse_penalty = (
        to_sparse_columns(*dense.nonzero(), dense[dense != 0], 6)
        for dense in (values, penalty)
    )
    bias, weights = fit_nonnegative_logistic(features, labels, 0.3, 0.1, sparse_penalty)
    residuals = (sigmoid(bias + values @ weights) - labels) / (
        2 * np.where(labels, labels.mean(), 1 - labels.mean())
    )
    gradient = residuals @ values + 0.3 + 0.1 * weights + penalty @ weights
    assert 0 < np.count_nonzero(weights) < 6 and (gradient[weights == 0] > 0).all()
    np.testing.assert_allclose([residuals.sum(), *gradient[weights > 0]], 0, atol=0.02)


def test_edge_case_rows_score_as_non_toxic(spark, model):
    rows = model.score(
        corpus.add_conflicting_columns(
            corpus.create_documents_df(spark, corpus.EDGE_CASE_TEXTS * 2)
        )
    ).collect()
    assert len(rows) == 2 * len(corpus.EDGE_CASE_TEXTS) and all(
        0 < row.score < 0.3 and row.predicted == 0 for row in rows
    )
    corpus.assert_conflicting_columns_preserved(rows)
    assert scores(spark, model, []) == []


@pytest.mark.parametrize("labels", [[], [(0, 1), (1, 1)]])
def test_scores_default_to_one_half_when_a_class_is_missing(spark, biased, labels):
    constant_model = ToxicityModel.fit(
        biased[0], corpus.table(spark, labels, LABEL_SCHEMA)
    )
    assert scores(spark, constant_model, ["dolts", None]) == [0.5, 0.5]


def test_sample_size_is_capped_with_duplicate_rows(biased):
    docs, labels = biased
    assert (
        sample_labelled_docs(
            docs.union(docs), positive_label_rates(labels, "toxic"), 50
        ).count()
        == 50
    )


def test_job_is_accurate_on_held_out_documents(spark, corpus_folder):
    rows = queries.score_toxicity(spark, corpus_folder).toPandas()
    assert (
        len(rows) == len(corpus.given(corpus_folder))
        and (rows.predicted == (rows.score >= 0.7)).all()
    )
    assert rows.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in rows.doc_id
    ]
    held_out = rows[rows.held_out].merge(corpus.given(corpus_folder, "labels"))
    assert held_out.predicted[held_out.toxic == 1].mean() >= 0.8
    assert held_out.predicted[held_out.toxic == 0].mean() <= 0.02
