"""Tests for language identification: likelihoods summed over segmentations, and accuracy on held-out documents."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from matinee.llm import queries
from matinee.llm.language import LanguageModel
from tests.llm import corpus

# Synthetic languages. The last uses a script that the vocabulary covers only through byte fallback.
SYLLABLES = {"aa": "ka lo mi ne su", "bb": "sch tz ung ö ach", "cc": "𐌰 𐌱 𐌲 𐌳"}


def enumerate_segmentations(text: bytes, ids: dict[bytes, int]) -> list[list[int]]:
    prefixes = [
        text[:length] for length in range(1, len(text) + 1) if text[:length] in ids
    ]
    return (
        [
            [ids[prefix], *rest]
            for prefix in prefixes
            for rest in enumerate_segmentations(text[len(prefix) :], ids)
        ]
        if text
        else [[]]
    )


def compute_prefix_likelihoods(
    text: bytes, ids: dict[bytes, int], log_probs: np.ndarray
) -> list[np.ndarray]:
    """Compute prefix log-likelihoods with the standard forward algorithm. Assumes pieces are at most 48 bytes."""
    forward = [np.zeros(log_probs.shape[1:])]
    for end in range(1, len(text) + 1):
        starts = [
            start for start in range(max(end - 48, 0), end) if text[start:end] in ids
        ]
        forward.append(
            np.logaddexp.reduce(
                [forward[start] + log_probs[ids[text[start:end]]] for start in starts]
            )
        )
    return forward


@pytest.fixture(scope="module")
def model(spark, vocabulary):
    rows = [
        (n, " ".join(corpus.generate_words(n, 40, SYLLABLES[lang])), lang, None, 0)
        for lang in SYLLABLES
        for n in range(5)
    ]
    edge_case_rows = [
        (None, text, lang, None, 0)
        for text in corpus.EDGE_CASE_TEXTS[:-1]
        for lang in ("aa", None)
    ]
    return LanguageModel.fit(
        corpus.add_conflicting_columns(corpus.table(spark, rows + edge_case_rows)),
        vocabulary,
    )


@pytest.mark.parametrize("text", ["kalomi", "Schöne\tsu", "𐌰a!"])
def test_likelihood_sums_over_all_segmentations(model, vocabulary, text):
    segmentations = enumerate_segmentations(
        f" {text.lower()}".replace("\t", " ").encode(), vocabulary.ids
    )
    expected = np.logaddexp.reduce(
        [model.log_pieces[segmentation].sum(axis=0) for segmentation in segmentations]
    )
    assert model.log_likelihoods(pa.array(["other", text]))[1] == pytest.approx(
        expected
    )


def test_single_em_iteration_matches_expected_piece_counts(spark, vocabulary):
    fitted = LanguageModel.fit(
        corpus.create_documents_df(spark, ["tea to tea"]),
        vocabulary,
        iterations=1,
        smoothing=1e-12,
    )
    segmentations = enumerate_segmentations(b" tea to tea", vocabulary.ids)
    weighted_counts = Counter()
    for segmentation in segmentations:
        for piece in segmentation:
            weighted_counts[piece] += float(len(vocabulary.surfaces)) ** -len(
                segmentation
            )
    expected_probs = np.array(list(weighted_counts.values())) / weighted_counts.total()
    assert np.exp(fitted.log_pieces[list(weighted_counts), 0]) == pytest.approx(
        expected_probs
    )


@pytest.mark.parametrize(
    "run",
    ["kalomine" * 250, "настоятельно" * 90, "=" * 2000],
    ids=["latin", "cyrillic", "rule"],
)
def test_long_word_likelihood_includes_all_segmentations(model, vocabulary, run):
    texts = [run, f"ka {run} lo {run[:300]}"]
    expected = [
        compute_prefix_likelihoods(
            f" {text}".encode(), vocabulary.ids, model.log_pieces
        )[-1]
        for text in texts
    ]
    np.testing.assert_allclose(model.log_likelihoods(pa.array(texts)), expected, 1e-12)


def test_fit_on_long_word_uses_all_segmentations(spark, vocabulary):
    text = f" {'настоятельно' * 90}".encode()
    n_pieces = len(vocabulary.surfaces)
    uniform = np.full(n_pieces, -np.log(n_pieces))
    forward = compute_prefix_likelihoods(text, vocabulary.ids, uniform)
    backward = compute_prefix_likelihoods(
        text[::-1], {piece[::-1]: n for piece, n in vocabulary.ids.items()}, uniform
    )[::-1]
    expected_counts = np.zeros(len(uniform))
    for start, end in (
        (start, end)
        for end in range(len(text) + 1)
        for start in range(max(end - 48, 0), end)
    ):
        if text[start:end] in vocabulary.ids:
            expected_counts[vocabulary.ids[text[start:end]]] += np.exp(
                forward[start] + backward[end] - forward[-1]
            )
    fitted = LanguageModel.fit(
        corpus.create_documents_df(spark, [text[1:].decode()]),
        vocabulary,
        iterations=1,
        smoothing=1e-12,
    )
    np.testing.assert_allclose(
        np.exp(fitted.log_pieces[:, 0]),
        expected_counts / expected_counts.sum(),
        1e-6,
        1e-12,
    )


def test_fit_rejects_too_many_languages_to_broadcast(spark, vocabulary):
    with pytest.raises(ValueError, match="more than 2"):
        LanguageModel.fit(
            corpus.table(spark, [(0, "x", lang, None, 1) for lang in "abc"]),
            vocabulary,
            max_languages=2,
        )


def test_predictions_match_forward_algorithm_posteriors(spark, model, vocabulary):
    texts = ["u", "ka ach", "s n", "𐌰 mi ne"]
    for text, row in zip(
        texts,
        model.identify(corpus.create_documents_df(spark, texts)).collect(),
        strict=True,
    ):
        log_joint = (
            model.log_priors
            + compute_prefix_likelihoods(
                f" {text}".encode(), vocabulary.ids, model.log_pieces
            )[-1]
        )
        assert row.lang_pred == model.languages[log_joint.argmax()]
        assert row.score == pytest.approx(
            np.exp(log_joint.max() - np.logaddexp.reduce(log_joint))
        )


def test_identify_handles_edge_case_texts(spark, model):
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        "KALOMI NESU",
        "ungtzö achsch",
        "𐌲𐌰 𐌳𐌱",
        "kalo " * 50 + "ungtzö " * 100_000,
    ]
    rows = model.identify(
        corpus.add_conflicting_columns(corpus.create_documents_df(spark, texts))
    ).collect()
    assert [row.lang_pred == "und" for row in rows] == [
        not any(map(str.isalpha, text or "")) for text in texts
    ]
    assert [row.lang_pred for row in rows[-4:]] == ["aa", "bb", "cc", "bb"]
    assert all(
        row.score == 0 if row.lang_pred == "und" else 1 / 3 <= row.score <= 1
        for row in rows
    )
    corpus.assert_conflicting_columns_preserved(rows)


def test_breaks_language_ties_alphabetically(spark, vocabulary):
    docs_df = corpus.table(
        spark, [(1, "same", "zz", None, 4), (2, "same", "yy", None, 4)]
    )
    rows = (
        LanguageModel.fit(docs_df, vocabulary, iterations=1).identify(docs_df).collect()
    )
    assert [(row.lang_pred, row.score) for row in rows] == [("yy", 0.5)] * 2


def test_empty_tables(spark, model, vocabulary):
    empty_df = corpus.create_documents_df(spark, [])
    assert model.identify(empty_df).collect() == []
    assert (
        LanguageModel.fit(empty_df, vocabulary)
        .identify(corpus.create_documents_df(spark, ["text"]))
        .first()
        .lang_pred
        == "und"
    )


def test_identify_languages_is_accurate_on_held_out_documents(spark, given_folder):
    predictions = (
        queries.identify_languages(spark, given_folder)
        .toPandas()
        .merge(corpus.given(given_folder))
    )
    assert predictions.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in predictions.doc_id
    ]
    held_out = predictions[predictions.held_out].dropna(subset=["text", "lang"])
    assert (held_out.lang_pred == held_out.lang).mean() >= 0.95
