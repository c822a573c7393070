"""Tests for the quality classifier and its site priors."""

import random
import string

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from matinee.llm import queries
from matinee.llm.quality import KNOTS, SIGNALS, QualityModel
from matinee.llm.shrinkage import STRONGEST, WEAKEST
from matinee.llm.spelling import N_SYMBOLS
from tests.llm import corpus


def test_site_prior_decides_only_borderline_texts(spark, as_if_huge):
    weights = np.zeros((len(SIGNALS), len(KNOTS) - 1))
    weights[SIGNALS.index("capitals")] = 20 * np.diff(KNOTS)
    model = QualityModel(
        weights.ravel(),
        bias=-9.5,
        good_share=0.5,
        unlikely=np.zeros(N_SYMBOLS**3, bool),
    )
    good = "fine " * 300
    borderline = "fine LOUD " * 150
    bad = "LOUD " * 300
    text_by_label = {"good": good, "bad": bad}
    sites = {
        (f"{label}{n}", path): text
        for label, text in text_by_label.items()
        for n in range(3)
        for path in "ab"
    }
    rows = [
        (0, text, path, host, 0)
        for (host, path), text in (sites | {("good0", "forum"): bad}).items()
    ] * 30
    cases = [
        (borderline, "a", "good0", True),
        (borderline, "a", "bad0", False),
        (borderline, "forum", "good0", False),
        (borderline, "new", "good1", True),
        (borderline, "new", "bad1", False),
        (good, "a", "bad2", True),
        (bad, "a", "good2", False),
        (good, None, None, True),
    ]
    rows += [
        (n + 1, text, path, host, 0) for n, (text, path, host, _) in enumerate(cases)
    ]
    scored = (
        model.score(corpus.table(spark, rows), F.col("source"), F.col("lang"))
        .orderBy("doc_id")
        .collect()
    )
    assert len(scored) == len(rows)
    assert [row.kept for row in scored[-len(cases) :]] == [
        expected for *_, expected in cases
    ]
    assert 0.3 < scored[-1].site_prior < 0.7


def test_unlabelled_edge_case_rows_are_kept_if_they_contain_words(spark):
    docs = corpus.add_conflicting_columns(
        corpus.table(
            spark,
            [(None, text, None, None, None) for text in corpus.EDGE_CASE_TEXTS * 2],
        )
    )
    labels = corpus.table(spark, [(None, 1), (1, None)], "doc_id long, quality int")
    rows = corpus.collect_in_input_order(
        lambda df: queries.with_quality(df, labels), docs
    )
    assert [row.kept for row in rows] == [
        bool(corpus.split_words(text)) for text in corpus.EDGE_CASE_TEXTS * 2
    ]
    assert all(0 <= row.score <= 1 and 0 < row.site_prior < 1 for row in rows)
    corpus.assert_conflicting_columns_preserved(rows)


def test_empty_table(spark):
    labels = corpus.table(spark, [], "doc_id long, quality int")
    scored = queries.with_quality(corpus.create_documents_df(spark, []), labels)
    assert scored.collect() == [] and scored.columns[5:] == [
        "text_score",
        "site_prior",
        "score",
        "kept",
    ]


def test_accuracy_on_held_out_documents(spark, corpus_folder):
    labels = queries.read(spark, corpus_folder, "labels")
    scored = queries.with_quality(
        queries.read(spark, corpus_folder), labels.where("doc_id % 2 = 0")
    )
    held_out = (
        scored.join(labels.where("doc_id % 2 = 1"), "doc_id")
        .where("text IS NOT NULL")
        .toPandas()
    )
    assert held_out.kept[held_out.quality == 1].mean() >= 0.98
    assert held_out.kept[held_out.quality == 0].mean() <= 0.1


def test_rejects_random_letters_but_keeps_non_latin_text(spark, corpus_folder):
    rng = random.Random(0)
    labels = queries.read(spark, corpus_folder, "labels")
    noise = [
        " ".join("".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(n))
        for n in (40, 300, 60_000)
    ]
    greek = " ".join(corpus.generate_words(0, 300, "κα λο μι νε σου ρα τε βο"))
    model = QualityModel.fit(queries.read(spark, corpus_folder), labels)
    scored = model.score(
        corpus.create_documents_df(spark, [*noise, greek]),
        F.col("doc_id"),
        F.col("lang"),
    )
    assert [row.kept for row in scored.orderBy("doc_id").collect()] == [
        False,
        False,
        False,
        True,
    ]


def test_quality_threshold_is_inclusive(spark):
    constant_model = QualityModel(
        np.zeros(len(SIGNALS) * (len(KNOTS) - 1)),
        0.0,
        0.5,
        np.zeros(N_SYMBOLS**3, bool),
    )
    row = constant_model.score(
        corpus.create_documents_df(spark, ["text"]), F.col("source"), F.col("lang")
    ).first()
    assert row.kept and row.score == pytest.approx(0.5)


def compute_reference_posteriors(
    groups: pd.DataFrame, levels: list[str]
) -> pd.DataFrame:
    """Add hierarchical posterior parameters ``alpha`` and ``beta`` to ``groups``. The first level must be constant."""
    if len(levels) == 1:
        return groups.assign(
            alpha=1 + groups.hits, beta=1 + groups.trials - groups.hits
        )
    by_parent = groups.groupby(levels[:-1])
    rates = groups.hits / groups.trials
    parent_trials = by_parent.trials.transform("sum")
    within_var = (groups.hits * (1 - rates)).sum() / (groups.trials - 1).sum()
    between_sum_squares = (
        groups.trials * (rates - by_parent.hits.transform("sum") / parent_trials) ** 2
    ).sum()
    effective_size = (groups.trials - groups.trials**2 / parent_trials).sum()
    between_var = (
        between_sum_squares - within_var * (len(groups) - len(by_parent))
    ) / effective_size
    strength = (
        np.clip(within_var / between_var, WEAKEST, STRONGEST)
        if between_var > 0
        else STRONGEST
    )
    weights = (strength + 1) / (strength + groups.trials.clip(lower=1))
    weighted = groups.assign(hits=weights * groups.hits, trials=weights * groups.trials)
    parents = compute_reference_posteriors(
        weighted.groupby(levels[:-1], as_index=False)[["hits", "trials"]].sum(),
        levels[:-1],
    )
    parent_posteriors = groups[levels[:-1]].merge(parents, how="left")
    loo_count = parent_posteriors.alpha + parent_posteriors.beta - weighted.trials
    mean = (parent_posteriors.alpha - weighted.hits) / loo_count
    n_prior = strength * loo_count / (strength + loo_count + 1)
    return groups.assign(
        alpha=n_prior * mean + groups.hits,
        beta=n_prior * (1 - mean) + groups.trials - groups.hits,
    )


def test_site_posteriors_from_urls_match_pandas_reference(spark, corpus_folder):
    labels = queries.read(spark, corpus_folder, "labels")
    # Synthetic URLs: low-quality documents are concentrated in three folders on each of two hosts.
    url_sql = """format_string(
        'https://Site%d.example/part%d/page?id=1', doc_id % IF(quality = 0, 2, 7), doc_id % IF(quality = 0, 3, 5))"""
    docs = (
        queries.read(spark, corpus_folder)
        .join(labels, "doc_id")
        .withColumn("url", F.expr(url_sql))
    )
    rows = queries.with_quality(
        docs.where("trim(text) != ''"), labels, keep_text=False
    ).toPandas()
    rows = rows.assign(
        corpus=0,
        host=rows.url.str.split("/").str[2],
        folder=rows.url.str.split("/").str[3],
    )
    levels = ["corpus", "host", "folder"]
    sites = rows.groupby(levels, as_index=False).agg(
        hits=("text_score", "sum"), trials=("text_score", "size")
    )
    rows = rows.merge(compute_reference_posteriors(sites, levels))
    np.testing.assert_allclose(
        rows.site_prior, (rows.alpha - rows.text_score) / (rows.alpha + rows.beta - 1)
    )
    assert np.ptp(rows.site_prior) > 0.2

    unsaturated_scores = rows[rows.text_score.between(1e-6, 1 - 1e-6)][
        ["score", "text_score", "site_prior"]
    ]
    logits = np.log(unsaturated_scores / (1 - unsaturated_scores))
    assert np.ptp(logits.score - logits.text_score - logits.site_prior) < 1e-6


def test_job_scores_every_document(spark, given_folder):
    rows = queries.score_quality(spark, given_folder).toPandas()
    assert (
        sorted(rows.doc_id) == sorted(corpus.given(given_folder).doc_id)
        and (rows.kept == (rows.score >= 0.5)).all()
    )
