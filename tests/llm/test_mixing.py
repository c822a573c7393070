"""Tests for source mixing by Poisson resampling: inverse CDF, source proportions and shuffle order."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from matinee.functions.hashing import uniform
from matinee.llm import queries
from matinee.llm.mixing import mix_sources, poisson_quantile, repetition_rates
from tests.llm import corpus


@pytest.fixture(scope="module")
def docs(spark):
    """Documents from four sources: web (many short texts), books (a few long ones), unwanted spam and null."""
    source_sql = "CASE WHEN id < 20000 THEN 'web' WHEN id < 21000 THEN 'books' WHEN id < 22000 THEN 'spam' END"
    df = spark.range(24_000).selectExpr("id AS doc_id", f"{source_sql} AS source")
    return df.withColumn("text", F.expr("repeat('x', if(source = 'books', 40, 10))"))


def quantile(prob: float, mean: float) -> int:
    pmf = (
        math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
        for count in itertools.count()
    )
    return (
        next(
            count for count, cdf in enumerate(itertools.accumulate(pmf)) if cdf >= prob
        )
        if mean
        else 0
    )


def test_poisson_quantile_is_exact_for_extreme_means(spark):
    cases = list(
        itertools.product(
            [1e-15, 0.01, 0.3, 0.5, 0.9, 0.999999],
            [0.0, 1e-9, 0.2, 1.0, 7.5, 800.0, 20_000.0],
        )
    )
    cases_df = corpus.table(spark, cases, "share double, mean double")
    quantiles_df = cases_df.select(poisson_quantile(F.col("share"), F.col("mean")))
    assert [row[0] for row in quantiles_df.collect()] == [
        quantile(*case) for case in cases
    ]


def test_mix_matches_source_weights_with_poisson_copy_counts(docs):
    mixed = (
        mix_sources(docs, {"web": 2, "books": 5, None: 3, "missing": 9}, budget=400_000)
        .toPandas()
        .fillna("none")
    )
    chars_by_source = mixed.text.str.len().groupby(mixed.source).sum().to_dict()
    assert chars_by_source == pytest.approx(
        {"web": 80_000, "books": 200_000, "none": 120_000}, rel=0.04
    )
    copies = mixed[mixed.source == "books"].groupby("doc_id")["copy"].agg(sorted)
    assert all(indices == list(range(len(indices))) for indices in copies)
    assert np.var(np.pad(copies.map(len), (0, 1000 - len(copies)))) == pytest.approx(
        5, rel=0.15
    )
    assert (
        mixed.shuffle_key.is_monotonic_increasing
        and abs(np.corrcoef(mixed.index, mixed.doc_id)[0, 1]) < 0.03
    )


def test_copy_counts_match_per_document_poisson_draws(docs):
    # The corpus has 270,000 characters, including 200,000 from web and 40,000 from books.
    rates = {"web": 0.25 * 270_000 / 200_000, "books": 0.75 * 270_000 / 40_000}
    draws = docs.select("doc_id", "source", uniform(42, "copies", "doc_id")).collect()
    expected = [
        (doc_id, i)
        for doc_id, source, prob in draws
        for i in range(quantile(prob, rates.get(source, 0)))
    ]
    assert (
        sorted(
            map(
                tuple,
                mix_sources(docs, {"web": 1, "books": 3})
                .select("doc_id", "copy")
                .collect(),
            )
        )
        == expected
    )


def test_copies_of_duplicate_rows_are_adjacent(docs):
    sample_df = docs.where("doc_id % 100 = 0")
    rows = mix_sources(sample_df.union(sample_df), 1).collect()
    assert rows and rows[::2] == rows[1::2]


def test_mix_depends_on_seed_but_not_on_partitioning(docs, task_sizes):
    baseline = mix_sources(docs, 0.5).collect()
    assert mix_sources(docs, 0.5, seed=1).collect() != baseline
    task_sizes(broadcast_rows=0, hot_key_rows=100)
    assert mix_sources(docs.repartition(7), 0.5).collect() == baseline


def test_exponent_one_preserves_and_zero_equalizes_source_sizes(docs):
    assert [row.rate for row in repetition_rates(docs, 1).collect()] == pytest.approx(
        [1] * 4
    )
    assert [
        row.rate * row.size for row in repetition_rates(docs, 0).collect()
    ] == pytest.approx([67_500] * 4)


def test_upsamples_edge_case_rows_at_high_rate(spark):
    rows = [(None, text, None, None, None) for text in ("a", "b", "", None)] + [
        (1, "c", None, None, 1)
    ] * 2
    edge_cases_df = corpus.add_conflicting_columns(
        corpus.table(spark, [*rows, (2, None, None, "hollow", None)])
    )
    mixed = mix_sources(edge_cases_df, 0, budget=4000).collect()
    assert len(mixed) == pytest.approx(6000, rel=0.06) and {
        row.source for row in mixed
    } == {None}
    assert sum(row.doc_id == 1 and row.copy == 0 for row in mixed) == 2
    corpus.assert_conflicting_columns_preserved(mixed)


def test_empty_inputs_return_no_rows_and_negative_weight_raises(spark, docs):
    assert (
        mix_sources(corpus.create_documents_df(spark, []), 0.5).collect()
        == mix_sources(docs, {}).collect()
        == []
    )
    with pytest.raises(ValueError, match="negative"):
        mix_sources(docs, {"web": -1})


def test_job_preserves_corpus_size_without_python_udfs(spark, corpus_folder, capsys):
    mixed_df = queries.mix_documents(spark, corpus_folder)
    assert "Python" not in corpus.get_query_plan(mixed_df, capsys)
    input_chars = corpus.given(corpus_folder).text.str.len().sum()
    assert mixed_df.toPandas().text.str.len().sum() == pytest.approx(
        input_chars, rel=0.15
    )
