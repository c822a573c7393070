"""Tests for seed-and-extend substring deduplication against brute-force n-gram counts."""

import itertools
import random
from collections import Counter

import pytest

from matinee.llm import queries, queries_sql
from matinee.llm.substrings import RepeatedPassages
from tests.comparing import assert_rows_equal
from tests.llm import corpus


def assert_matches_window_counts(spark, texts: list[str | None], window: int) -> None:
    doc_words = [corpus.split_words(text) for text in texts]
    doc_ngrams = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in doc_words
    ]
    counts = Counter(itertools.chain(*doc_ngrams))
    rows = (
        RepeatedPassages(window)
        .remove(corpus.create_documents_df(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    for row, words, ngrams in zip(rows, doc_words, doc_ngrams, strict=True):
        removed = {
            i
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for i in range(start, start + window)
        }
        assert corpus.split_words(row.text) == [
            word for i, word in enumerate(words) if i not in removed
        ]
        assert row.n_removed == len(removed)
        assert [i for start, stop in row.repeats for i in range(start, stop)] == sorted(
            removed
        )
        assert all(start - 1 not in removed for start, _ in row.repeats)


@pytest.mark.parametrize(("window", "alphabet"), [(1, 9000), (2, 150), (9, 3), (16, 2)])
def test_random_texts_with_frequent_anchor_collisions(spark, window, alphabet):
    rng = random.Random(window)
    texts = [
        " ".join(map(str, rng.choices(range(alphabet), k=rng.randrange(120))))
        for _ in range(60)
    ]
    assert_matches_window_counts(spark, texts, window)


def test_removes_frequent_passages_duplicates_and_intra_document_repeats(
    spark, as_if_huge
):
    rng = random.Random(0)
    passage = corpus.generate_words(0, 120)
    excerpts = [
        passage[start : start + rng.randint(30, 45)]
        for start in rng.choices(range(80), k=80)
    ]
    padded = [
        corpus.generate_words(n + 1, n % 9)
        + excerpt
        + corpus.generate_words(n + 100, n % 5)
        for n, excerpt in enumerate(excerpts)
    ]
    repeated = [
        [
            f"a{n}",
            *corpus.generate_words(n + 500, n),
            "b",
            *corpus.generate_words(n + 500, n),
        ]
        for n in (34, 35, 36)
    ]
    long_doc = corpus.generate_words(999, 30_000)
    edge_cases = [
        ["same"] * 35,
        ["again"] * 36,
        ["tick", "tock"] * 100,
        long_doc + long_doc[5000:9000],
    ]
    edge_cases += [corpus.generate_words(700, 50)] * 40
    texts = [
        *map(" ".join, padded + repeated + edge_cases),
        *corpus.EDGE_CASE_TEXTS * 2,
        " ".join(passage).upper(),
    ]
    assert_matches_window_counts(spark, texts, 35)


def test_word_hash_collisions_do_not_cause_false_matches(spark):
    contexts = [(corpus.generate_words(i, 34), i) for i in range(35)]
    texts = [
        " ".join([*words[:i], word, *words[i:]])
        for words, i in contexts
        for word in corpus.HASH_COLLISION_TEXTS
    ]
    assert_matches_window_counts(
        spark, texts + [f"{text} again" for text in texts[:20:3]], 35
    )


def test_preserves_remaining_whitespace_with_null_or_duplicate_ids(spark):
    texts = [
        "Intro  line\nx y z\n\nOutro\tline\n",
        " x\ty\nz tail",
        "x y z",
        " alone  here\n",
        None,
    ]
    docs = corpus.add_conflicting_columns(
        corpus.create_documents_df(spark, texts, [1, 1, None, None, 2])
    )
    rows = corpus.collect_in_input_order(RepeatedPassages(3).remove, docs)
    assert [row.text for row in rows] == [
        "Intro  line\n\nOutro\tline",
        "tail",
        "",
        " alone  here\n",
        None,
    ]
    corpus.assert_conflicting_columns_preserved(rows)


def test_empty_table(spark):
    assert (
        RepeatedPassages().remove(corpus.create_documents_df(spark, [])).collect() == []
    )


def test_job_matches_sql(spark, given_folder):
    expected = corpus.run_documents_sql(
        queries_sql.REMOVE_REPEATED_PASSAGES, given_folder
    )
    assert_rows_equal(queries.remove_repeated_passages(spark, given_folder), expected)
