"""Tests for reverse lexical search against brute-force BM25 scoring of every item-document pair."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matinee.llm import lexical, queries, queries_sql
from matinee.llm.lexical import BoundedHeaps, LexicalSearch
from tests.comparing import assert_rows_equal
from tests.llm import corpus


def count_terms(text: str | None) -> Counter:
    return Counter(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def rank_by_bm25(
    items: dict, docs: list[tuple], top_k: int, k1: int, b: int
) -> list[tuple]:
    bags = [(doc_id, count_terms(text)) for doc_id, text in docs if count_terms(text)]
    doc_freqs = Counter(term for _, terms in bags for term in terms)
    n_tokens = sum(terms.total() for _, terms in bags)

    def score(query: Counter, terms: Counter) -> int:
        length_norm = 100 - b + b * terms.total() * len(bags) // n_tokens
        idf = {
            term: math.floor(
                1000 * math.log((2 * len(bags) + 2) / (2 * doc_freqs[term] + 1))
            )
            for term in query
        }
        return sum(
            idf[term] * (10**9 * terms[term] // (1000 * terms[term] + k1 * length_norm))
            for term in query & terms
        )

    rows = []
    for item, text in items.items():
        scores = sorted(
            (-score(count_terms(text), terms), doc_id)
            for doc_id, terms in bags
            if doc_id is not None
        )
        rows += [
            (item, rank, doc_id, -value)
            for rank, (value, doc_id) in enumerate(scores[:top_k], start=1)
            if value
        ]
    return rows


@settings(max_examples=100, deadline=None)
@given(st.integers(0, 2**32), st.integers(1, 6), st.integers(1, 20))
def test_heaps_keep_top_k_regardless_of_input_order(seed, top_k, batch_size):
    rng = np.random.default_rng(seed)
    doc_ids = rng.integers(-20, 20, 40)
    scores = rng.integers(0, 4, (40, 3))
    heaps = BoundedHeaps(3, top_k)
    for start in range(0, 40, batch_size):
        heaps.offer(
            doc_ids[start : start + batch_size], scores[start : start + batch_size]
        )
        assert max(map(len, heaps.heaps)) <= top_k
    rankings = [
        sorted(zip((-column).tolist(), doc_ids.tolist()))[:top_k] for column in scores.T
    ]
    expected = [
        (item, doc_id, -score)
        for item, entries in enumerate(rankings)
        for score, doc_id in entries
        if score
    ]
    assert_rows_equal(
        pa.Table.from_batches([heaps.as_batch(pa.array(range(3)))]), expected
    )


@pytest.mark.parametrize(
    ("broadcast_rows", "k1", "b"), [(500_000, 8, 90), (60, 12, 100)]
)
def test_search_handles_edge_cases_ties_and_multiple_item_blocks(
    spark, task_sizes, broadcast_rows, k1, b
):
    task_sizes(broadcast_rows=broadcast_rows)
    texts = [
        " ".join(corpus.generate_words(seed, 5 + seed, "ka lo mi"))
        for seed in range(60)
    ] + corpus.EDGE_CASE_TEXTS
    texts += ["The same, the SAME page"] * 40 + [
        "kaka " * 300_000 + "needle",
        "ÜNÏ under_score it's",
    ]
    docs = list(zip(random.Random(0).sample(range(-99, 999), len(texts)), texts))
    docs += [docs[-1], (None, "needle needle")]
    items = {
        f"item {seed}": " ".join(corpus.generate_words(seed, 8, "ka lo mi"))
        for seed in range(10)
    }
    items |= {
        "ties": "same same page",
        "odd": "Ünï 語 😀 34 SCORE s",
        "unknown": "zebra",
        "empty": "?!",
        "null": None,
    }
    items |= {None: "needle", "long": "x " * 50_000 + "two"}
    items_df = corpus.table(
        spark, [*items.items(), ("ties", "page")], "item_id string, text string"
    )
    docs_df = corpus.table(spark, docs, "doc_id long, text string").repartition(5)
    result_df = LexicalSearch(4, k1, b).search(
        corpus.add_conflicting_columns(items_df),
        corpus.add_conflicting_columns(docs_df),
    )
    assert_rows_equal(result_df, rank_by_bm25(items, docs, 4, k1, b))


def test_blocks_exceed_broadcast_limit_by_at_most_one_item(spark, task_sizes):
    task_sizes(broadcast_rows=400)
    items_df = spark.range(300).selectExpr(
        "id AS item_id", "concat('a b c ', id) AS text"
    )
    block_sizes = [block.count() for block in lexical._blocks(items_df)]
    assert sum(block_sizes) == 1200 and max(block_sizes) <= 404


@pytest.mark.parametrize(
    ("asked", "texts"), [([], ["a b"]), ([(1, "a")], []), ([(1, "a")], [None, "!"])]
)
def test_no_matches_returns_empty_result(spark, asked, texts):
    items_df = corpus.table(spark, asked, "item_id long, text string")
    result_df = LexicalSearch().search(
        items_df, corpus.create_documents_df(spark, texts)
    )
    assert result_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert not result_df.collect()


def test_search_documents_matches_sql_and_shuffles_only_heaps(
    spark, corpus_folder, capsys
):
    result_df = queries.search_documents(spark, corpus_folder)
    plan = corpus.get_query_plan(result_df, capsys)
    assert plan.count("Exchange") == 1 and plan.index("Exchange") < plan.index(
        "MapInArrow"
    )
    assert_rows_equal(
        result_df, corpus.run_documents_sql(queries_sql.SEARCH_DOCUMENTS, corpus_folder)
    )
