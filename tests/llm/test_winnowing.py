"""Tests that winnowing matches a brute-force reference and meets its detection guarantee."""

from functools import reduce

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from matinee.llm.winnowing import (
    Winnower,
    format_fingerprint,
    fingerprint_similarity,
    shared_fingerprint_entries,
)
from tests.llm import corpus


def brute_force_winnow(
    tokens: list[str], gram: int, window: int
) -> list[tuple[int, int]]:
    """Compute a fingerprint by hashing each n-gram from scratch and selecting each window's rightmost minimum."""

    def hash_ngram(ngram: list[str]) -> int:
        bits = reduce(
            lambda h, token: (h << 1 | h >> 63) % 2**64
            ^ xxh64_intdigest(token.encode(), 42),
            ngram,
            0,
        )
        return bits - (bits >> 63 << 64)

    hashes = [
        hash_ngram(tokens[i : i + gram]) for i in range(max(len(tokens) - gram + 1, 1))
    ]
    windows = [
        range(len(hashes))[i : i + window]
        for i in range(max(len(hashes) - window + 1, 1))
    ]
    selected_positions = {
        min(positions, key=lambda i: (hashes[i], -i)) for positions in windows
    }
    return [(i, hashes[i]) for i in sorted(selected_positions)] if tokens else []


@pytest.mark.parametrize(
    "winnower",
    [Winnower(), Winnower(1, 1), Winnower(2, 2), Winnower(7, 20, "character")],
)
def test_fingerprints_match_brute_force(spark, winnower):
    lengths = [*range(1, 24), 36, 37, 5000]
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        "tie " * 40,
        "a B " * 30,
        *(" ".join(corpus.generate_words(n, n)) for n in lengths),
    ]
    rows = winnower.fingerprint_documents(
        corpus.add_conflicting_columns(corpus.create_documents_df(spark, texts))
    ).collect()
    for row, text in zip(rows, texts, strict=True):
        words = corpus.split_words(text and text.lower())
        tokens = words if winnower.unit == "word" else list("".join(words))
        assert list(map(tuple, row.fingerprint)) == brute_force_winnow(
            tokens, winnower.gram, winnower.window
        )
    corpus.assert_conflicting_columns_preserved(rows)


@pytest.mark.parametrize(("shared", "found"), [(12, True), (4, False)])
def test_locates_long_shared_passages_and_ignores_short_ones(spark, shared, found):
    winnower, pairs = Winnower(gram=5, window=8), []
    for n in range(100):
        passage = corpus.generate_words(n, shared)
        documents = [
            [f"{filler}{i}" for i in range(n)] + passage + [filler] * 20
            for filler in "xy"
        ]
        pairs.append((n, " ".join(documents[0]), "\n ".join(documents[1]).upper()))
    shared_entries = shared_fingerprint_entries(
        winnower.fingerprint(F.col("a")), winnower.fingerprint(F.col("b"))
    )
    for start, entries in (
        corpus.table(spark, pairs, "start int, a string, b string")
        .select("start", shared_entries)
        .collect()
    ):
        assert bool(entries) == found and all(
            start <= entry.position <= start + shared - 5 for entry in entries
        )


def test_fingerprint_similarity(spark):
    text_a, text_b = (" ".join(corpus.generate_words(seed, 2000)) for seed in (1, 2))
    rows = [
        (text_a, text_a),
        (text_a, f"{text_a} {text_b}"),
        (text_a, text_b),
        (None, " "),
        (text_a, None),
    ]
    pairs = corpus.table(spark, rows, "a string, b string")
    similarities = pairs.select(
        fingerprint_similarity(
            *(Winnower().fingerprint(F.col(column)) for column in "ab")
        )
    )
    assert [row[0] for row in similarities.collect()] == pytest.approx(
        [1, 0.5, 0, 1, 0], abs=0.03
    )


def test_avoids_python_udfs_and_shuffles_and_handles_empty_input(
    spark, given_folder, capsys
):
    fingerprints = Winnower().fingerprint_documents(
        spark.read.parquet(f"{given_folder}/documents.parquet")
    )
    plan = corpus.get_query_plan(
        fingerprints.select(format_fingerprint(F.col("fingerprint"))), capsys
    )
    assert "Python" not in plan and "Exchange" not in plan
    assert (
        Winnower()
        .fingerprint_documents(corpus.create_documents_df(spark, []))
        .collect()
        == []
    )
