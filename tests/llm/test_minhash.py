"""Tests for MinHash near-duplicate components against a brute-force all-pairs comparison."""

import itertools
import random
from fractions import Fraction

import pyarrow as pa
import pytest

from matinee.llm import queries, queries_sql
from matinee.llm.groups import connected_components
from matinee.llm.minhash import HALF_WIDTH, NearDuplicates
from tests.comparing import assert_rows_equal
from tests.llm import corpus


def brute_force_deduplicate(
    texts: list[str | None], dedup: NearDuplicates
) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        words, k = (
            corpus.split_words(text and text.encode().lower().decode()),
            dedup.shingle_words,
        )
        shingle_sets.append(
            {tuple(words[i : i + k]) for i in range(max(len(words) - k + 1, 1))}
            if words
            else set()
        )
    components = list(range(len(texts)))
    for (a, left), (b, right) in itertools.combinations(enumerate(shingle_sets), 2):
        if left and Fraction(len(left & right), len(left | right)) >= Fraction(
            str(dedup.threshold)
        ):
            min_id, max_id = sorted((components[a], components[b]))
            components = [
                min_id if component == max_id else component for component in components
            ]
    return [
        (n, len(shingle_sets[n]), components[n], components[n] == n)
        for n in range(len(texts))
    ]


def generate_edge_case_texts() -> list[str | None]:
    """Generate exact duplicates, variants above and below the threshold, a long chain, and partial overlaps."""
    rng = random.Random(0)
    base_words = corpus.generate_words(1, 100)
    chain_words = corpus.generate_words(2, 400)
    variants = []
    for n in range(150):
        edited_indices = rng.sample(range(100), rng.choice([1, 2, 3, 3, 4]))
        variants.append(
            [
                f"new{n % 7}" if i in edited_indices else word
                for i, word in enumerate(base_words)
            ]
        )
    chain = [chain_words[i : i + 100] for i in range(0, 300, 7)]
    overlapping = [
        corpus.generate_words(3, 70) + corpus.generate_words(100 + n, 25)
        for n in range(60)
    ]
    texts = [
        *map(" ".join, variants + chain + overlapping),
        *corpus.EDGE_CASE_TEXTS * 2,
        "X",
        "TWO words",
        *["a copy"] * 60,
    ]
    texts += [
        *corpus.HASH_COLLISION_TEXTS,
        *(" ".join(corpus.generate_words(4, n_words)) for n_words in (60_000, 58_000)),
    ]
    rng.shuffle(texts)
    return texts


def label_duplicates(dedup, docs_df):
    return dedup.label(docs_df).select("doc_id", "n_shingles", "component_id", "kept")


def test_components_match_brute_force(spark):
    texts = generate_edge_case_texts()
    dedup = NearDuplicates()
    assert_rows_equal(
        label_duplicates(dedup, corpus.create_documents_df(spark, texts)),
        brute_force_deduplicate(texts, dedup),
    )


def test_components_match_brute_force_with_salting_and_small_tiles(spark, as_if_huge):
    texts = generate_edge_case_texts()
    dedup = NearDuplicates(3, 0.85)
    assert_rows_equal(
        label_duplicates(dedup, corpus.create_documents_df(spark, texts)),
        brute_force_deduplicate(texts, dedup),
    )


def test_similarity_threshold_is_inclusive(spark):
    word_lists = [
        [f"{n}-{i}" for i in range(size)]
        for n in range(300)
        for size in (100, 85 - n % 2)
    ]
    rows = (
        NearDuplicates(1, 0.85)
        .label(corpus.create_documents_df(spark, map(" ".join, word_lists)))
        .collect()
    )
    assert sorted(row.doc_id for row in rows if not row.kept) == list(range(1, 600, 4))


def test_hash_collisions_do_not_merge_documents_or_shingles(spark):
    dedup = NearDuplicates(1, 0.85)
    texts = [*corpus.HASH_COLLISION_TEXTS, " ".join(corpus.HASH_COLLISION_TEXTS)]
    assert len(set(dedup.shingles(pa.array(texts)).values.to_pylist())) == 1
    assert_rows_equal(
        label_duplicates(dedup, corpus.create_documents_df(spark, texts)),
        [(0, 1, 0, True), (1, 1, 1, True), (2, 2, 2, True)],
    )


def test_templated_pages_are_compared_as_one_candidate_group(spark, work):
    rng = random.Random(0)
    template = corpus.generate_words(0, 400)
    dedup = NearDuplicates(3, 0.85)
    pages = (
        [
            word if i % 20 else f"{i}-{rng.randrange(6)}"
            for i, word in enumerate(template)
        ]
        for _ in range(300)
    )
    texts = list(map(" ".join, pages))
    expected = brute_force_deduplicate(texts, dedup)
    assert 10 < sum(is_kept for *_, is_kept in expected) < 290
    assert_rows_equal(
        label_duplicates(dedup, corpus.create_documents_df(spark, texts)), expected
    )
    # A page is sent to two tiles: one with the group's largest component, and one with the pages outside it.
    assert 0 < work()["tile_bytes"] < 2.1 * sum(map(len, texts))


def test_half_band_collision_rate_matches_lsh_assumption():
    dedup = NearDuplicates(1, 0.85)
    texts = [
        " ".join(f"{n}-{i}" for i in range(size))
        for n in range(2000)
        for size in (100, 85)
    ]
    half_keys = (
        dedup.sketches(pa.array(texts))
        .field("halves")
        .values.to_numpy()
        .reshape(2000, 2, dedup.n_halves)
    )
    match_counts = (half_keys[:, 0] == half_keys[:, 1]).sum(axis=1)
    match_prob = 0.85**HALF_WIDTH
    assert match_counts.mean() == pytest.approx(dedup.n_halves * match_prob, rel=0.02)
    assert match_counts.var() == pytest.approx(
        dedup.n_halves * match_prob * (1 - match_prob), rel=0.1
    )


def test_handles_null_and_duplicate_ids(spark):
    text_a, text_b = (" ".join(corpus.generate_words(seed, 100)) for seed in (1, 2))
    rows = [
        (7, text_a),
        (7, text_a),
        (None, f"{text_a} more"),
        (9, f"{text_a} most"),
        (None, text_b),
        (None, text_b),
    ]
    rows += [(3, ""), (4, "")]
    docs_df = corpus.add_conflicting_columns(
        corpus.create_documents_df(
            spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]
        )
    )
    labeled, deduped = (
        corpus.collect_in_input_order(op, docs_df)
        for op in (NearDuplicates().label, NearDuplicates().drop)
    )
    assert [row.component_id for row in labeled] == [7, 7, 7, 7, None, None, 3, 4]
    assert [row.kept for row in labeled] == [
        True,
        True,
        False,
        False,
        True,
        True,
        True,
        True,
    ]
    assert_rows_equal(
        [(row.doc_id, row.text) for row in deduped],
        [(7, text_a), (None, text_b), (3, ""), (4, "")],
    )
    corpus.assert_conflicting_columns_preserved(labeled + deduped)


def test_empty_table(spark):
    empty_df = corpus.create_documents_df(spark, [])
    assert (
        NearDuplicates().label(empty_df).collect()
        == NearDuplicates().drop(empty_df).collect()
        == []
    )


def test_connected_components_on_chain_and_star_graphs(spark):
    chain_nodes = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *((999, n) for n in range(500, 600)),
        (700, 700),
    ]
    expected = [(n, 0) for n in range(200)] + [
        (n, 500) for n in [*range(500, 600), 999]
    ]
    assert_rows_equal(
        connected_components(corpus.table(spark, edges, "a long, b long")), expected
    )


def test_find_near_duplicates_matches_sql(spark, given_folder):
    expected = corpus.run_documents_sql(queries_sql.FIND_NEAR_DUPLICATES, given_folder)
    assert_rows_equal(queries.find_near_duplicates(spark, given_folder), expected)
