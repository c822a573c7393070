"""Tests for SimHash fingerprints, Golay keys and connected components against reference implementations."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from matinee.llm import golay, queries
from matinee.llm.simhash import SimHash
from tests.comparing import assert_rows_equal
from tests.llm import corpus


def fingerprint(text: str | None, size: int = 3) -> int:
    words = [word.encode().lower() for word in corpus.split_words(text)]
    shingles = (
        [b" ".join(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def find_connected_components(
    fingerprints: dict[int, int], max_distance: int = 2
) -> list[tuple]:
    ids = np.array(list(fingerprints))
    bits = np.array(list(fingerprints.values()), np.uint64)
    adjacency, previous_roots, roots = (
        np.bitwise_count(bits[:, None] ^ bits) <= max_distance,
        None,
        ids,
    )
    while not np.array_equal(previous_roots, roots):
        previous_roots, roots = roots, np.where(adjacency, roots, ids.max()).min(axis=1)
    return [
        (key, f"{fingerprints[key]:016x}", root, key == root)
        for key, root in zip(fingerprints, roots.tolist())
    ]


def flip_random_bits(
    rng: random.Random, bits: int, count: int, positions=range(64)
) -> int:
    return bits ^ sum(1 << bit for bit in rng.sample(positions, count))


def test_golay_keys_are_nearest_codewords_of_word_and_its_neighbours(spark):
    codewords = np.array(
        [index << 11 | golay.compute_syndrome(index << 11) for index in range(4096)]
    )
    assert sorted(np.bitwise_count(codewords))[:2] == [0, 7]
    assert {len(masks) for masks in golay.build_correction_masks().values()} == {1, 6}
    words = [0, 2**23 - 1, *random.Random(0).sample(range(2**23), 100)]
    neighbours = [
        (word, word ^ mask)
        for word in words
        for mask in (0, *(1 << bit for bit in range(23)))
    ]
    expected = {
        (word, int(np.bitwise_count(codewords ^ neighbour).argmin()))
        for word, neighbour in neighbours
    }
    words_df = corpus.table(spark, [(word,) for word in words], "word long")
    assert_rows_equal(golay.with_golay_keys(words_df, F.col("word"), "index"), expected)


@pytest.mark.parametrize(("distance", "most_keys"), [(2, 18), (3, 108)])
def test_fingerprints_within_hamming_distance_share_a_key(spark, distance, most_keys):
    masks = [
        sum(1 << bit for bit in bits)
        for count in range(distance + 1)
        for bits in combinations(range(64), count)
    ]
    nodes = (
        (np.array(masks, np.uint64) ^ random.Random(distance).getrandbits(64))
        .view(np.int64)
        .tolist()
    )
    keys_df = SimHash(distance=distance).keys(
        corpus.table(spark, [(node,) for node in nodes], "node long")
    )
    base_keys = [row.key for row in keys_df.where(F.col("node") == nodes[0]).collect()]
    assert len(base_keys) <= most_keys
    assert keys_df.where(F.col("key").isin(base_keys)).select(
        "node"
    ).distinct().count() == len(nodes)


@pytest.mark.parametrize(("distance", "crowd"), [(2, 256), (2, 4), (3, 30)])
def test_connected_components_match_brute_force(spark, as_if_huge, distance, crowd):
    rng = random.Random(1)
    centre, values = rng.getrandbits(64), [rng.getrandbits(64) for _ in range(60)]
    values += [
        flip_random_bits(rng, value, 1 + i % 5) for i, value in enumerate(values)
    ]
    for _ in range(12):
        values.append(flip_random_bits(rng, values[-1], distance))
    values += [centre] * 150 + [
        flip_random_bits(rng, centre, rng.randint(1, 6), range(0, 64, 3))
        for _ in range(200)
    ]
    expected = find_connected_components(
        dict(zip(rng.sample(range(-500, 500), len(values)), values)), distance
    )
    df = corpus.table(
        spark,
        [row[:2] for row in expected] + [(900, None)],
        "doc_id long, fingerprint string",
    )
    assert_rows_equal(
        SimHash(distance=distance, crowd=crowd).group(df),
        [*expected, (900, None, 900, True)],
    )


def test_handles_edge_case_texts_duplicate_rows_and_conflicting_columns(spark):
    words = corpus.generate_words(0, 70_000)
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        " ".join(words),
        "\n".join([*words, "more"]).upper(),
        "a b c d",
        "É b",
        "é b",
        "x " * 9,
    ]
    expected = find_connected_components(
        {doc_id: fingerprint(text) for doc_id, text in enumerate(texts)}
    )
    assert [row[2] for row in expected[:3]] == [0, 0, 0] and expected[9][2] == 8
    expected += [
        expected[3],
        (None, expected[3][1], 3, False),
        (None, f"{fingerprint('alone'):016x}", None, True),
    ]
    docs = corpus.create_documents_df(
        spark, [*texts, "x", "X", "alone"], [*range(len(texts)), 3, None, None]
    )
    labelled = (
        SimHash(shingle_words=3)
        .label(corpus.add_conflicting_columns(docs).withColumn("bits", F.lit(7)))
        .collect()
    )
    corpus.assert_conflicting_columns_preserved(labelled)
    assert {row.bits for row in labelled} == {7}
    assert_rows_equal(
        [(row.doc_id, row.fingerprint, row.component_id, row.kept) for row in labelled],
        expected,
    )


def test_empty_table_returns_no_rows_and_unsupported_distance_raises(spark):
    labelled = SimHash().label(corpus.create_documents_df(spark, []))
    assert (
        labelled.columns[-3:] == ["fingerprint", "component_id", "kept"]
        and not labelled.collect()
    )
    with pytest.raises(ValueError):
        SimHash(distance=4)


def test_job_matches_reference_components(spark, corpus_folder):
    docs = corpus.given(corpus_folder)
    expected = find_connected_components(
        {
            int(row.doc_id): fingerprint(row.text)
            for row in docs.fillna({"text": ""}).itertuples()
        }
    )
    assert not all(is_kept for *_, is_kept in expected)
    assert_rows_equal(queries.group_by_simhash(spark, corpus_folder), expected)
