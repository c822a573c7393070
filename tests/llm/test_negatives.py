"""Tests for hard-negative mining against a brute-force reference that scores every pair."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from matinee.llm.negatives import SCORE_LIMIT, HardNegativeMiner, VerticalScan
from matinee.llm.queries import read, training_triplets
from tests.comparing import assert_rows_equal
from tests.llm import corpus

SCHEMA = "vec_id long, label int, embedding array<double>"


def brute_force_triplets(
    rows: list[tuple], anchors: set[int], miner: HardNegativeMiner
) -> list[tuple]:
    quantized = {
        vec_id: (label, [math.floor(miner.scale * x) for x in vector])
        for vec_id, label, vector in rows
    }
    triplets = []
    for anchor in anchors & quantized.keys():
        label, vector = quantized[anchor]
        scores = {
            key: sum(a * b for a, b in zip(vector, quantized[key][1]))
            for key in quantized
            if key != anchor
        }
        ranking = sorted(scores, key=lambda key: (-scores[key], key))
        for positive in [key for key in ranking if quantized[key][0] == label][
            : miner.positives
        ]:
            low, high = (
                miner.low_percent * scores[positive],
                miner.high_percent * scores[positive],
            )
            negatives = [
                key
                for key in ranking
                if quantized[key][0] != label and low <= 100 * scores[key] <= high
            ]
            ranked = enumerate(negatives[: miner.negatives], start=1)
            triplets += [
                (anchor, positive, rank, key, scores[positive], scores[key])
                for rank, key in ranked
            ]
    return triplets


@settings(max_examples=200, deadline=None)
@given(st.integers(0, 2**32), st.integers(0, 60), st.integers(1, 30), st.integers(1, 5))
def test_scan_matches_brute_force_top_k(seed, n_rows, n_dims, k):
    rng = np.random.default_rng(seed)
    vectors = rng.integers(-3, 4, (n_rows, n_dims))
    anchor = rng.integers(-3, 4, n_dims) ** 3
    bitmap = rng.random(n_rows) < 0.8
    windows = rng.integers(-150, 150, (3, 2)).tolist()
    scores = vectors @ anchor
    for (low, high), (rows, top_k) in zip(
        windows, VerticalScan(vectors).best_in_windows(anchor, bitmap, windows, k)
    ):
        in_window = [
            row
            for row in np.argsort(-scores, kind="stable")
            if bitmap[row] and low <= scores[row] <= high
        ]
        assert (
            rows.tolist() == in_window[:k]
            and top_k.tolist() == scores[in_window[:k]].tolist()
        )


def test_scan_prunes_most_reads_when_few_dimensions_dominate():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-100, 100, (5000, 64))
    anchor = rng.permutation(np.ceil(2000 * 0.6 ** np.arange(64))).astype(
        int
    ) * rng.choice([-1, 1], 64)
    scan = VerticalScan(vectors)
    ((rows, _),) = scan.best_in_windows(
        anchor, np.ones(5000, bool), [(-SCORE_LIMIT, SCORE_LIMIT)], 10
    )
    assert rows.tolist() == np.argsort(-(vectors @ anchor))[:10].tolist()
    assert scan.n_read < 0.2 * vectors.size


def test_scan_prunes_reads_for_isotropic_vectors():
    vectors = np.random.default_rng(0).normal(size=(15_000, 64))
    vectors = np.floor(
        256 * vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    ).astype(int)
    scan = VerticalScan(vectors)
    window = HardNegativeMiner().window(25_000)
    for anchor in vectors[:20]:
        ((_, top_k),) = scan.best_in_windows(
            anchor, np.ones(len(vectors), bool), [window], 10
        )
        assert (
            top_k.tolist()
            == sorted(
                (score for score in vectors @ anchor if score <= window[1]),
                reverse=True,
            )[:10]
        )
    assert scan.n_read < 0.6 * 20 * vectors.size


def test_score_window_bounds_round_inwards():
    assert [HardNegativeMiner().window(score) for score in (10, 11, 0, -11)] == [
        (3, 9),
        (4, 9),
        (0, 0),
        (-3, -10),
    ]
    with pytest.raises(ValueError):
        HardNegativeMiner(low_percent=91)


def test_handles_edge_case_rows_ties_and_label_skew_across_tiles(spark, task_sizes):
    task_sizes(tile_entries=1500)
    rng = np.random.default_rng(3)
    labels = rng.choice(4, 150, p=[0.6, 0.2, 0.15, 0.05]).tolist()
    rows = [
        (n - 20, label, (rng.integers(-4, 6, 12) / 7).tolist())
        for n, label in enumerate(labels)
    ]
    rows += [(200 + n, n % 2, rows[0][2]) for n in range(60)]
    rows += [
        (300, 0, [0.0] * 12),
        (303, 1, []),
        (306, 1, [0.5, -0.25]),
        (309, 9, rows[1][2]),
        (2**40, 2, [1e5] * 12),
    ]
    invalid = [(None, 0, rows[0][2]), (402, None, rows[0][2]), (405, 0, None)]
    invalid += [
        (408 + 3 * n, 0, [x, 1.0])
        for n, x in enumerate([None, math.nan, math.inf, -math.inf, 1e30])
    ]
    duplicates = [*rows[:9], (rows[2][0], 7, rows[5][2])]
    df = corpus.add_conflicting_columns(
        corpus.table(
            spark, rows + invalid + duplicates, SCHEMA.replace("label", "kind")
        )
    )
    df = df.withColumns(
        {
            "label": F.col("kind").cast("string"),
            "tile": F.lit(1),
            "is_anchor": F.lit(False),
        }
    )

    miner = HardNegativeMiner(positives=3, negatives=4)
    expected = brute_force_triplets(
        rows, {vec_id for vec_id, *_ in rows if vec_id % 3 == 0}, miner
    )
    assert len(expected) > 500
    assert_rows_equal(miner.mine(df, F.col("vec_id") % 3 == 0), expected)


@pytest.mark.parametrize("rows", [[], [(0, 1, [1.0]), (1, 1, [1.0])]])
def test_returns_no_triplets_with_fewer_than_two_labels(spark, rows):
    result = HardNegativeMiner().mine(corpus.table(spark, rows, SCHEMA), F.lit(True))
    assert result.columns == [
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    ]
    assert not result.collect()


def test_corpus_triplets_match_brute_force(spark, corpus_folder):
    embeddings_df = read(spark, corpus_folder, "embeddings")
    rows = [
        (row.vec_id, row.label, row.embedding)
        for row in embeddings_df.dropna().collect()
    ]
    rows = [
        row for row in rows if all(x is not None and math.isfinite(x) for x in row[2])
    ]
    anchors = {vec_id for vec_id, *_ in rows if vec_id % 100 == 0}
    assert_rows_equal(
        training_triplets(embeddings_df),
        brute_force_triplets(rows, anchors, HardNegativeMiner()),
    )
