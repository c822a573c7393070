"""Tests for projection forest nearest neighbor search against a brute-force baseline."""

import math

import numpy as np
import pytest

from matinee.llm import queries
from matinee.llm.forest import ProjectionForest, nearest_neighbors
from tests.comparing import assert_rows_equal
from tests.llm import corpus

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def generate_clustered_vectors(n_rows: int, width: int = 24) -> np.ndarray:
    rng = np.random.default_rng(0)
    return rng.normal(size=(60, width))[rng.integers(0, 60, n_rows)] + 0.3 * rng.normal(
        size=(n_rows, width)
    )


def compute_recall(result_df, vectors: np.ndarray, k: int) -> float:
    """Validate the neighbors of every 20th vector and return mean recall@k. IDs are row indices into ``vectors``."""
    neighbors_by_query = result_df.toPandas().sort_values("rank").groupby("query_id")
    recalls = []
    assert list(neighbors_by_query.groups) == list(range(0, len(vectors), 20))
    for query_id, top_k in neighbors_by_query:
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        exact_ranking = [n for n in np.argsort(-scores, kind="stable") if n != query_id]
        assert (
            top_k["rank"].tolist() == list(range(1, k + 1))
            and top_k.score.tolist() == scores[top_k.vec_id].tolist()
        )
        assert top_k.vec_id.tolist() == sorted(
            set(top_k.vec_id) - {query_id}, key=lambda n: (-scores[n], n)
        )
        recalls.append(len(set(top_k.vec_id) & set(exact_ranking[:k])) / k)
    return np.mean(recalls)


def test_probing_few_leaves_finds_most_neighbors():
    vectors = generate_clustered_vectors(8000)
    forest = ProjectionForest.grow(
        vectors[:500], np.linalg.norm(vectors, axis=1).max(), n_trees=8, depth=8, seed=0
    )
    leaf_ids = forest.leaves(vectors)
    recalls = []
    scan_fractions = []
    for query in vectors[:50]:
        probe_order = list(forest.walk(query))
        assert sorted(probe_order) == list(range(8 * 256))
        is_candidate = np.isin(leaf_ids, probe_order[:64]).any(axis=1)
        recalls.append(is_candidate[np.argsort(-vectors @ query)[:20]].mean())
        scan_fractions.append(is_candidate.mean())
    assert np.mean(recalls) > 0.9 and np.mean(scan_fractions) < 0.25


def test_recall_with_varying_norms_and_duplicate_vectors(spark, as_if_huge):
    vectors = generate_clustered_vectors(3000) * np.random.default_rng(1).lognormal(
        0, 0.4, (3000, 1)
    )
    vectors[::3] = 3 * vectors[0]
    df = corpus.table(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    assert (
        compute_recall(
            nearest_neighbors(df.where("vec_id % 20 = 0"), df, 10, leaf_size=100),
            vectors,
            10,
        )
        >= 0.9
    )


def test_returns_k_neighbors_with_small_leaf_size(spark):
    vectors = generate_clustered_vectors(100)
    df = corpus.table(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    result_df = nearest_neighbors(
        df.where("vec_id % 20 = 0"), df, 30, recall=0.05, n_trees=1, leaf_size=4
    )
    assert compute_recall(result_df, vectors, 30) > 0.05


def test_skips_invalid_vectors_and_breaks_ties_by_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (5, [2.0, 1.0]),
        (3, [2.0, -1.0]),
        (3, [2.0, -1.0]),
        (4, [-1.0]),
        (9, [0.0, 0.0, 7.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = (
        valid_rows
        + [(20 * n + 20, vector) for n, vector in enumerate(invalid_vectors)]
        + [(None, [9.0, 9.0])]
    )
    rows = corpus.add_conflicting_columns(corpus.table(spark, rows, VECTOR_SCHEMA))
    result_df = nearest_neighbors(rows.where("vec_id % 20 = 0"), rows, 20)
    assert_rows_equal(
        result_df, [(0, 1, 3, 2.0), (0, 2, 5, 2.0), (0, 3, 9, 0.0), (0, 4, 4, -1.0)]
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_no_candidates_returns_empty_result(spark, rows):
    df = corpus.table(spark, rows, VECTOR_SCHEMA)
    assert nearest_neighbors(df, df, 5).collect() == []


def test_search_embeddings_meets_recall_target(spark, given_folder):
    vectors = np.stack(
        corpus.given(given_folder, "embeddings").sort_values("vec_id").embedding
    ).astype(float)
    result_df = queries.search_embeddings(spark, given_folder)
    assert (
        result_df.schema.simpleString()
        == "struct<query_id:bigint,rank:int,vec_id:bigint,score:double>"
    )
    assert compute_recall(result_df, vectors, 20) >= 0.9
