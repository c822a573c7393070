"""Test that pruned dense and sparse vector searches are exact on edge cases and efficient on the sample datasets."""

from functools import partial
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matinee import ContentModel, TextIndex, load_model, save_model
from matinee.operators import content, impacts
from matinee.operators.contest import TileTopK
from matinee.operators.factor_search import top_n_by_inner_product
from matinee.operators.impacts import search_listed, search_longer_vectors
from matinee.operators.leading_axes import search_by_leading_axes
from matinee.operators.term_index import TermShards
from matinee.sources.tables import read_stop_words, read_table
from tests import brute_force, samples
from tests.comparing import assert_rows_equal, count_partitions_read
from tests.samples import create_df, create_ratings_df

SEEDS = st.integers(0, 10**6)
LENGTHS = st.integers(1, 12)
# Limits that split even a few queries into several chunks and prefilter every posting list shared by two queries.
ALL_LISTS_BUSY = {
    "FIRST_STEPS": 1,
    "BUSY_READERS": 2,
    "BUSY_PAIRS": 1,
    "BLOCK_STEP": 5,
    "BITMAP_BITS": 5000,
}


def assert_exact_in_one_tile(
    strategy, queries: dict, items: dict, scores: np.ndarray, n: int, threshold: float
) -> None:
    """Run a top-n search that excludes every seventh item per query, and compare it with ranking all ``scores``."""
    query_ids, item_ids = (np.arange(count)[::-1] for count in scores.shape)
    excluded = (query_ids[:, None] + item_ids) % 7 == 0
    query_table = pa.table(
        queries | {"query_id": query_ids, "floor": np.full(len(query_ids), threshold)}
    )
    exclusions = pa.table(
        {
            "query_id": query_ids[excluded.nonzero()[0]],
            "item_id": item_ids[excluded.nonzero()[1]],
        }
    )
    left = pa.concat_tables([query_table, exclusions], promote_options="default")
    strategy(top_k := TileTopK(left, pa.table(items | {"item_id": item_ids}), n))
    allowed = ~excluded & (scores > threshold)
    expected = {
        key: brute_force.select_top_n(item_ids[mask], row[mask], n)
        for key, row, mask in zip(query_ids, scores, allowed)
    }
    assert_rows_equal(
        pa.table(top_k.winners()),
        [(int(key), *entry) for key, entries in expected.items() for entry in entries],
    )


@settings(deadline=None, max_examples=40, database=None, derandomize=True)
@given(SEEDS, LENGTHS, st.integers(1, 30), st.sampled_from([1e-12, 1, 1e3]))
def test_leading_axes_search_matches_brute_force(seed, n, n_dims, scale):
    rng = np.random.default_rng(seed)
    # Integer values produce many ties, including duplicate and zero vectors.
    users, items = (
        np.rint(rng.normal(size=(count, n_dims)) * 2 / np.arange(1, n_dims + 1))
        for count in (20, 700)
    )
    users, offsets = scale * users, rng.integers(1, 5, len(users)).astype(float)
    inputs = {"vector": users.tolist(), "offset": offsets}, {"vector": items.tolist()}
    assert_exact_in_one_tile(
        search_by_leading_axes, *inputs, users @ items.T + offsets[:, None], n, -np.inf
    )


def assert_exact_on_impact_lists(
    queries: np.ndarray, items: np.ndarray, n: int, scales: np.ndarray | None
) -> None:
    """Assert that sparse search over the dense rows is exact: in one index shard with ``scales``, or by mass if None."""
    query_columns, item_columns = (
        {
            "terms": pa.array(map(np.flatnonzero, matrix), pa.list_(pa.int64())),
            "weights": pa.array(
                (row[row > 0] for row in matrix), pa.list_(pa.float64())
            ),
        }
        for matrix in (queries, items)
    )
    item_columns |= {
        "shard": [0] * len(items),
        "shards": [0 * np.flatnonzero(row) for row in items],
    }
    strategy = (
        search_longer_vectors
        if scales is None
        else partial(search_listed, scales=scales)
    )
    assert_exact_in_one_tile(
        strategy, query_columns, item_columns, queries @ items.T, n, 0.0
    )


def generate_sparse_rows(
    rng: np.random.Generator, n_rows: int, n_terms: int
) -> np.ndarray:
    return brute_force.unit_rows(
        rng.poisson(1.5 / np.arange(1, n_terms + 1), (n_rows, n_terms))
    )


@settings(deadline=None, max_examples=40, database=None, derandomize=True)
@given(SEEDS, LENGTHS, st.integers(1, 60), st.booleans())
def test_impact_ordered_search_matches_brute_force(seed, n, n_terms, by_mass):
    rng = np.random.default_rng(seed)
    search_args = *(generate_sparse_rows(rng, count, n_terms) for count in (20, 500)), n
    scales = None if by_mass else rng.uniform(1, 9, n_terms)
    assert_exact_on_impact_lists(*search_args, scales)
    with patch.multiple(impacts, **ALL_LISTS_BUSY):
        assert_exact_on_impact_lists(*search_args, scales)


@pytest.mark.parametrize("scales", [None, np.ones(30)])
def test_prefilter_is_exact_for_scores_indistinguishable_in_float32(scales):
    rng = np.random.default_rng(0)
    queries = rng.random((20, 30))
    items = rng.random(30) + 1e-7 * rng.random((600, 30))
    with patch.multiple(impacts, **ALL_LISTS_BUSY):
        assert_exact_on_impact_lists(
            *map(brute_force.unit_rows, (queries, items)), 5, scales
        )


def test_prefiltering_shared_posting_lists_reduces_candidate_pairs():
    rng = np.random.default_rng(0)
    pair_counts = []
    original_products = impacts.SparseVectors.products
    search_args = (
        generate_sparse_rows(rng, 300, 60),
        generate_sparse_rows(rng, 6000, 60),
        3,
        np.ones(60),
    )
    for pair_threshold in (impacts.BUSY_PAIRS, np.inf):
        patcher = patch.object(
            impacts.SparseVectors,
            "products",
            autospec=True,
            side_effect=original_products,
        )
        with patch.object(impacts, "BUSY_PAIRS", pair_threshold), patcher as spy:
            assert_exact_on_impact_lists(*search_args)
        pair_counts.append(sum(len(call.args[1]) for call in spy.call_args_list))
    assert pair_counts[0] < pair_counts[1] / 4


def test_factor_search_prunes_most_pairs(spark, work, folder_of):
    tables = (
        pq.read_table(f"{folder_of('sf0.1')}/{name}_factors.parquet")
        for name in ("user", "movie")
    )
    users, movies = (
        table.rename_columns([key, "vector"])
        for table, key in zip(tables, ("query_id", "item_id"))
    )
    queries = spark.createDataFrame(users).selectExpr("*", "3D AS offset")
    actual = top_n_by_inner_product(
        queries, spark.createDataFrame(movies), 10
    ).toArrow()
    assert work()["pairs_scored"] < 0.1 * len(users) * len(movies)

    vectors = np.stack(movies["vector"].to_numpy())
    ids = movies["item_id"].to_numpy()
    expected = {
        row["query_id"]: brute_force.select_top_n(ids, 3 + vectors @ row["vector"], 10)
        for row in users[::9].to_pylist()
    }
    assert_rows_equal(
        actual.filter(np.isin(actual["query_id"], list(expected))),
        brute_force.to_ranked_rows(expected),
    )


def test_content_searches_prune_most_pairs(spark, work, folder_of):
    folder = folder_of("sf0.1")
    ratings, movies, viewers = (
        read_table(spark, folder, name) for name in ("ratings", "movies", "viewers")
    )
    model = ContentModel(stop_words=read_stop_words(spark, folder)).fit(ratings, movies)
    searches = {
        model.recommend: 0.2,
        model.audiences_of_unrated: 0.4,
        lambda _: model.similar_movies(): 0.07,
    }
    for search, max_fraction in searches.items():
        search(viewers).toArrow()
        counters = work()
        assert 0 < counters["pairs_scored"] < max_fraction * counters["pairs_met"]


@pytest.mark.parametrize("tile_side", [16_384, 30])
def test_audiences_match_brute_force(spark, task_sizes, tile_side):
    task_sizes(tile_side=tile_side)
    ratings = spark.createDataFrame(samples.ratings())
    movies = spark.createDataFrame(samples.movies())
    audiences = (
        ContentModel(stop_words=samples.STOP_WORDS)
        .fit(ratings, movies)
        .audiences_of_unrated(ratings, 9)
    )

    rows = brute_force.valid(samples.ratings())
    catalogue = brute_force.DenseCatalogue(samples.movies(), samples.STOP_WORDS)
    profiles = (
        rows[rows.rating >= 4]
        .groupby("user_id")
        .item_id.apply(lambda liked: catalogue.vectors_of(liked).sum(0))
    )
    unrated = catalogue.ids.difference(rows.item_id)
    scores = (
        5 * catalogue.vectors_of(unrated) @ brute_force.unit_rows(np.stack(profiles)).T
    )
    expected = {
        item: brute_force.select_top_n(profiles.index[row > 0], row[row > 0], 9)
        for item, row in zip(unrated, scores)
    }
    assert_rows_equal(audiences, brute_force.to_ranked_rows(expected))


def test_saved_index_is_reused_with_partition_pruning(
    spark, tmp_path, task_sizes, monkeypatch
):
    task_sizes(tile_entries=1000)
    titles = [
        " ".join(map("word{}".format, words))
        for words in np.random.default_rng(0).integers(0, 99, (600, 3))
    ]
    rows = samples.table(
        "item_id title genres release_year",
        [(*movie, "Drama") for movie in enumerate(titles)],
    )
    movies = spark.createDataFrame(rows)
    catalogue = brute_force.DenseCatalogue(rows, [])
    fitted = ContentModel(stop_words=[]).fit(
        create_ratings_df(spark, [(1, 6, 5.0)]), movies
    )
    monkeypatch.delattr(TermShards, "build")
    save_model(fitted, str(tmp_path))
    n_shards = len(list(tmp_path.glob("*/postings/shard=*")))
    for model, item in ((fitted, 10), (load_model(spark, str(tmp_path)), 12)):
        similar = model.similar_movies(create_df(spark, "item_id", [(item,)]), 3)
        assert_rows_equal(
            similar.collect(),
            brute_force.to_ranked_rows({item: catalogue.similar(3)[item]}),
        )
        assert 0 < count_partitions_read(similar) < n_shards / 5


def test_index_expands_when_user_has_seen_all_indexed_duplicates(spark):
    index = TextIndex.of(
        create_df(spark, "item_id genres", [(item, "Drama") for item in range(900)]), []
    )
    assert content.similar_items(index, 2).where("item_id > 2").isEmpty()
    assert index.by_term.shards().postings.count() < 300
    ratings = create_ratings_df(spark, [(1, item, 5.0) for item in range(500)])
    recommendations = ContentModel().fit(ratings, index).recommend(ratings, 2)
    assert_rows_equal(
        recommendations, [(1, 1, 500, 5.0, "profile"), (1, 2, 501, 5.0, "profile")]
    )
