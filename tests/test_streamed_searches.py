"""Test that top-n searches over streamed movies are exact and do not replicate queries across buckets."""

import numpy as np
import pytest

from matinee import ContentModel
from matinee.operators import retrieval
from matinee.operators.factor_search import top_n_by_inner_product
from tests import brute_force, samples
from tests.comparing import assert_rows_equal
from tests.samples import create_df


@pytest.mark.parametrize("stripe_parts", [128, 2])
def test_factor_search_does_not_replicate_queries(
    spark, task_sizes, monkeypatch, stripe_parts
):
    task_sizes(routed_products=0, tile_side=20)
    monkeypatch.delattr(retrieval, "_search")
    monkeypatch.setattr(retrieval, "STRIPE_PARTS", stripe_parts)
    rng = np.random.default_rng(0)
    # Integer values produce many ties, including duplicate and zero vectors.
    users, items = (np.rint(rng.normal(size=(count, 3))) for count in (60, 400))
    queries = create_df(spark, "user_id factors", list(enumerate(users.tolist()))).toDF(
        "query_id", "vector"
    )
    movies = create_df(spark, "item_id factors", list(enumerate(items.tolist()))).toDF(
        "item_id", "vector"
    )
    allowed = rng.random((60, 400)) > 0.2
    exclusions = create_df(
        spark, "user_id item_id", list(map(tuple, np.argwhere(~allowed).tolist()))
    )
    queries = queries.selectExpr("*", "3D AS offset", "int(1 + query_id % 7) AS depth")
    actual = top_n_by_inner_product(
        queries, movies, 7, exclusions.toDF("query_id", "item_id")
    ).where("rank <= 1 + query_id % 7")
    scores = enumerate(zip(3 + users @ items.T, allowed))
    expected = {
        key: brute_force.select_top_n(np.flatnonzero(mask), row[mask], 1 + key % 7)
        for key, (row, mask) in scores
    }
    assert_rows_equal(actual, brute_force.to_ranked_rows(expected))


@pytest.mark.parametrize("search", ["lists", "similar", "audiences"])
def test_content_searches_route_each_query_to_at_most_one_bucket(
    spark, task_sizes, monkeypatch, search
):
    task_sizes(tile_entries=1000, tile_side=16)
    ratings = spark.createDataFrame(samples.ratings())
    movies = spark.createDataFrame(samples.movies())
    model = ContentModel(stop_words=samples.STOP_WORDS).fit(ratings, movies)
    run_search = {
        "lists": lambda: model.recommend(ratings, 6),
        "similar": model.similar_movies,
        "audiences": lambda: model.audiences_of_unrated(ratings, 9),
    }[search]
    expected = run_search().collect()
    routed_probes = []
    original_search = retrieval._search
    task_sizes(routed_products=0)
    monkeypatch.setattr(retrieval, "ROUTED_COPIES", 0, raising=False)
    monkeypatch.setattr(
        retrieval,
        "_search",
        lambda probes, *args: routed_probes.append(probes)
        or original_search(probes, *args),
    )
    assert_rows_equal(run_search(), expected)
    query_ids = [
        row.query_id
        for probes in routed_probes
        for row in probes.select("query_id").collect()
    ]
    assert 0 < len(query_ids) == len(set(query_ids))
