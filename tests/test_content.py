"""Tests for text features, movie similarity and profile-based recommendations."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from matinee import ContentModel, TextIndex
from matinee.functions.text import content_text, genre_list, title_year
from matinee.operators import content
from matinee.operators.popularity import recommend_top_rated_items
from matinee.operators.text import with_keywords
from tests import brute_force, samples
from tests.comparing import assert_rows_equal
from tests.samples import create_df, create_ratings_df

FIVE_MOVIES = [
    (1, "Action Movie", "Action"),
    (2, "Comedy Movie", "Comedy"),
    (3, "Action Comedy", "Action|Comedy"),
    (4, "Drama", "Drama"),
    (5, "Action Drama", "Action|Drama"),
]


@pytest.fixture(scope="module")
def model(spark):
    unfitted = ContentModel(max_terms=60, stop_words=samples.STOP_WORDS)
    return unfitted.fit(
        spark.createDataFrame(samples.ratings()),
        spark.createDataFrame(samples.movies()),
    )


@pytest.fixture(scope="module")
def catalogue():
    return brute_force.DenseCatalogue(
        samples.movies(), samples.STOP_WORDS, max_terms=60
    )


def apply_to_texts(spark, function, texts) -> dict:
    return dict(
        create_df(spark, "text", [(text,) for text in texts])
        .select("text", function("text"))
        .collect()
    )


def test_title_year_extracts_first_four_digit_number_in_parentheses(spark):
    expected = {"A (1984) (2011)": 1984, "(0001)": 1} | dict.fromkeys(
        ["( 1995 )", "(1994-1997)", "1999", "(١٩٩٥)", None]
    )
    assert apply_to_texts(spark, title_year, expected) == expected


def test_genres_are_split_trimmed_and_lowercased(spark):
    expected = {
        "Sci-Fi| Film Noir\t;;ÉTÉ,sci-fi": ["sci-fi", "film noir", "été", "sci-fi"],
        " | ": [],
        None: [],
    }
    assert apply_to_texts(spark, genre_list, expected) == expected


def test_content_text_skips_nulls_and_missing_columns(spark):
    movies = create_df(
        spark, "genres release_year", [("War|Drama", 1999), ("", 2000), (None, None)]
    )
    assert_rows_equal(
        movies.select(content_text(movies.columns)),
        [("War Drama year_1999",), (" year_2000",), ("",)],
    )


def test_keywords_use_full_text_and_form_bigrams_across_stop_words(spark):
    long_plot = (
        " ".join(f"w{number}" for number in range(5000)) + " zebra. Zebra of the\nZEBRA"
    )
    plots = create_df(
        spark, "item_id plot", [(1, long_plot), (2, "the of a"), (3, None), (4, "Été")]
    )
    keywords = with_keywords(plots, "plot", samples.STOP_WORDS, top_k=3).drop("plot")
    assert_rows_equal(
        keywords, [(1, ["w0", "zebra", "zebra zebra"]), (2, []), (3, []), (4, ["été"])]
    )


@pytest.mark.parametrize("tile_side", [16_384, 12])
def test_similar_movies_are_independent_of_tile_size(
    model, catalogue, task_sizes, tile_side
):
    task_sizes(tile_side=tile_side, tile_entries=10 * tile_side)
    assert_rows_equal(
        model.similar_movies(n=6), brute_force.to_ranked_rows(catalogue.similar(6))
    )


@pytest.mark.parametrize(("tile_side", "exclude_seen"), [(16_384, False), (40, True)])
def test_recommends_from_profiles_with_top_rated_fallback(
    spark, model, catalogue, task_sizes, tile_side, exclude_seen
):
    task_sizes(tile_side=tile_side, tile_entries=10 * tile_side)
    dense = brute_force.DenseRatingMatrix(brute_force.valid(samples.ratings()))
    users = [*dense.users, samples.NEWCOMER]
    recommendations = model.recommend(
        create_df(spark, "user_id", [(user,) for user in users]), 8, exclude_seen
    ).toArrow()
    assert set(recommendations["source"].to_pylist()) == {"profile", "top_rated"}
    expected = brute_force.to_ranked_rows(
        dense.content_lists(catalogue, users, 8, exclude_seen)
    )
    assert_rows_equal(recommendations.drop_columns("source"), expected)


def test_top_rated_recommendations_match_when_ranking_exceeds_broadcast_limit(
    spark, model, task_sizes
):
    users = create_df(
        spark, "user_id", [(samples.HEAVY_USER,), (3,), (samples.NEWCOMER,)]
    )
    expected = recommend_top_rated_items(users, model.matrix).toArrow()
    task_sizes(broadcast_rows=0)
    assert_rows_equal(recommend_top_rated_items(users, model.matrix), expected)


def test_approximate_search_prunes_most_pairs_with_high_recall(spark, work):
    rng = np.random.default_rng(0)
    titles = [
        " ".join(f"word{number}" for number in rng.integers(0, 300, 3))
        for _ in range(3000)
    ]
    rows = [
        (item, title, samples.GENRES[item % 2]) for item, title in enumerate(titles)
    ]
    movies = samples.table("item_id title genres release_year", rows)
    actual = content.approximate_similar_items(
        TextIndex.of(spark.createDataFrame(movies), [])
    ).toPandas()
    top_10_cutoffs = {
        item: entries[-1][1]
        for item, entries in brute_force.DenseCatalogue(movies, []).similar(10).items()
    }
    assert (
        actual.similarity >= actual.query_item_id.map(top_10_cutoffs) - 1e-9
    ).sum() >= 0.93 * 10 * len(rows)
    assert work()["pairs_scored"] < 0.1 * len(rows) ** 2


def test_profile_recommendations_prune_most_pairs_and_remain_exact(
    spark, task_sizes, work
):
    task_sizes(tile_entries=20_000)
    rng = np.random.default_rng(0)
    titles = [
        " ".join(f"word{number}" for number in rng.integers(0, 300, 3))
        for _ in range(2000)
    ]
    # A third of the movies have identical vectors, and the last user has rated the first 40 of them.
    rows = [
        (item, title, samples.GENRES[item % 2 if title else 0])
        for item, title in enumerate(titles + [""] * 1000)
    ]
    positive_ratings = [
        (user, int(item), 5.0)
        for user in range(200)
        for item in rng.integers(0, 2000, 4)
    ]
    movies = samples.table("item_id title genres release_year", rows)
    ratings = samples.create_ratings_table(
        positive_ratings + [(200, item, 5.0) for item in range(2000, 2040)]
    )
    model = ContentModel(stop_words=[]).fit(
        spark.createDataFrame(ratings), spark.createDataFrame(movies)
    )

    dense = brute_force.DenseRatingMatrix(brute_force.valid(ratings))
    users = list(range(201))
    expected = brute_force.to_ranked_rows(
        dense.content_lists(brute_force.DenseCatalogue(movies, []), users, 10, True)
    )
    assert_rows_equal(
        model.recommend(spark.range(len(users)).toDF("user_id")).drop("source"),
        expected,
    )
    assert 0 < work()["pairs_scored"] < 0.15 * len(users) * len(rows)


def test_worked_example(spark):
    movies = create_df(spark, "item_id title genres", FIVE_MOVIES)
    ratings = create_ratings_df(
        spark, [(1, 1, 5.0), (1, 3, 4.0), (2, 2, 5.0), (2, 4, 3.0), (3, 1, 1.0)]
    )
    model = ContentModel().fit(ratings, movies)
    assert model.text_index.vocabulary.count() == 13
    assert_rows_equal(
        model.profiles().select("user_id", "n_liked").distinct(), [(1, 2), (2, 1)]
    )

    expected = {
        1: [(2, 1.580243), (5, 1.465399), (4, 0.0)],
        2: [(3, 1.852571), (1, 0.673429), (5, 0.0)],
    }
    assert_rows_equal(
        model.recommend(ratings).drop("source"),
        brute_force.to_ranked_rows(expected),
        1e-6,
    )
    query_items = create_df(spark, "item_id", [(1,), (1,), (77,), (None,)])
    assert_rows_equal(
        model.more_like_this(query_items, 2),
        [(1, 1, 3, 5 * 0.277581), (1, 2, 5, 5 * 0.277581)],
        1e-5,
    )

    pairs = create_df(spark, "page_item_id item_id", [(1, 2), (1, 4), (4, 4), (1, 77)])
    similarities = content.with_pair_similarity(
        pairs, model.text_index, "page_item_id", "item_id"
    )
    assert_rows_equal(
        similarities, [(1, 2, 0.134686), (1, 4, 0.0), (4, 4, 1.0), (1, 77, None)], 1e-6
    )


def test_movie_details_use_placeholders_when_text_columns_are_missing(spark):
    movies = create_df(spark, "item_id", [(1,), (2,)])
    similar = content.with_movie_details(
        content.similar_items(TextIndex.of(movies, [])), movies
    )
    assert_rows_equal(
        similar, [(1, 1, 2, 0.0, "Movie_2", ""), (2, 1, 1, 0.0, "Movie_1", "")]
    )


def test_recommends_random_movies_without_ratings(spark):
    model = ContentModel().fit(
        None, create_df(spark, "item_id title genres", FIVE_MOVIES)
    )
    users = spark.range(2000).toDF("user_id")
    users_per_movie = (
        model.recommend(users, n=2).groupBy("item_id").agg(F.count_distinct("user_id"))
    )
    assert dict(users_per_movie.collect()) == dict.fromkeys(
        range(1, 6), pytest.approx(800, rel=0.1)
    )
    assert (
        model.recommend(users, n=9).select("user_id", "item_id").distinct().count()
        == 2000 * 5
    )
