"""Test that synthetic tables have the expected ids, value ranges and skew."""

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from matinee.queries import inputs
from matinee.sources import synthetic
from matinee.sources.tables import read_table
from tests import brute_force
from tests.comparing import assert_rows_equal


@pytest.fixture(scope="module")
def history(sample_folder):
    return brute_force.valid(pq.read_table(f"{sample_folder}/ratings.parquet"))


def test_generates_one_movie_per_rated_item(spark, sample_folder, history):
    movies = synthetic.generate_movies(
        inputs.read_rating_history(spark, sample_folder)
    ).toPandas()
    assert sorted(movies.item_id) == sorted(history.item_id.unique())
    assert (movies.title == "Movie_" + movies.item_id.astype(str)).all()
    assert movies.release_year.between(1970, 2023).all()
    genres = movies.genres.str.split("|")
    assert (
        set(genres.map(len)) == {1, 2, 3}
        and (genres.map(len) == genres.map(set).map(len)).all()
    )
    assert set(genres.explode()) == set(synthetic.GENRES)


def test_generates_one_viewer_per_user_with_ratings(spark, sample_folder, history):
    viewers = synthetic.generate_viewers(
        inputs.read_rating_history(spark, sample_folder)
    ).toPandas()
    assert sorted(viewers.user_id) == sorted(history.user_id.unique())
    assert viewers.age.between(18, 69).all()
    assert set(viewers.gender) == {"M", "F"} and set(viewers.occupation) == set(
        synthetic.OCCUPATIONS
    )


def test_generates_requested_rating_count_with_valid_foreign_keys(
    spark, sample_folder, history
):
    viewers, movies = (
        read_table(spark, sample_folder, name) for name in ("viewers", "movies")
    )
    ratings = synthetic.generate_ratings(
        viewers, movies, inputs.read_rating_history(spark, sample_folder).count()
    ).toPandas()
    assert len(ratings) == len(history)
    assert ratings.user_id.isin(
        pd.read_parquet(f"{sample_folder}/viewers.parquet").user_id
    ).all()
    assert ratings.item_id.isin(
        pd.read_parquet(f"{sample_folder}/movies.parquet").item_id
    ).all()


def test_ratings_have_expected_distribution_and_skew(spark):
    ratings = synthetic.generate_tables(spark, n_ratings=40_000)["ratings"].toPandas()
    rng = np.random.default_rng(0)
    reference = (
        (rng.choice([3, 4, 5], 10**6, p=[0.3, 0.5, 0.2]) + rng.normal(0, 0.5, 10**6))
        .clip(1, 5)
        .round()
    )
    for stars in range(1, 6):
        assert (ratings.rating == stars).mean() == pytest.approx(
            (reference == stars).mean(), abs=0.01
        )
    assert ratings.user_id.value_counts(normalize=True).iloc[0] > 0.3
    assert ratings.item_id.value_counts(normalize=True).iloc[:50].sum() > 0.5
    assert ratings.rated_at.between(880_000_000, 893_000_000).all()


def test_tables_depend_on_seed_but_not_on_partitioning(spark, task_sizes):
    def generate(seed: int):
        return synthetic.generate_tables(spark, 20, 30, 500, seed)["ratings"].toArrow()

    baseline = generate(1)
    task_sizes(hot_key_rows=5, broadcast_rows=0)
    assert_rows_equal(generate(1), baseline)
    assert set(generate(2)["rated_at"].to_pylist()) != set(
        baseline["rated_at"].to_pylist()
    )
