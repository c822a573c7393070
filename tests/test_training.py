"""Tests for saving and loading trained models, including models fitted without ratings."""

import csv
import json
from pathlib import Path

import pytest

from matinee import ContentModel, NeighborModel, load_model, save_model
from matinee.models import load_metrics
from matinee.plans.evaluation import Holdout, evaluate
from tests import samples
from tests.comparing import assert_rows_equal


@pytest.fixture(scope="module")
def ratings(spark):
    return spark.createDataFrame(samples.ratings())


@pytest.fixture(scope="module")
def movies(spark):
    return spark.createDataFrame(samples.movies())


def test_neighbor_model_round_trips_across_task_sizes(
    spark, ratings, tmp_path, task_sizes
):
    task_sizes(list_piece=8)
    model = NeighborModel(k_neighbors=3).fit(ratings)
    save_model(model, str(tmp_path), {"note": "first"})
    expected = model.predict(ratings).toArrow()
    task_sizes(list_piece=2048)
    assert_rows_equal(load_model(spark, str(tmp_path)).predict(ratings), expected)
    assert load_metrics(spark, str(tmp_path)) == {"note": "first"}


def test_model_without_ratings_round_trips(spark, ratings, movies, tmp_path):
    model = ContentModel(stop_words={"the"}, seed=3).fit(None, movies)
    save_model(model, str(tmp_path))
    assert_rows_equal(
        load_model(spark, str(tmp_path)).recommend(ratings, 2),
        model.recommend(ratings, 2),
    )
