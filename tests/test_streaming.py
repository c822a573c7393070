"""Test exactly-once processing when a stream fails after writing a batch but before Spark commits it."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from matinee import FactorModel, TextIndex
from matinee.operators.content import count_likes
from matinee.sources.feeds import stream_lines
from matinee.sources.tables import stream_table
from matinee.streaming.job import StreamJob
from matinee.streaming.ratings import (
    WEEK_SECONDS,
    RatingIngestionJob,
    RatingStatisticsJob,
    UserProfilesJob,
    WeeklyTopMoviesJob,
)
from matinee.streaming.serving import ErrorMonitor, RequestServer
from tests import deliveries, samples
from tests.comparing import assert_rows_equal
from tests.samples import create_df, create_ratings_df, create_ratings_table

# The second batch has a duplicate user-item pair, a late row, a null timestamp and an invalid rating.
BATCHES = [
    create_ratings_table([(1, 1, 5.0, 10), (2, 2, 4.0, 10), (1, 2, 2.0, WEEK_SECONDS)]),
    create_ratings_table([(1, 1, 1.0, 20), (3, 2, 4.0, None), (3, 1, 9.0, 10)]),
]


@pytest.fixture
def arriving(spark, tmp_path):
    def create_stream(tables, name="ratings"):
        Path(tmp_path, "input").mkdir()
        for index, table in enumerate(tables):
            pq.write_table(table, f"{tmp_path}/input/{index}.parquet")
        return stream_table(spark, f"{tmp_path}/input", name, files_per_batch=1)

    return create_stream


@pytest.fixture
def drain_with_a_stop(monkeypatch):
    def run_with_restart(job: StreamJob, stream):
        original_apply = job.apply

        def apply_and_fail(batch_df, batch_id):
            original_apply(batch_df, batch_id)
            raise RuntimeError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped by the test"
        ):
            patch.setattr(job, "apply", apply_and_fail)
            job.drain(stream)
        return job.drain(stream)

    return run_with_restart


@pytest.fixture(scope="module")
def model(spark):
    users = create_df(spark, "user_id factors", [(1, [1.0])])
    items = create_df(spark, "item_id factors", [(1, [1.0]), (3, [0.5])])
    return FactorModel.from_vectors(
        create_ratings_df(spark, [(1, 1, 3.0), (2, 1, 5.0)]), users, items, n_factors=1
    )


def test_rating_file_ingestion(spark, tmp_path, drain_with_a_stop):
    deliveries.write_feed_files(tmp_path)
    deliveries.write_lines(tmp_path / "ratings/c.txt", ["1\t10\t1\t50"])
    job = RatingIngestionJob(spark, f"{tmp_path}/output")
    ratings = drain_with_a_stop(
        job, stream_lines(spark, f"{tmp_path}/ratings", files_per_batch=1)
    )
    assert_rows_equal(
        ratings, [(1, 10, 3.0, 3, 100), (2, 11, 3.5, 1, None), (9, 99, 5.0, 1, 7)]
    )
    assert_rows_equal(
        job.quarantine.read(),
        [("b.txt", *rejected) for rejected in deliveries.INVALID_RATING_LINES.items()],
    )


def test_rating_statistics(spark, tmp_path, arriving, drain_with_a_stop):
    statistics = drain_with_a_stop(
        RatingStatisticsJob(spark, f"{tmp_path}/output"), arriving(BATCHES)
    )
    user_stats = [
        ("user", 1, 3, 8 / 3, (13 / 3) ** 0.5),
        ("user", 2, 1, 4.0, None),
        ("user", 3, 1, 4.0, None),
    ]
    item_stats = [("item", 1, 2, 3.0, 8**0.5), ("item", 2, 3, 10 / 3, (4 / 3) ** 0.5)]
    assert_rows_equal(
        statistics, [*user_stats, *item_stats, ("global", 0, 5, 3.2, 2.7**0.5)]
    )


def test_late_ratings_update_weekly_top_movies(
    spark, tmp_path, arriving, drain_with_a_stop
):
    top_movies = drain_with_a_stop(
        WeeklyTopMoviesJob(spark, f"{tmp_path}/output"), arriving(BATCHES)
    )
    assert_rows_equal(
        top_movies, [(0, 1, 2, 2.0, 1), (0, 2, 1, 1.5, 1), (WEEK_SECONDS, 1, 2, 2.0, 1)]
    )


def test_user_profiles(spark, tmp_path, arriving, drain_with_a_stop):
    index = TextIndex.of(
        create_df(spark, "item_id genres", [(1, "War"), (2, "Music"), (3, None)]), []
    )
    job = UserProfilesJob(spark, f"{tmp_path}/output", index)
    for _ in range(2):
        job.begin_with(
            count_likes(
                create_ratings_df(
                    spark, [(1, 1, 4.0), (1, 3, 5.0), (4, 2, 5.0), (4, 77, 5.0)]
                )
            )
        )
    music_profiles = [(user, "music", 1.0, 1) for user in (2, 3, 4)]
    assert_rows_equal(
        drain_with_a_stop(job, arriving(BATCHES)),
        [(1, "war", 2 / 3, 3), *music_profiles],
    )


def test_daily_error_metrics(spark, tmp_path, arriving, drain_with_a_stop, model):
    errors = drain_with_a_stop(
        ErrorMonitor(spark, f"{tmp_path}/output", model.predictor), arriving(BATCHES)
    )
    assert_rows_equal(
        errors, [(0, 3, 1, (10 / 3) ** 0.5, 4 / 3), (WEEK_SECONDS, 1, 1, 1.0, 1.0)]
    )


def test_requests_are_served_once_with_per_request_options(
    spark, tmp_path, arriving, drain_with_a_stop, model
):
    first_batch = [
        (1, 1, None, None),
        (1, 1, None, None),
        (2, 1, 1, False),
        (3, 1, 0, True),
    ]
    second_batch = [(1, 1, None, None), (4, None, 500, None), (5, 2, 2, True)]
    batches = [
        samples.table("request_id user_id list_size exclude_seen", rows)
        for rows in (first_batch, second_batch)
    ]
    responses = drain_with_a_stop(
        RequestServer(spark, f"{tmp_path}/output", model),
        arriving(batches, "rec_requests"),
    )
    popular = [(4, 1, None, 1, 4.0, "popular"), (5, 1, 2, 1, 4.0, "popular")]
    assert_rows_equal(
        responses, [(1, 1, 1, 3, 3.5, "model"), (2, 1, 1, 1, 4.0, "model"), *popular]
    )


def test_rejects_missing_or_mismatched_checkpoint(spark, tmp_path, arriving):
    stream = arriving(BATCHES[:1])
    RatingStatisticsJob(spark, f"{tmp_path}/job").drain(stream)
    shutil.copytree(
        tmp_path / "job", tmp_path / "copy", ignore=shutil.ignore_patterns("progress")
    )
    with pytest.raises(ValueError, match="do not belong"):
        RatingStatisticsJob(spark, f"{tmp_path}/copy").drain(stream)
    deliveries.write_lines(
        tmp_path / "copy/progress/metadata", ['{"id": "another-query"}']
    )
    with pytest.raises(ValueError, match="do not belong"):
        RatingStatisticsJob(spark, f"{tmp_path}/copy").drain(stream)
