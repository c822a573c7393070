"""Tests for ingesting feed files and merging batches into stored tables."""

import pytest

from matinee.plans.from_files import load_input_data
from matinee.plans.ingest import ingest, read_ingested, validate_feed_files
from matinee.plans.maintenance import CatalogueStore, RatingCellStore
from matinee.sources import feeds, versions
from tests import deliveries
from tests.comparing import assert_rows_equal
from tests.samples import create_df, create_ratings_df


@pytest.fixture(scope="module")
def delivery(tmp_path_factory):
    return deliveries.write_feed_files(tmp_path_factory.mktemp("delivery"))


def test_ingest_loads_or_quarantines_each_line_and_is_idempotent(
    spark, delivery, tmp_path
):
    for _ in range(2):
        ingest(spark, delivery, feeds.RATINGS, str(tmp_path))
    assert_rows_equal(
        read_ingested(spark, str(tmp_path)),
        [*[(1, 10, 4.0, 100)] * 2, (2, 11, 3.5, None), (9, 99, 5.0, 7)],
    )
    expected_rejected = [
        ("b.txt", line, reason)
        for line, reason in deliveries.INVALID_RATING_LINES.items()
    ]
    assert_rows_equal(
        read_ingested(spark, str(tmp_path), "quarantine"), expected_rejected
    )


def test_ingest_preserves_text_fields(spark, delivery, tmp_path):
    movies_df = ingest(spark, delivery, feeds.MOVIES, f"{tmp_path}/movies").select(
        "item_id", "title", "url", "genres"
    )
    assert_rows_equal(
        movies_df,
        [
            (10, '"Été" ', None, "0|18"),
            (11, "First", None, "1"),
            (11, "Second", None, ""),
        ],
    )
    viewers_df = ingest(spark, delivery, feeds.VIEWERS, f"{tmp_path}/viewers")
    assert_rows_equal(
        viewers_df, [(1, 24, "M", "writer", "00123"), (2, None, "f", " ", "K1A")]
    )


def test_single_file_feed_is_read_and_missing_feed_raises(spark, tmp_path):
    deliveries.write_lines(tmp_path / "u.data", deliveries.VALID_RATING_LINES)
    assert feeds.read_lines(spark, str(tmp_path), feeds.RATINGS).count() == 4
    with pytest.raises(FileNotFoundError, match="movies"):
        load_input_data(spark, str(tmp_path))


def test_load_input_data_keeps_first_record_of_duplicate_movie(spark, delivery):
    _, catalogue_df, counts = load_input_data(spark, delivery)
    assert counts == {
        "n_ratings": 4,
        "n_movies": 2,
        "n_viewers": 2,
        "n_rejected_lines": 8,
    }
    assert_rows_equal(catalogue_df.where("item_id = 11"), [(11, "First", "1")])


def test_validation_counts_lines_and_unknown_ids(spark, delivery):
    report_df = validate_feed_files(
        {
            name: feeds.read_lines(spark, delivery, feed)
            for name, feed in feeds.FEEDS.items()
        }
    )
    assert_rows_equal(
        report_df,
        [
            ("ratings", "a.txt", 6, 2, 0, 0, 4, 1, 1),
            ("ratings", "b.txt", 6, 0, 1, 5, 0, 0, 0),
            ("movies", "a.txt", 2, 0, 1, 0, 1, 0, 0),
            ("movies", "b.txt", 2, 0, 0, 0, 2, 0, 0),
            ("viewers", "a.txt", 3, 0, 0, 1, 2, 0, 0),
        ],
    )


def test_catalogue_upsert_is_atomic_and_preserves_credits(
    spark, delivery, tmp_path, stopped
):
    existing_rows = [
        (10, "Old", "War", 1950, "Ann", None, "A plot"),
        (20, "Other", None, None, None, "Bo", None),
    ]
    store = CatalogueStore(spark, str(tmp_path))
    lines_df = feeds.read_lines(spark, delivery, feeds.MOVIES)
    store.table.replace(
        create_df(
            spark,
            "item_id title genres release_year director cast_names plot",
            existing_rows,
        )
    )
    stopped(store.merge, lines_df, "monday")
    assert_rows_equal(store.table.read(), existing_rows)

    for _ in range(2):
        store.merge(lines_df, "monday")
    updated_row = (
        10,
        '"Été" ',
        "Drama|Western",
        1994,
        "Ann",
        None,
        "A plot",
        "updated",
    )
    inserted_row = (11, "Second", "", None, None, None, None, "inserted")
    assert_rows_equal(
        store.table.after("monday"),
        [updated_row, inserted_row, (*existing_rows[1], "kept")],
    )
    assert store.quarantine.read().count() == 1


def test_rating_batches_are_merged_exactly_once_across_failures_and_compaction(
    spark, tmp_path, stopped, monkeypatch
):
    monkeypatch.setattr(versions, "COMPACT_AFTER", 1)
    store = RatingCellStore(spark, str(tmp_path))
    batch_df = create_ratings_df(spark, [(1, 1, 2.0, 5), (3, 1, 1.0), (3, 1, 0.0)])
    assert store.read().isEmpty()
    store.merge(
        create_ratings_df(spark, [(1, 1, 5.0, 9), (1, 1, 5.0, 9), (2, 1, 3.0)]),
        "history",
    )
    stopped(store.merge, batch_df, "2024/01_a")
    for _ in range(2):
        store.merge(batch_df, "2024/01_a")
    expected = [
        (1, 1, 4.0, 3, 9, "updated"),
        (2, 1, 3.0, 1, None, "kept"),
        (3, 1, 1.0, 1, None, "inserted"),
    ]
    assert_rows_equal(store.read(after="2024/01_a"), expected)
    assert store.table.versions()[-1].kind == versions.WHOLE
    assert_rows_equal(store.read(), [row[:-1] for row in expected])
