"""Tests that incremental merges reuse the stored term index and match a full recomputation."""

import numpy as np
import pytest

from matinee import TextIndex
from matinee.operators import content
from matinee.operators.term_index import TermShards
from matinee.operators.term_segments import SegmentedIndex
from matinee.plans.refresh import SimilarMoviesStore
from matinee.sources import feeds
from matinee.sources.versions import CHANGES, WHOLE
from tests import brute_force
from tests.comparing import assert_rows_equal
from tests.samples import create_df


def generate_titles(seed: int, count: int) -> list[str]:
    """Generate random three-word titles."""
    return [
        " ".join(map("word{}".format, word_ids))
        for word_ids in np.random.default_rng(seed).integers(0, 60, (count, 3))
    ]


def create_movie_feed(spark, titles_by_id: dict[int, str]):
    """Create a synthetic movie feed with the given IDs and titles."""
    genre_flags = "|".join("0" for _ in feeds.GENRE_NAMES)
    rows = [
        (item_id, "movies", "a.txt", f"{item_id}|{title}||||{genre_flags}".encode())
        for item_id, title in titles_by_id.items()
    ]
    raw_df = spark.createDataFrame(
        rows, "line_id long, feed string, file_name string, line_bytes binary"
    )
    return feeds.select_feed_lines(raw_df, feeds.MOVIES)


def brute_force_neighbors(vectors_df, n: int) -> list[tuple]:
    vectors_pdf = vectors_df.toPandas()
    dense = np.zeros((len(vectors_pdf), 1000))
    ids = vectors_pdf.item_id.to_numpy()
    for vector, terms, weights in zip(dense, vectors_pdf.terms, vectors_pdf.weights):
        vector[terms] = weights
    similarities = zip(ids.tolist(), dense @ dense.T)
    return brute_force.to_ranked_rows(
        {
            item_id: brute_force.select_top_n(
                ids[ids != item_id], scores[ids != item_id], n
            )
            for item_id, scores in similarities
        }
    )


@pytest.fixture
def indexed(monkeypatch) -> list[int]:
    """Record the number of movies passed to each ``TermShards.build`` call."""
    index_sizes, original_build = [], TermShards.build
    monkeypatch.setattr(
        TermShards,
        "build",
        lambda df, copies: index_sizes.append(df.count()) or original_build(df, copies),
    )
    return index_sizes


def test_merge_indexes_only_pending_movies_until_rebuild_threshold(
    spark, tmp_path, task_sizes, indexed
):
    task_sizes(tile_entries=3000)
    store = SimilarMoviesStore(spark, str(tmp_path))
    store.start(
        create_df(spark, "item_id title", list(enumerate(generate_titles(0, 200), 10))),
        [],
        n=4,
    )
    # Each case gives the batch's movie IDs and the expected size of its largest index build.
    for seed, (item_ids, expected_max_size) in enumerate(
        [([1, 10, 11], 3), ([11, 12, 500], 5), (range(100, 130), 202), ([], 0)], 1
    ):
        indexed.clear()
        store.merge(
            create_movie_feed(
                spark, dict(zip(item_ids, generate_titles(seed, len(item_ids))))
            ),
            f"delivery {seed}",
        )
        assert max(indexed) == expected_max_size
        assert_rows_equal(
            store.read().drop("is_new"), brute_force_neighbors(store.read("vectors"), 4)
        )
    assert [version.kind for version in store.location.versions()] == [
        WHOLE,
        CHANGES,
        CHANGES,
        WHOLE,
        CHANGES,
    ]
    assert len(list(tmp_path.glob("*/postings"))) == 2


def test_pruned_duplicates_are_restored_when_all_indexed_copies_change(spark):
    text_index = TextIndex.of(
        create_df(
            spark,
            "item_id genres",
            [(item_id, "Drama" if item_id else "War") for item_id in range(2400)],
        ),
        [],
    )
    index = SegmentedIndex.of(text_index.vectors, 3)
    updates_df = create_df(
        spark, "item_id genres", [(i + 1, "War") for i in range(index.shards.copies)]
    )
    index = index.updated(
        TextIndex.vectors_under(text_index.vocabulary, updates_df, []), 3
    )
    first_unchanged_id = index.pending.count() + 1
    matches_df = content.best_matches(index.vectors.where("item_id = 2000"), index, 2)
    assert_rows_equal(
        matches_df,
        [(2000, 1, first_unchanged_id, 1.0), (2000, 2, first_unchanged_id + 1, 1.0)],
    )


def test_matches_below_top_n_threshold_are_pruned(spark, work):
    text_index = TextIndex.of(
        create_df(spark, "item_id title", list(enumerate(generate_titles(0, 1500)))), []
    )
    old_index, new_index = (
        SegmentedIndex.of(text_index.vectors.where(predicate), 4)
        for predicate in ("item_id >= 30", "item_id < 30")
    )
    top_matches_df = content.best_matches(old_index.vectors, old_index, 3).checkpoint()
    row_counts = []
    for existing_matches_df in (top_matches_df, None):
        work()
        content.best_matches(
            old_index.vectors, new_index, 3, existing_matches_df
        ).toArrow()
        row_counts.append(work()["rows_returned"])
    assert 0 < row_counts[0] < row_counts[1] / 10
