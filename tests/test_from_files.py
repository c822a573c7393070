"""Tests that jobs reading from input files match the dense reference models on the same rows."""

import pytest

from matinee import ContentModel
from matinee.plans.from_files import recommend_from_files, train_from_files
from tests import brute_force, deliveries, samples
from tests.comparing import assert_rows_equal

HISTORY = brute_force.valid(samples.ratings()).dropna().query("rated_at >= 0")
TITLES = {
    item: f"{samples.TITLE_WORDS[item % 11]} {samples.TITLE_WORDS[item % 7]} no{item}"
    for item in samples.ITEMS
}


@pytest.fixture(scope="module")
def delivery(tmp_path_factory) -> str:
    """Write synthetic input files, including invalid lines and a duplicate movie id with a different title."""
    input_dir = tmp_path_factory.mktemp("delivery")
    rating_lines = ["\t".join(map(str, row)) for row in HISTORY.itertuples(index=False)]
    movie_lines = [
        deliveries.format_movie_line(item, title, "")
        for item, title in [*TITLES.items(), (0, "sent again")]
    ]
    deliveries.write_lines(
        input_dir / "ratings/a.txt", [*rating_lines, *deliveries.INVALID_RATING_LINES]
    )
    deliveries.write_lines(input_dir / "movies/a.txt", movie_lines)
    deliveries.write_lines(input_dir / "viewers/a.txt", ["1|24|M|writer|00123"])
    return str(input_dir)


def test_recommend_from_files_matches_brute_force(spark, delivery):
    dense = brute_force.DenseRatingMatrix(brute_force.filter_by_min_count(HISTORY, 20))
    expected = dense.lists(
        dense.neighbor_scores("user"), HISTORY.user_id.unique().tolist(), 10
    )
    assert_rows_equal(
        recommend_from_files(spark, delivery).drop("source"),
        brute_force.to_ranked_rows(expected),
    )


def test_train_from_files_metrics_match_brute_force(spark, delivery, tmp_path):
    catalogue = brute_force.DenseCatalogue(
        samples.table("item_id title genres release_year", list(TITLES.items())), []
    )
    train, test = brute_force.split(brute_force.filter_by_min_count(HISTORY, 20))
    recs = brute_force.DenseRatingMatrix(train).content_lists(
        catalogue, test.user_id.unique(), 20
    )
    expected = brute_force.compute_list_metrics(recs, recs, train, test, catalogue)
    expected |= {
        "coverage": expected["unique_items"] / len(TITLES),
        "n_rejected_lines": len(deliveries.INVALID_RATING_LINES),
    }
    actual = train_from_files(
        spark, delivery, ContentModel(stop_words=[]), str(tmp_path)
    )
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
