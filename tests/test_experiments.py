"""Tests for offline A/B comparisons of recommendation lists."""

import statistics

from matinee.operators.experiments import paired_precision_test
from tests.comparing import assert_rows_equal
from tests.samples import create_df


def create_lists_with_hits(spark, hits: dict[str, dict[int, int]]):
    """Create top-10 recommendations per model and user, with the given number of relevant movies (IDs 1 to 10)."""
    rows = [
        (model, user, rank, rank if rank <= count else -rank)
        for model, hits_by_user in hits.items()
        for user, count in hits_by_user.items()
        for rank in range(1, 11)
    ]
    return create_df(spark, "model_name user_id rank item_id", rows)


def test_significant_inconclusive_and_untestable_model_pairs(spark):
    hits = {
        "a": {1: 1, 2: 0, 3: 2, 9: 5},
        "b": {1: 4, 2: 3, 3: 6, 9: 0},
        "c": {1: 0, 2: 9},
        "d": {3: 2},
    }
    # User 9 has no relevant movies.
    relevant = create_df(
        spark,
        "user_id item_id",
        [(user, item) for user in (1, 2, 3) for item in range(1, 11)],
    )
    assert_rows_equal(
        paired_precision_test(create_lists_with_hits(spark, hits), relevant),
        [
            (
                "a",
                "b",
                3,
                0.1,
                1.3 / 3,
                0,
                3,
                statistics.stdev([0.3, 0.3, 0.4]) / 3**0.5,
                "b",
            ),
            ("a", "c", 2, 0.05, 0.45, 1, 1, 0.5, None),
            ("a", "d", 1, 0.2, 0.2, 0, 0, None, None),
            ("b", "c", 2, 0.35, 0.45, 1, 1, 0.5, None),
            ("b", "d", 1, 0.6, 0.2, 1, 0, None, None),
            ("c", "d", 0, 0.0, 0.0, 0, 0, None, None),
        ],
    )


def test_zero_variance_difference_is_significant_unless_tied(spark):
    hits = {"a": {1: 3, 2: 1}, "b": {1: 2, 2: 0}, "c": {1: 2, 2: 0}}
    relevant = create_df(
        spark,
        "user_id item_id",
        [(user, item) for user in (1, 2) for item in range(1, 11)],
    )
    actual = paired_precision_test(create_lists_with_hits(spark, hits), relevant)
    expected = [("a", "b", 0.0, "a"), ("a", "c", 0.0, "a"), ("b", "c", 0.0, None)]
    assert_rows_equal(
        actual.select("model_a", "model_b", "std_error", "winner"), expected
    )
    assert paired_precision_test(create_lists_with_hits(spark, {}), relevant).isEmpty()
