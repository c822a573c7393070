"""Test that item-based kNN tiles emit only scores that can still enter a user's top n."""

import numpy as np
import pytest

from matinee import NeighborModel
from matinee.operators import neighbor_lists, votes
from matinee.operators.neighbor_lists import _CandidateScan
from tests.comparing import assert_rows_equal
from tests.test_neighbor_growth import to_ratings_table, sample_ratings


@pytest.mark.parametrize(
    ("exclude_seen", "sparse_share"), [(True, 1.0), (False, votes.SPARSE_FRACTION)]
)
def test_tiles_emit_only_scores_above_user_threshold(
    spark, task_sizes, monkeypatch, exclude_seen, sparse_share
):
    probabilities = np.ones((60, 1)) * np.append([0.7, 0.4], np.full(78, 0.08))
    ratings = spark.createDataFrame(
        to_ratings_table(*sample_ratings(probabilities, [1, 2, 10 / 3, 4, 4.5]))
    )
    model = NeighborModel("item_based", 3).fit(ratings)
    expected = model.recommend(ratings, 3, exclude_seen).collect()
    margins = []
    original_scan = _CandidateScan._on_stretch

    def patched_best_pairs(tile, **kwargs):
        original_fraction, votes.SPARSE_FRACTION = votes.SPARSE_FRACTION, sparse_share
        try:
            return list(votes.best_pairs(tile, **kwargs))
        finally:
            votes.SPARSE_FRACTION = original_fraction

    def record_margins(scan, users, *args):
        scores = original_scan(scan, users, *args)
        thresholds = dict(users.select("user_id", "bar").collect())
        margins.extend(row.score - thresholds[row.feature] for row in scores.collect())
        return scores

    task_sizes(routed_products=0, tile_entries=1200)
    monkeypatch.setattr(_CandidateScan, "_on_stretch", record_margins)
    monkeypatch.setattr(neighbor_lists, "best_pairs", patched_best_pairs)
    assert_rows_equal(model.recommend(ratings, 3, exclude_seen), expected)
    assert min(margins) > 0
