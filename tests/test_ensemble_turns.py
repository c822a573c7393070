"""Tests that ensemble members are fitted sequentially when the rating matrix is large."""

from matinee import ContentModel, EnsembleModel, FactorModel, NeighborModel
from tests.turns import ConcurrencyTracker, create_large_matrix


def test_members_are_fitted_sequentially(spark, task_sizes, monkeypatch):
    tracker = ConcurrencyTracker()
    for model_class in (NeighborModel, FactorModel, ContentModel):
        monkeypatch.setattr(model_class, "fit", tracker.returning(None))
    EnsembleModel().fit(create_large_matrix(spark, task_sizes))
    assert tracker.at_once == [1] * 5
