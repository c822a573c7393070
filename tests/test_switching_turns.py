"""Test that a switching hybrid fits its two models sequentially on a large matrix."""

from matinee import ContentModel, FactorModel, HybridModel
from tests.turns import ConcurrencyTracker, create_large_matrix


def test_switching_hybrid_fits_models_sequentially(spark, task_sizes, monkeypatch):
    tracker = ConcurrencyTracker()
    for model_class in (FactorModel, ContentModel):
        monkeypatch.setattr(model_class, "fit", tracker.returning(None))
    HybridModel("switching").fit(create_large_matrix(spark, task_sizes))
    assert tracker.at_once == [1, 1]
