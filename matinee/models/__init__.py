"""Recommenders with a common interface: ``fit``, ``recommend`` and, where supported, ``predict``."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from matinee.arguments import require_choice
from matinee.models.base import NotFittedError, Recommender
from matinee.models.combined import (
    HYBRID_MEMBERS,
    EnsembleModel,
    HybridModel,
    hybrid_members,
    standard_members,
)
from matinee.models.content import ContentModel
from matinee.models.factors import FactorModel
from matinee.models.neighbors import NeighborModel
from matinee.models.storage import MODEL_KINDS, load_metrics, load_model, save_model

__all__ = [
    "MODEL_KINDS",
    "ContentModel",
    "EnsembleModel",
    "FactorModel",
    "HybridModel",
    "NeighborModel",
    "NotFittedError",
    "Recommender",
    "build_model",
    "load_metrics",
    "load_model",
    "save_model",
]


def build_model(
    kind: str,
    method: str | None = None,
    k_neighbors: int = 50,
    min_common: int = 1,
    n_factors: int = 50,
    seed: int = 42,
    max_terms: int = 1000,
    stop_words: Sequence[str] | None = None,
    extra_columns: Sequence[str] = (),
    cf_weight: float = 0.7,
    content_weight: float = 0.3,
    hybrid_of: Sequence[str] = HYBRID_MEMBERS,
) -> Recommender:
    """Build an unfitted model. ``method`` applies to the top-level model only; other options also apply to members."""
    require_choice("model kind", kind, MODEL_KINDS)
    method_kwargs = {"method": method} if method else {}
    base_models = {
        "neighbors": NeighborModel(k_neighbors=k_neighbors, min_common=min_common),
        "factors": FactorModel(n_factors=n_factors, seed=seed),
        "content": ContentModel(
            max_terms=max_terms,
            stop_words=stop_words,
            extra_columns=extra_columns,
            seed=seed,
        ),
    }
    if kind in base_models:
        return replace(base_models[kind], **method_kwargs)
    members = standard_members(**base_models)
    if kind == "ensemble":
        return EnsembleModel(**method_kwargs, members=members)
    members = hybrid_members(members, hybrid_of)
    return HybridModel(
        **method_kwargs,
        members=members,
        cf_weight=cf_weight,
        content_weight=content_weight,
    )
