"""The base class for all recommenders."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Any, ClassVar, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.arguments import require_positive
from matinee.operators.matrix import RatingMatrix
from matinee.operators.ratings import select_distinct_ids
from matinee.operators.text import TextIndex
from matinee.runtime import counted, materialize, measured


class NotFittedError(ValueError):
    """Raised when a model is used before ``fit``."""


@dataclass(eq=False)
class Recommender(ABC):
    """A model that batch-scores DataFrames of users or user-item pairs. Dataclass fields are its hyperparameters."""

    kind: ClassVar[str]
    predicts_ratings: ClassVar[bool] = False
    _matrix = None

    @abstractmethod
    def fit(
        self,
        ratings: DataFrame | RatingMatrix,
        movies: DataFrame | TextIndex | None = None,
    ) -> Self:
        """Fit on the valid ``ratings`` and, for models that use content features, on ``movies``."""

    def recommend(
        self, users: DataFrame, n: int = 10, exclude_seen: bool = True
    ) -> DataFrame:
        """Return up to ``n`` rows of ``user_id``, ``rank``, ``item_id`` and ``score`` for each distinct user."""
        self._require_fitted()
        require_positive(n=n)
        return self._lists(
            materialize(select_distinct_ids(users, "user_id")), n, exclude_seen
        )

    def recommend_each(
        self, users: DataFrame, length: Column, exclude_seen: bool = True
    ) -> DataFrame:
        """Like ``recommend``, with each user's maximum ``length`` as ``n``. Long lists add little cost for others."""
        self._require_fitted()
        valid_users = users.where(F.col("user_id").isNotNull() & (length > 0))
        depths = valid_users.groupBy(
            F.col("user_id").cast("long").alias("user_id")
        ).agg(F.max(length).alias("depth"))
        depths, stats = measured(depths, n=F.max("depth"))
        recs = self._lists(depths, stats["n"] or 1, exclude_seen)
        return recs.join(depths, "user_id").where("rank <= depth").select(*recs.columns)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Return the ``predicted_rating`` for each distinct ``user_id`` and ``item_id`` in ``pairs``.

        Falls back to the global mean for unknown users, and to the user's mean for unknown movies.
        """
        self._require_fitted()
        if not self.predicts_ratings:
            raise NotImplementedError(
                f"The {self.kind} model ranks movies but predicts no ratings"
            )
        return self._predictions(
            *counted(select_distinct_ids(pairs, "user_id", "item_id"))
        )

    @property
    def is_fitted(self) -> bool:
        return self._matrix is not None

    @property
    def matrix(self) -> RatingMatrix:
        """The ratings that the model was fitted on."""
        self._require_fitted()
        return self._matrix

    @property
    def text_index(self) -> TextIndex | None:
        """The model's text vectors, if it has any."""
        return None

    @property
    def n_candidates(self) -> int:
        """The number of movies that coverage is measured against."""
        return self.matrix.count("item")

    def index(
        self, movies: DataFrame | TextIndex | None
    ) -> DataFrame | TextIndex | None:
        """Prepare ``movies`` for reuse across ``fit`` calls, so that text is indexed only once."""
        return movies

    def unfitted(self) -> Self:
        """Return an unfitted copy with the same parameters."""
        return replace(self)

    def sources(self, n: int) -> list[tuple[Recommender, int]]:
        """Return the base models and the list length needed from each to build top-``n`` recommendations."""
        return [(self, n)]

    def assemble(self, lists: Mapping[Recommender, DataFrame], n: int) -> DataFrame:
        """Build top-``n`` recommendations from precomputed ``lists`` at least as long as ``sources`` requires."""
        return lists[self].where(F.col("rank") <= n)

    def state(self) -> dict[str, Any]:
        """Return the fitted state, excluding the matrix, as DataFrames and small JSON values keyed by name."""
        return {}

    def restore(self, matrix: RatingMatrix) -> Self:
        """Restore fitted state without refitting. Subclasses take their ``state`` entries as extra arguments."""
        self._matrix = matrix
        return self

    @abstractmethod
    def _lists(self, users: DataFrame, n: int, exclude_seen: bool) -> DataFrame:
        """Implement ``recommend`` for distinct, materialised users. Ranks past a user's ``depth`` may be incorrect."""

    def _predictions(self, pairs: DataFrame, n_pairs: int) -> DataFrame:
        """Implement ``predict`` for distinct, materialised pairs."""
        raise NotImplementedError

    def _require_fitted(self) -> None:
        if not self.is_fitted:
            raise NotFittedError(f"The {self.kind} model has not been fitted")
