"""Collaborative filtering by k-nearest neighbours (kNN)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any, ClassVar, Self

from pyspark.sql import DataFrame

from matinee.arguments import require_choice, require_positive
from matinee.models.base import Recommender
from matinee.operators.inverted_index import RatingVectors
from matinee.operators.matrix import RatingMatrix
from matinee.operators.neighbor_lists import recommend_from_neighbors
from matinee.operators.neighbors import predict_from_neighbors
from matinee.operators.ratings import select_distinct_ids
from matinee.operators.text import TextIndex
from matinee.runtime import counted

SIDES = {"user_based": "user", "item_based": "item"}


@dataclass(eq=False)
class NeighborModel(Recommender):
    """Scores a movie by the most similar users who rated it, or by the most similar movies that the user rated.

    The fitted model is as large as the ratings. The similarity matrix would be far larger, so it is computed on demand.

    Attributes:
        method: 'user_based' or 'item_based'.
        k_neighbors: the number of neighbours used for each prediction.
        min_common: the minimum number of co-rated movies (or common raters) for two users (or movies) to be similar.
    """

    kind: ClassVar[str] = "neighbors"
    predicts_ratings: ClassVar[bool] = True

    method: str = "user_based"
    k_neighbors: int = 50
    min_common: int = 1

    def __post_init__(self) -> None:
        require_choice("neighbour method", self.method, SIDES)
        require_positive(k_neighbors=self.k_neighbors, min_common=self.min_common)

    def fit(
        self,
        ratings: DataFrame | RatingMatrix,
        movies: DataFrame | TextIndex | None = None,
    ) -> Self:
        matrix = RatingMatrix.of(ratings)
        return self.restore(matrix, **self.fit_on_demand(matrix).state())

    def fit_on_demand(self, matrix: RatingMatrix) -> Self:
        """Fit lazily, deferring computation until the model is first used or saved."""
        vars(self).pop("_vectors", None)
        return super().restore(matrix)

    def predict_for_each(
        self, pairs: DataFrame, neighbor_counts: Sequence[int]
    ) -> DataFrame:
        """Predict ratings for each ``k`` in ``neighbor_counts``, computing the similarities only once."""
        self._require_fitted()
        require_positive(k_neighbors=min(neighbor_counts))
        pairs, n_pairs = counted(select_distinct_ids(pairs, "user_id", "item_id"))
        return predict_from_neighbors(
            pairs, self._vectors, sorted(set(neighbor_counts)), busiest=n_pairs
        )

    def state(self) -> dict[str, Any]:
        vectors = self._vectors
        return {
            "rating_vectors": vectors.entries,
            "hubs": vectors.hubs,
            "marks_per_entry": vectors.marks_per_entry,
        }

    def restore(
        self,
        matrix: RatingMatrix,
        rating_vectors: DataFrame,
        hubs: list[int],
        marks_per_entry: float,
    ) -> Self:
        side = SIDES[self.method]
        self._vectors = RatingVectors(
            matrix, side, rating_vectors, hubs, marks_per_entry, self.min_common
        )
        return super().restore(matrix)

    @cached_property
    def _vectors(self) -> RatingVectors:
        return RatingVectors.of(self.matrix, SIDES[self.method], self.min_common)

    def _predictions(self, pairs: DataFrame, n_pairs: int) -> DataFrame:
        return predict_from_neighbors(
            pairs, self._vectors, [self.k_neighbors], busiest=n_pairs
        ).drop("k")

    def _lists(self, users: DataFrame, n: int, exclude_seen: bool) -> DataFrame:
        return recommend_from_neighbors(
            users, self._vectors, self.k_neighbors, n, exclude_seen
        )
