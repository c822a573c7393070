"""Collaborative filtering by matrix factorisation."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Any, ClassVar, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.arguments import require_choice, require_positive
from matinee.models.base import Recommender
from matinee.operators.factor_scoring import (
    FactorPredictor,
    recommend_from_factors,
    filter_valid_vectors,
)
from matinee.operators.factorization import nonnegative_factors, truncated_svd
from matinee.operators.matrix import RatingMatrix
from matinee.operators.ratings import select_distinct_ids
from matinee.operators.text import TextIndex

SOLVERS = {"svd": truncated_svd, "nmf": nonnegative_factors}


@dataclass(eq=False)
class FactorModel(Recommender):
    """Scores a movie as the user's mean rating plus the dot product of the user and item factors.

    Attributes:
        method: 'svd' for a truncated SVD, 'nmf' for non-negative factorisation of the above-average ratings.
        n_factors: the number of latent factors, capped at the smaller dimension of the matrix.
        max_iterations: the iteration limit if the solver does not converge.
    """

    kind: ClassVar[str] = "factors"
    predicts_ratings: ClassVar[bool] = True

    method: str = "svd"
    n_factors: int = 50
    seed: int = 42
    max_iterations: int = 200

    def __post_init__(self) -> None:
        require_choice("factorisation method", self.method, SOLVERS)
        require_positive(n_factors=self.n_factors, max_iterations=self.max_iterations)

    @classmethod
    def from_vectors(
        cls,
        ratings: DataFrame | RatingMatrix,
        user_factors: DataFrame,
        item_factors: DataFrame,
        n_factors: int = 50,
    ) -> Self:
        """Build a model from pretrained vectors. Those without exactly ``n_factors`` finite values count as missing."""
        vectors = (
            filter_valid_vectors(df, n_factors) for df in (user_factors, item_factors)
        )
        return cls(n_factors=n_factors).restore(RatingMatrix.of(ratings), *vectors)

    def fit(
        self,
        ratings: DataFrame | RatingMatrix,
        movies: DataFrame | TextIndex | None = None,
    ) -> Self:
        matrix = RatingMatrix.of(ratings)
        return self.restore(
            matrix,
            *SOLVERS[self.method](
                matrix, self.n_factors, self.seed, self.max_iterations
            ),
        )

    @property
    def predictor(self) -> FactorPredictor:
        return FactorPredictor(
            self.matrix.users,
            self.matrix.global_mean,
            self.user_factors,
            self.item_factors,
        )

    def recommend_approximately(
        self,
        users: DataFrame,
        n: int = 10,
        exclude_seen: bool = True,
        recall: float = 0.96,
    ) -> DataFrame:
        """Approximate ``recommend`` by scoring only enough movies to roughly reach the target ``recall``."""
        require_positive(n=n)
        users = select_distinct_ids(users, "user_id")
        return recommend_from_factors(
            users,
            self.matrix,
            self.user_factors,
            self.item_factors,
            n,
            exclude_seen,
            recall,
        )

    def truncated(self, n_factors: int) -> Self:
        """Return a copy of this SVD model truncated to its first ``n_factors`` factors."""
        if self.method != "svd" or n_factors > self.n_factors:
            raise ValueError("Only an SVD can be truncated, and only to fewer factors")
        matrix = self.matrix
        leading_factors = F.slice("factors", 1, n_factors)
        vectors = (
            df.withColumn("factors", leading_factors)
            for df in (self.user_factors, self.item_factors)
        )
        return replace(self, n_factors=n_factors).restore(matrix, *vectors)

    def state(self) -> dict[str, Any]:
        return {"user_factors": self.user_factors, "item_factors": self.item_factors}

    def restore(
        self, matrix: RatingMatrix, user_factors: DataFrame, item_factors: DataFrame
    ) -> Self:
        self.user_factors, self.item_factors = user_factors, item_factors
        return super().restore(matrix)

    def _predictions(self, pairs: DataFrame, n_pairs: int) -> DataFrame:
        return self.predictor.of_pairs(pairs, n_pairs, self.n_factors)

    def _lists(self, users: DataFrame, n: int, exclude_seen: bool) -> DataFrame:
        return recommend_from_factors(
            users, self.matrix, self.user_factors, self.item_factors, n, exclude_seen
        )
