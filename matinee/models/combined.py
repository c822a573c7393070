"""Hybrid and ensemble models that fuse the recommendations of other models."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property, partial, reduce
from typing import Any, ClassVar, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.arguments import require_choice
from matinee.models.base import Recommender
from matinee.models.content import ContentModel
from matinee.models.factors import FactorModel
from matinee.models.neighbors import NeighborModel
from matinee.operators import fusion
from matinee.operators.explain import (
    build_explanations,
    similar_liked_movies,
    similarity_cutoffs,
)
from matinee.operators.matrix import RatingMatrix
from matinee.operators.ratings import select_distinct_ids
from matinee.operators.text import TextIndex
from matinee.runtime import counted, run_in_parallel, materialize

HYBRID_METHODS = ("weighted", "switching", "mixed")
VOTING_METHODS = ("rank", "score")
HYBRID_MEMBERS = ("cf_user", "mf_svd", "content")


def standard_members(
    neighbors: NeighborModel | None = None,
    factors: FactorModel | None = None,
    content: ContentModel | None = None,
) -> dict[str, Recommender]:
    """Return one unfitted model per method, keyed by name, copying the other parameters from the given models."""
    return {
        "cf_user": replace(neighbors or NeighborModel(), method="user_based"),
        "cf_item": replace(neighbors or NeighborModel(), method="item_based"),
        "mf_svd": replace(factors or FactorModel(), method="svd"),
        "mf_nmf": replace(factors or FactorModel(), method="nmf"),
        "content": replace(content or ContentModel()),
    }


def hybrid_members(
    members: dict[str, Recommender] | None = None, names: Sequence[str] = HYBRID_MEMBERS
) -> dict[str, Recommender]:
    """Select three of the ``standard_members`` for a hybrid: user-based kNN, SVD and content by default."""
    members = members or standard_members()
    for name in names:
        require_choice("member", name, members)
    return {name: members[name] for name in names}


def explain(
    pairs: DataFrame, neighbors: NeighborModel, cutoffs: DataFrame
) -> DataFrame:
    """Explain each distinct user-item pair using the kNN predicted rating and a similar movie the user liked.

    ``cutoffs`` are the catalogue's ``similarity_cutoffs``.
    """
    matrix = neighbors.matrix
    pairs, n_pairs = counted(select_distinct_ids(pairs, "user_id", "item_id"))
    # Materialise both sides so that their shuffle files are cleaned up before the join.
    jobs = [
        lambda: materialize(neighbors.predict(pairs)),
        lambda: materialize(similar_liked_movies(pairs, n_pairs, matrix, cutoffs)),
    ]
    return build_explanations(*matrix.in_turns(jobs))


@dataclass(eq=False)
class CombinedModel(Recommender):
    """A model composed of named ``members`` fitted on the same ratings. It is fitted once all members are."""

    method: str
    members: dict[str, Recommender]

    def fit(
        self,
        ratings: DataFrame | RatingMatrix,
        movies: DataFrame | TextIndex | None = None,
    ) -> Self:
        matrix = RatingMatrix.of(ratings)
        matrix.in_turns(
            [partial(model.fit, matrix, movies) for model in self.members.values()]
        )
        return self

    def with_method(self, method: str) -> Self:
        """Return a copy with a different fusion ``method`` that shares the same members, fitted or not."""
        return replace(self, method=method)

    @property
    def is_fitted(self) -> bool:
        return all(model.is_fitted for model in self.members.values())

    @property
    def matrix(self) -> RatingMatrix:
        self._require_fitted()
        return next(iter(self.members.values())).matrix

    @property
    def text_index(self) -> TextIndex | None:
        return next(
            (model.text_index for model in self.members.values() if model.text_index),
            None,
        )

    def index(
        self, movies: DataFrame | TextIndex | None
    ) -> DataFrame | TextIndex | None:
        text_models = [
            model
            for model in self.members.values()
            if isinstance(model, ContentModel | CombinedModel)
        ]
        return text_models[0].index(movies) if len(text_models) == 1 else movies

    def unfitted(self) -> Self:
        return replace(
            self,
            members={name: model.unfitted() for name, model in self.members.items()},
        )

    def sources(self, n: int) -> list[tuple[Recommender, int]]:
        return [
            source
            for name, depth in self._depths(n).items()
            for source in self.members[name].sources(depth)
        ]

    def assemble(self, lists: Mapping[Recommender, DataFrame], n: int) -> DataFrame:
        member_recs = {
            name: self.members[name].assemble(lists, depth)
            for name, depth in self._depths(n).items()
        }
        return materialize(self._fuse(_union_member_lists(member_recs), n))

    @abstractmethod
    def _depths(self, n: int) -> dict[str, int]:
        """Return the number of candidates needed from each participating member for a fused top ``n``."""

    @abstractmethod
    def _fuse(self, lists: DataFrame, n: int) -> DataFrame:
        """Fuse the members' recommendations into one top-``n`` list per user."""

    def _audience(self, name: str, users: DataFrame) -> DataFrame:
        """Filter ``users`` to those whose results the named member can affect."""
        return users

    def _lists(self, users: DataFrame, n: int, exclude_seen: bool) -> DataFrame:
        return self._fuse(self.member_lists(users, n, exclude_seen), n)

    def member_lists(
        self, users: DataFrame, n: int, exclude_seen: bool = True
    ) -> DataFrame:
        """Return enough candidates from each member for a fused top ``n``, labelled by ``model_name``."""

        def run_member(name: str, depth: int) -> tuple[str, DataFrame]:
            return name, materialize(
                self.members[name].recommend(
                    self._audience(name, users), depth, exclude_seen
                )
            )

        member_recs = self.matrix.in_turns(
            [partial(run_member, *args) for args in self._depths(n).items()]
        )
        return _union_member_lists(dict(member_recs))


@dataclass(eq=False)
class HybridModel(CombinedModel):
    """A hybrid of a neighbour, a factor and a content model, in that order in ``members``.

    Attributes:
        method: 'weighted' sums the members' weighted scores; 'switching' uses the factor model for users with enough
            history and the content model otherwise; 'mixed' gives each member a quota of the list.
        cf_weight: the weight that the neighbour and factor models share equally.
        content_weight: the weight of the content model.
    """

    kind: ClassVar[str] = "hybrid"
    SCORE_COLUMNS: ClassVar[tuple[str, ...]] = (
        "knn_score",
        "factor_score",
        "content_score",
    )

    method: str = "weighted"
    members: dict[str, Recommender] = field(default_factory=hybrid_members)
    cf_weight: float = 0.7
    content_weight: float = 0.3

    def __post_init__(self) -> None:
        require_choice("hybrid method", self.method, HYBRID_METHODS)
        if [model.kind for model in self.members.values()] != [
            NeighborModel.kind,
            FactorModel.kind,
            ContentModel.kind,
        ]:
            raise ValueError(
                "A hybrid needs a neighbour, a factor and a content model, in that order"
            )

    def fit(
        self,
        ratings: DataFrame | RatingMatrix,
        movies: DataFrame | TextIndex | None = None,
    ) -> Self:
        """Fit the members. 'switching' does not use kNN recommendations, so it fits the neighbour model lazily."""
        vars(self).pop("_cutoffs", None)
        if self.method != "switching":
            return super().fit(ratings, movies)
        matrix, (neighbors, *active_models) = (
            RatingMatrix.of(ratings),
            self.members.values(),
        )
        neighbors.fit_on_demand(matrix)
        matrix.in_turns([partial(model.fit, matrix, movies) for model in active_models])
        return self

    def explain(self, pairs: DataFrame) -> DataFrame:
        """Explain each distinct user-item pair using the neighbour and content members.

        The catalogue-wide similarity search runs once, on the first ``explain`` or save, rather than per request.
        """
        return explain(pairs, next(iter(self.members.values())), self._cutoffs)

    def state(self) -> dict[str, Any]:
        return {"cutoffs": self._cutoffs}

    def restore(self, matrix: RatingMatrix, cutoffs: DataFrame | None = None) -> Self:
        if cutoffs is not None:
            self._cutoffs = cutoffs
        return super().restore(matrix)

    @cached_property
    def _cutoffs(self) -> DataFrame:
        return similarity_cutoffs(self.text_index)

    def lists_to_weigh(
        self, users: DataFrame, length: Column, exclude_seen: bool
    ) -> DataFrame:
        """Like ``member_lists``, but limited to the candidates weighted fusion needs for each user's ``length``."""

        def run_member(name: str, model: Recommender) -> tuple[str, DataFrame]:
            return name, materialize(
                model.recommend_each(
                    users, fusion.WEIGHTED_DEPTH * length, exclude_seen
                )
            )

        member_recs = run_in_parallel(
            users.sparkSession,
            [partial(run_member, *args) for args in self.members.items()],
        )
        return _union_member_lists(dict(member_recs))

    @property
    def weights(self) -> dict[str, float]:
        return dict(
            zip(
                self.members,
                (self.cf_weight / 2, self.cf_weight / 2, self.content_weight),
            )
        )

    def _depths(self, n: int) -> dict[str, int]:
        if self.method == "weighted":
            return dict.fromkeys(self.members, fusion.WEIGHTED_DEPTH * n)
        if self.method == "mixed":
            return {
                name: quota
                for name, quota in fusion.allocate_quotas(list(self.members), n).items()
                if quota
            }
        _, factor_name, content_name = self.members
        return {factor_name: n, content_name: n}

    def _audience(self, name: str, users: DataFrame) -> DataFrame:
        if self.method != "switching":
            return users
        warm_users = self._n_rated.where(F.col("n_rated") >= fusion.SWITCH_THRESHOLD)
        return users.join(
            warm_users,
            "user_id",
            "left_semi" if self.members[name].predicts_ratings else "left_anti",
        )

    def _fuse(self, lists: DataFrame, n: int) -> DataFrame:
        if self.method == "mixed":
            return fusion.fuse_mixed(lists, list(self.members), n)
        if self.method == "switching":
            _, factor_name, content_name = self.members
            return fusion.fuse_switching(
                lists, self._n_rated, factor_name, content_name, n
            )
        return fusion.fuse_weighted(lists, self.weights, n).toDF(
            "user_id", "rank", "item_id", "score", *self.SCORE_COLUMNS
        )

    @property
    def _n_rated(self) -> DataFrame:
        return self.matrix.users.select("user_id", F.col("n_cells").alias("n_rated"))


@dataclass(eq=False)
class EnsembleModel(CombinedModel):
    """A voting ensemble of arbitrary ``members``, scored by Borda count ('rank') or mean score ('score')."""

    kind: ClassVar[str] = "ensemble"

    method: str = "rank"
    members: dict[str, Recommender] = field(default_factory=standard_members)

    def __post_init__(self) -> None:
        require_choice("voting method", self.method, VOTING_METHODS)
        if not self.members:
            raise ValueError("An ensemble needs at least one member")

    def _depths(self, n: int) -> dict[str, int]:
        return dict.fromkeys(self.members, fusion.VOTING_DEPTH * n)

    def _fuse(self, lists: DataFrame, n: int) -> DataFrame:
        if self.method == "score":
            return fusion.score_vote(lists, n)
        return (
            fusion.rank_vote(lists, n)
            .withColumn("score", F.col("points").cast("double"))
            .drop("points")
        )


def _union_member_lists(member_recs: Mapping[str, DataFrame]) -> DataFrame:
    columns = ("user_id", "rank", "item_id", "score")
    labelled_recs = (
        recs.select(F.lit(name).alias("model_name"), *columns)
        for name, recs in member_recs.items()
    )
    return reduce(DataFrame.unionByName, labelled_recs)
