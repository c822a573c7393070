"""Evaluation of fitted models on held-out ratings."""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any, TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.functions.scale import is_valid_rating
from matinee.models import Recommender
from matinee.operators import metrics
from matinee.operators.fusion import rank_candidates
from matinee.operators.matrix import RatingMatrix
from matinee.operators.ratings import filter_min_ratings, filter_valid_ratings
from matinee.operators.splits import train_test_split
from matinee.operators.text import TextIndex
from matinee.runtime import counted, run_in_parallel, materialize, with_shuffle_cleanup
from matinee.sources.versions import VersionedFolder

log = logging.getLogger(__name__)

T = TypeVar("T")
Metrics = dict[str, Any]
# Coverage, novelty and diversity are computed on recommendation lists of this length.
LIST_SIZE = 10
# Evaluation runs both prediction and recommendation, and each may process hubs and non-hubs concurrently.
INFERENCE_BRANCHES = 2
EVALUATION_BRANCHES = 2 * INFERENCE_BRANCHES


@dataclass(frozen=True)
class Holdout:
    """Ratings split into a ``train`` matrix and a ``test`` DataFrame."""

    train: RatingMatrix
    test: DataFrame
    n_test: int
    n_invalid: int = 0

    @classmethod
    def of(
        cls,
        ratings: DataFrame,
        min_ratings: int = 20,
        test_size: float = 0.2,
        seed: int = 42,
    ) -> Holdout:
        """Drop invalid ratings and sparse users and movies, then hold out ``test_size`` of each user's rows."""
        filtered_ratings, n_ratings, n_invalid = prepare_ratings(ratings, min_ratings)
        rows = materialize(
            train_test_split(filtered_ratings, test_size, seed, n_rows=n_ratings)
        )
        return cls.where(rows, n_ratings, F.col("split") == "test", n_invalid)

    @classmethod
    def where(
        cls, ratings: DataFrame, n_ratings: int, is_test: Column, n_invalid: int = 0
    ) -> Holdout:
        """Split ``n_ratings`` valid rows into train and test sets using the ``is_test`` predicate."""
        train = RatingMatrix.of(ratings.where(~is_test))
        test = ratings.where(is_test).select("user_id", "item_id", "rating")
        return cls(train, test, n_ratings - train.n_ratings, n_invalid)

    @classmethod
    def given(cls, train: DataFrame | RatingMatrix, test: DataFrame) -> Holdout:
        """Create a holdout from an existing split, such as historical and subsequent ratings."""
        return cls(
            RatingMatrix.of(train),
            *counted(filter_valid_ratings(test).select("user_id", "item_id", "rating")),
        )

    def in_turns(self, jobs: Iterable[Callable[[], T]], branches: int = 1) -> list[T]:
        """Run jobs that each fit a model of this size, delegating scheduling to ``RatingMatrix.in_turns``."""
        return self.train.in_turns(jobs, branches)


def prepare_ratings(ratings: DataFrame, min_ratings: int) -> tuple[DataFrame, int, int]:
    """Return the valid ratings that pass ``filter_min_ratings``, their count, and the invalid count (also logged)."""
    jobs = [
        lambda: counted(filter_min_ratings(filter_valid_ratings(ratings), min_ratings)),
        ratings.agg(F.count("*") - F.count_if(is_valid_rating())).first,
    ]
    (filtered_ratings, n_ratings), (n_invalid,) = run_in_parallel(
        ratings.sparkSession, jobs
    )
    log.log(
        logging.WARNING if n_invalid else logging.INFO,
        "Leaving out %d invalid ratings",
        n_invalid,
    )
    return filtered_ratings, n_ratings, n_invalid


class Evaluator:
    """Evaluates any of ``models``, once fitted on ``holdout.train``, over every test row and every test user.

    Each base model's recommendations are computed once and reused by all hybrids and ensembles that include it.
    """

    def __init__(
        self,
        holdout: Holdout,
        models: Iterable[Recommender],
        k_values: Sequence[int] = metrics.K_VALUES,
    ):
        self.holdout = holdout
        self.k_values = k_values
        self.spark = holdout.test.sparkSession
        self._longest = max(*k_values, LIST_SIZE)
        self._depths: dict[Recommender, int] = {}
        for model in models:
            for base_model, depth in model.sources(self._longest):
                self._depths[base_model] = max(depth, self._depths.get(base_model, 0))
        self._locks = {base_model: threading.Lock() for base_model in self._depths}
        self._lists: dict[Recommender, DataFrame] = {}

    def evaluate(
        self,
        model: Recommender,
        index: TextIndex | None = None,
        n_items: int | None = None,
    ) -> Metrics:
        """Compute ranking metrics, coverage and novelty, plus rating error if the model predicts ratings and diversity
        if the model or caller provides a text ``index``. ``n_items`` overrides the model's coverage denominator.
        """
        jobs = (
            [partial(prediction_error, model, self.holdout.test)]
            if model.predicts_ratings
            else []
        )
        jobs.append(
            partial(self._list_quality, model, index or model.text_index, n_items)
        )
        result = {
            "n_train": self.holdout.train.n_ratings,
            "n_test": self.holdout.n_test,
        }
        for job_metrics in self.holdout.in_turns(jobs, INFERENCE_BRANCHES):
            result |= job_metrics
        return result

    def _list_quality(
        self, model: Recommender, index: TextIndex | None, n_items: int | None
    ) -> Metrics:
        run_in_parallel(
            self.spark,
            [
                partial(self._ask, base_model)
                for base_model, _ in model.sources(self._longest)
            ],
        )
        jobs = [
            partial(model.assemble, self._lists, n)
            for n in (max(self.k_values), LIST_SIZE)
        ]
        report = metrics.build_list_metrics_report(
            *(
                lists.withColumn("model_name", F.lit(model.kind))
                for lists in run_in_parallel(self.spark, jobs)
            ),
            metrics.get_relevant_items(self.holdout.test),
            self.holdout.train.items,
            index,
            model.n_candidates if n_items is None else n_items,
            self.k_values,
            n_lists=self.holdout.n_test,
        ).drop("model_name")
        rows = with_shuffle_cleanup(report).collect()
        return (
            rows[0].asDict()
            if rows
            else {
                name: 0.0 if dtype == "double" else 0 for name, dtype in report.dtypes
            }
        )

    def _ask(self, base_model: Recommender) -> None:
        with self._locks[base_model]:
            if base_model not in self._lists:
                self._lists[base_model] = materialize(
                    base_model.recommend(self.holdout.test, self._depths[base_model])
                )


def evaluate(
    model: Recommender, holdout: Holdout, k_values: Sequence[int] = metrics.K_VALUES
) -> Metrics:
    """Compute all metrics for a ``model`` fitted on ``holdout.train``."""
    return Evaluator(holdout, [model], k_values).evaluate(model)


def prediction_error(model: Recommender, test: DataFrame) -> Metrics:
    """Compute ``n_predictions``, ``rmse`` and ``mae`` over the ``test`` rows, including fallback predictions."""
    return (
        with_shuffle_cleanup(
            metrics.compute_rating_error(predict_distinct_ratings(model, test))
        )
        .collect()[0]
        .asDict()
    )


def predict_distinct_ratings(model: Recommender, ratings: DataFrame) -> DataFrame:
    """Join the output of ``deduplicate_ratings`` with the model's predictions."""
    return metrics.deduplicate_ratings(ratings).join(
        model.predict(ratings), ["user_id", "item_id"]
    )


def evaluate_candidates(
    candidates: DataFrame,
    history: DataFrame,
    test: DataFrame,
    index: TextIndex,
    output: str,
) -> DataFrame:
    """Evaluate external models' recommendations on subsequent ``test`` ratings and publish one JSON line per model."""
    spark = candidates.sparkSession
    jobs = [
        partial(counted, rank_candidates(candidates, max(metrics.K_VALUES))),
        partial(
            materialize, metrics.count_ratings_per_item(filter_valid_ratings(history))
        ),
    ]
    (lists, n_entries), item_counts = run_in_parallel(spark, jobs)
    top_lists = lists.where(F.col("rank") <= LIST_SIZE)
    report = metrics.build_list_metrics_report(
        lists,
        top_lists,
        metrics.get_relevant_items(test),
        item_counts,
        index,
        n_lists=n_entries,
    )
    with VersionedFolder(spark, output).publish() as folder:
        report.write.json(folder)
    return spark.read.json(folder, report.schema)


def create_metrics_df(spark: SparkSession, rows: Sequence[Metrics]) -> DataFrame:
    """Create a DataFrame from a small number of metric rows. Missing metrics are null."""
    sql_types = {bool: "boolean", int: "long", str: "string"}
    columns = {
        name: sql_types.get(type(value), "double")
        for row in rows
        for name, value in row.items()
    }

    def to_struct(row: Metrics) -> Column:
        return F.struct(
            *(
                F.lit(row.get(name)).cast(dtype).alias(name)
                for name, dtype in columns.items()
            )
        )

    return spark.range(1, numPartitions=1).select(
        F.inline(F.array(*map(to_struct, rows)))
    )
