"""Streaming jobs that use a fitted model to serve recommendations and monitor prediction error on new ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.models import Recommender
from matinee.operators.factor_scoring import FactorPredictor
from matinee.operators.metrics import (
    deduplicate_ratings,
    error_metric_exprs,
    compute_error_sums,
)
from matinee.plans.serving import distinct_requests, lists_as_asked
from matinee.runtime import counted, materialize
from matinee.sources.versions import Table
from matinee.streaming.job import StreamJob
from matinee.streaming.ratings import DAY_SECONDS, add_period_start


class RequestServer(StreamJob):
    """Serve recommendations once per ``request_id``, using the request's ``list_size`` and ``exclude_seen``.

    Each user is scored once per batch and option, regardless of request count. Anonymous requests get popular movies.
    """

    def __init__(self, spark: SparkSession, output: str, model: Recommender):
        super().__init__(spark, output)
        self.model = model
        schema = "request_id long, rank int, user_id long, item_id long, score double, source string"
        self.answers = Table(spark, f"{output}/answers", schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return distinct_requests(stream_df)

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        # Materializing the batch commits the deduplication state, so do it even for an already written, replayed batch.
        requests_df = materialize(batch_df)
        if not self.answers.has_batch(batch_id):
            self.answers.apply(lists_as_asked(self.model, requests_df), batch_id)

    def result(self) -> DataFrame:
        return self.answers.read()


class ErrorMonitor(StreamJob):
    """Track a factor model's daily rating error and number of cold-start fallback predictions."""

    def __init__(self, spark: SparkSession, output: str, predictor: FactorPredictor):
        super().__init__(spark, output)
        self.predictor = predictor
        schema = "day_start long, source string, n_predictions long, squared_error double, absolute_error double"
        aggregations = dict.fromkeys(
            ("n_predictions", "squared_error", "absolute_error"), F.sum
        )
        self.errors = Table(
            spark,
            f"{output}/daily_errors",
            schema,
            ["day_start", "source"],
            aggregations,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return add_period_start(stream_df, "day_start", DAY_SECONDS)

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        ratings_df, n_ratings = counted(deduplicate_ratings(batch_df, "day_start"))
        predictions_df = self.predictor.with_predictions(ratings_df, busiest=n_ratings)
        self.errors.apply(
            compute_error_sums(predictions_df, *self.errors.key), batch_id
        )

    def result(self) -> DataFrame:
        n_predictions, *errors = error_metric_exprs()
        n_fallbacks = F.sum(
            F.when(F.col("source") != "model", F.col("n_predictions")).otherwise(0)
        )
        return (
            self.errors.read()
            .groupBy("day_start")
            .agg(n_predictions, n_fallbacks.alias("n_fallbacks"), *errors)
        )
