"""Offline evaluation metrics. List metrics take ranked recommendations and return one row per ``model_name``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions.scale import is_liked
from matinee.operators.ratings import filter_valid_ratings
from matinee.operators.skew import lookup
from matinee.operators.text import TextIndex, sum_term_vectors
from matinee.runtime import materialize

K_VALUES = (5, 10, 20)
RANKING_METRICS = ("precision", "recall", "f1")
# Novelty score assigned to movies with no ratings.
UNRATED_NOVELTY = 10.0


def deduplicate_ratings(ratings: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate ratings and keep their count in ``n_rows``, so that duplicates are predicted only once."""
    return ratings.groupBy("user_id", "item_id", "rating", *extra_cols).agg(
        F.count("*").alias("n_rows")
    )


def compute_error_sums(predictions: DataFrame, *group_cols: str) -> DataFrame:
    """Sum the errors of ``predicted_rating`` against ``rating`` per group, as partial aggregates that can be rolled up.

    Null predictions are skipped. Rows are weighted by ``n_rows`` if that column is present.
    """
    weight = F.col("n_rows") if "n_rows" in predictions.columns else F.lit(1)
    error = F.col("predicted_rating") - F.col("rating")
    error_sums = predictions.groupBy(*group_cols).agg(
        F.sum(F.when(error.isNotNull(), weight)).alias("n_predictions"),
        F.sum(weight * error * error).alias("squared_error"),
        F.sum(weight * F.abs(error)).alias("absolute_error"),
    )
    return error_sums.where(F.col("n_predictions") > 0)


def error_metric_exprs() -> list[Column]:
    """Return expressions that aggregate ``compute_error_sums`` rows into ``n_predictions``, ``rmse`` and ``mae``."""
    count = F.sum("n_predictions")
    return [
        F.coalesce(count, F.lit(0)).alias("n_predictions"),
        F.sqrt(F.try_divide(F.sum("squared_error"), count)).alias("rmse"),
        F.try_divide(F.sum("absolute_error"), count).alias("mae"),
    ]


def compute_rating_error(predictions: DataFrame) -> DataFrame:
    """Return one row with ``n_predictions``, ``rmse`` and ``mae``. The errors are null if there are no predictions."""
    return compute_error_sums(predictions).agg(*error_metric_exprs())


def compute_rating_error_by_source(predictions: DataFrame) -> DataFrame:
    """Compute the rating error metrics per prediction ``source``, plus an overall row labelled 'all'."""
    error_sums = materialize(compute_error_sums(predictions, "source"))
    overall = error_sums.agg(F.lit("all").alias("source"), *error_metric_exprs())
    return error_sums.groupBy("source").agg(*error_metric_exprs()).unionByName(overall)


def compute_rating_error_by_segment(
    predictions: DataFrame, viewers: DataFrame
) -> DataFrame:
    """Compute the rating error metrics per ``segment`` of each ``dimension``: gender, occupation and age by decade."""
    dimensions = {
        "gender": F.lower(F.trim("gender")),
        "occupation": F.lower(F.trim("occupation")),
        "age": (F.floor(F.col("age") / 10) * 10).cast("string"),
    }
    labels = {
        name: F.when(value != "", value).otherwise("unknown")
        for name, value in dimensions.items()
    }
    segments = [
        F.struct(F.lit(name).alias("dimension"), value.alias("segment"))
        for name, value in labels.items()
    ]
    return (
        compute_error_sums(predictions, "user_id")
        .join(viewers, "user_id", "left")
        .select("*", F.inline(F.array(*segments)))
        .groupBy("dimension", "segment")
        .agg(*error_metric_exprs())
    )


def get_relevant_items(ratings: DataFrame) -> DataFrame:
    """Return the distinct user-movie pairs where the user liked the movie."""
    return (
        filter_valid_ratings(ratings)
        .where(is_liked())
        .select("user_id", "item_id")
        .distinct()
    )


def compute_ranking_metrics(
    recs: DataFrame, relevant: DataFrame, k_values: Sequence[int] = K_VALUES
) -> DataFrame:
    """Compute mean precision, recall and F1 per model and ``k``.

    Means are taken over the ``n_users`` with both recommendations and a relevant movie, and are 0 if there are none.
    Precision divides by ``k`` even if the list is shorter. ``n_hits`` is summed across users.
    """
    hits = {k: F.count_if(F.col("hit") & (F.col("rank") <= k)) for k in k_values}
    hit_structs = [
        F.struct(F.lit(k).alias("k"), count.alias("hits")) for k, count in hits.items()
    ]
    relevant_counts = relevant.groupBy("user_id").agg(F.count("*").alias("n_relevant"))
    user_metrics = {
        "precision": F.when(
            F.col("n_relevant").isNotNull(), F.col("hits") / F.col("k")
        ),
        "recall": F.col("hits") / F.col("n_relevant"),
        "f1": 2 * F.col("hits") / (F.col("k") + F.col("n_relevant")),
    }
    return (
        recs.where(F.col("rank") <= max(k_values))
        .join(relevant.withColumn("hit", F.lit(True)), ["user_id", "item_id"], "left")
        .groupBy("model_name", "user_id")
        .agg(F.array(*hit_structs).alias("cuts"))
        .join(relevant_counts, "user_id", "left")
        .select("model_name", "n_relevant", F.inline("cuts"))
        .groupBy("model_name", "k")
        .agg(
            F.count("n_relevant").alias("n_users"),
            F.sum("hits").alias("n_hits"),
            *(
                F.coalesce(F.avg(value), F.lit(0.0)).alias(f"{name}_at_k")
                for name, value in user_metrics.items()
            ),
        )
    )


def count_ratings_per_item(ratings: DataFrame) -> DataFrame:
    """Return ``n_ratings`` for each rated movie, used as the baseline for coverage and novelty."""
    return ratings.groupBy("item_id").agg(F.count("*").alias("n_ratings"))


def compute_coverage_and_novelty(
    recs: DataFrame, rating_counts: DataFrame, n_items: int | None = None
) -> DataFrame:
    """Compute coverage and novelty over all rows of ``recs``, pre-aggregating per movie before the join.

    ``coverage`` is ``unique_items`` divided by ``n_items``, which defaults to the number of movies in
    ``rating_counts``. A recommendation's novelty is log2 of the ratio of the maximum ``n_ratings`` to its movie's.
    """
    catalog_size = (
        rating_counts.agg(F.count("*")).scalar() if n_items is None else F.lit(n_items)
    )
    max_count = rating_counts.agg(F.max("n_ratings")).scalar()
    return (
        recs.groupBy("model_name", "item_id")
        .agg(
            F.count("*").alias("entries"), F.count_if(F.col("rank") == 1).alias("lists")
        )
        .join(rating_counts, "item_id", "left")
        .withColumn(
            "novelty",
            F.coalesce(F.log2(max_count / F.col("n_ratings")), F.lit(UNRATED_NOVELTY)),
        )
        .groupBy("model_name")
        .agg(
            F.sum("lists").alias("n_users"),
            F.count("*").alias("unique_items"),
            (F.sum(F.col("novelty") * F.col("entries")) / F.sum("entries")).alias(
                "avg_novelty"
            ),
            F.sum("entries").alias("n_evaluated"),
        )
        .withColumn(
            "coverage",
            F.coalesce(F.try_divide("unique_items", catalog_size), F.lit(0.0)),
        )
    )


def intra_list_diversity(
    recs: DataFrame, index: TextIndex, n_lists: int | None = None
) -> DataFrame:
    """Compute intra-list diversity: one minus the mean pairwise cosine similarity of a list's catalogued movies.

    The result is averaged over the ``n_users`` with at least two such movies. The cosines of all ordered pairs sum to
    the squared norm of the list's summed vector minus the individual squared norms, so no self-join is needed.
    ``n_lists`` is an upper bound on the number of lists; without it, ``recs`` is scanned twice.
    """
    counters = {
        "n_known": F.col("terms").isNotNull().cast("long"),
        "n_filled": (F.size("terms") > 0).cast("long"),
    }
    vectors = (
        lookup(recs, index.vectors, "item_id", "left", n_lists)
        .withColumns(counters)
        .repartition("user_id")
    )
    n_pairs = F.col("n_known") * (F.col("n_known") - 1)
    mean_cosine = F.try_divide(
        F.coalesce("squared_length", F.lit(0.0)) - F.col("n_filled"), n_pairs
    )
    diversity = F.least(F.greatest(F.avg(1 - mean_cosine), F.lit(0.0)), F.lit(1.0))
    return (
        sum_term_vectors(vectors, ["model_name", "user_id"], list(counters))
        .groupBy("model_name", "user_id")
        .agg(
            F.sum(F.pow("weight", 2)).alias("squared_length"),
            *(F.sum(name).alias(name) for name in counters),
        )
        .groupBy("model_name")
        .agg(
            F.count_if(n_pairs > 0).alias("n_users"),
            diversity.alias("intra_list_diversity"),
        )
    )


def build_list_metrics_report(
    long_recs: DataFrame,
    short_recs: DataFrame,
    relevant: DataFrame,
    rating_counts: DataFrame,
    index: TextIndex | None = None,
    n_items: int | None = None,
    k_values: Sequence[int] = K_VALUES,
    n_lists: int | None = None,
) -> DataFrame:
    """Build a wide-format report with one row per model.

    Ranking metrics use ``long_recs``. Coverage, novelty and, if ``index`` is given, diversity use ``short_recs``.
    """
    agg_exprs = [
        F.max(F.when(F.col("k") == k, F.col(f"{metric}_at_k"))).alias(
            f"{metric}_at_{k}"
        )
        for metric in RANKING_METRICS
        for k in k_values
    ]
    coverage = compute_coverage_and_novelty(short_recs, rating_counts, n_items).select(
        "model_name", "coverage", "unique_items", "avg_novelty", "n_evaluated"
    )
    report = (
        compute_ranking_metrics(long_recs, relevant, k_values)
        .groupBy("model_name")
        .agg(*agg_exprs)
        .join(coverage, "model_name")
    )
    if index is None:
        return report
    return report.join(
        intra_list_diversity(short_recs, index, n_lists).drop("n_users"), "model_name"
    )
