"""Queries that evaluate stored models and externally supplied recommendations against subsequent ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matinee.models import NeighborModel
from matinee.operators import metrics
from matinee.operators.experiments import paired_precision_test
from matinee.operators.fusion import rank_candidates
from matinee.plans import comparison
from matinee.plans.evaluation import (
    LIST_SIZE,
    evaluate_candidates,
    predict_distinct_ratings,
)
from matinee.queries.inputs import (
    build_catalogue_index,
    read_rating_history,
    read_recent_ratings,
    load_factor_predictor,
)
from matinee.runtime import counted, run_in_parallel, materialize, scratch_folder
from matinee.sources.tables import read_table


def eval_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the stored factor model's rating error, overall and for each cold-start fallback."""
    ratings, n_ratings = counted(
        metrics.deduplicate_ratings(read_recent_ratings(spark, folder))
    )
    predictions = load_factor_predictor(spark, folder).with_predictions(
        ratings, busiest=n_ratings
    )
    return metrics.compute_rating_error_by_source(predictions)


def eval_rating_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the item-based model's rating error by gender, occupation and age to find underperforming segments."""
    model = NeighborModel("item_based").fit(read_rating_history(spark, folder))
    predictions = predict_distinct_ratings(model, read_recent_ratings(spark, folder))
    return metrics.compute_rating_error_by_segment(
        predictions, read_table(spark, folder, "viewers")
    )


def eval_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's precision, recall and F1 at 5, 10 and 20 against the movies users later liked."""
    lists = _lists(spark, folder, max(metrics.K_VALUES))
    return metrics.compute_ranking_metrics(
        lists, metrics.get_relevant_items(read_recent_ratings(spark, folder))
    ).drop("n_hits")


def eval_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of the rated catalogue covered by each model's top-10 recommendations."""
    return _compute_coverage_and_novelty(spark, folder).select(
        "model_name", "n_users", "unique_items", "coverage"
    )


def eval_novelty(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the novelty of each model's top-10 recommendations. Movies with fewer ratings are more novel."""
    return _compute_coverage_and_novelty(spark, folder).select(
        "model_name", "n_evaluated", "avg_novelty"
    )


def eval_intra_list_diversity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the content-based intra-list diversity of each model's top-10 recommendations."""
    jobs = [
        lambda: counted(_lists(spark, folder, LIST_SIZE)),
        lambda: build_catalogue_index(spark, folder),
    ]
    (lists, n_entries), index = run_in_parallel(spark, jobs)
    return metrics.intra_list_diversity(lists, index, n_entries)


def eval_all(spark: SparkSession, folder: str) -> DataFrame:
    """Build a report of each model's ranking metrics, coverage, novelty and diversity, and also write it as JSON."""
    return evaluate_candidates(
        read_table(spark, folder, "member_lists"),
        read_rating_history(spark, folder),
        read_recent_ratings(spark, folder),
        build_catalogue_index(spark, folder),
        scratch_folder(spark, "list-metrics"),
    )


def tune_hybrid_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Tune the weights of the collaborative and content-based scores against the movies users later liked."""
    return comparison.tune_hybrid_weights(
        read_table(spark, folder, "member_lists"), read_recent_ratings(spark, folder)
    )


def ab_test_models(spark: SparkSession, folder: str) -> DataFrame:
    """Run a paired significance test on per-user precision at 10 for every pair of models."""
    lists = _lists(spark, folder, LIST_SIZE)
    relevant = metrics.get_relevant_items(read_recent_ratings(spark, folder))
    return paired_precision_test(lists, relevant, LIST_SIZE)


def _lists(spark: SparkSession, folder: str, depth: int) -> DataFrame:
    return rank_candidates(read_table(spark, folder, "member_lists"), depth)


def _compute_coverage_and_novelty(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.compute_coverage_and_novelty(
        _lists(spark, folder, LIST_SIZE),
        materialize(metrics.count_ratings_per_item(read_rating_history(spark, folder))),
    )
