"""SQL queries that train and validate the models that do not require matrix factorisation."""

from itertools import product

from matinee.queries.content_sql import COSINE_CTES, content_lists
from matinee.queries.evaluation_sql import ERROR_AGGREGATES, diversity_sql, report
from matinee.queries.neighbors_sql import (
    knn_recommendation_ctes,
    knn_predictions_sql,
    similarity_ctes,
)
from matinee.queries.preparation_sql import (
    min_ratings_filter_sql,
    folds,
    matrix,
    split,
    valid_ratings_sql,
)
from matinee.queries.text_sql import tfidf_ctes

TEST_USERS = "(SELECT DISTINCT user_id FROM test)"
TEST_PAIRS = "(SELECT DISTINCT user_id, item_id FROM test)"
NAMED_LISTS = "(SELECT 'model' AS model_name, * FROM lists)"
SPLIT_COUNT_EXPRS = (
    "(SELECT count(*) FROM history) AS n_train, (SELECT count(*) FROM test) AS n_test"
)


def holdout(relation: str, test_condition: str = "split = 'test'") -> str:
    return f"""
    divided AS MATERIALIZED (SELECT *, {test_condition} AS is_test FROM {relation}),
    test AS (SELECT * FROM divided WHERE is_test),
    {matrix("(SELECT * FROM divided WHERE NOT is_test)")}"""


def train_content_sql(ratings: str, text_vector_ctes: str) -> str:
    return f"""
    WITH {holdout(split(min_ratings_filter_sql(ratings)))}, {text_vector_ctes}, {COSINE_CTES}, {content_lists(TEST_USERS, 20)}
    SELECT {SPLIT_COUNT_EXPRS}, coalesce(COLUMNS(* EXCLUDE (model_name, n_users)), 0)
    FROM (SELECT 'model' AS model_name)
    LEFT JOIN {report("test", NAMED_LISTS, "catalogue")} USING (model_name)
    LEFT JOIN {diversity_sql(NAMED_LISTS)} USING (model_name)"""


def _rating_error_sql(side: str, k: int = 50) -> str:
    return f"(SELECT {ERROR_AGGREGATES} FROM test JOIN {knn_predictions_sql(side, TEST_PAIRS, k)} USING (user_id, item_id))"


def _train_knn_sql(side: str, holdout_ctes: str) -> str:
    return f"""
    WITH {holdout_ctes}, {similarity_ctes(side)}, {knn_recommendation_ctes(side, TEST_USERS, 20)}
    SELECT {SPLIT_COUNT_EXPRS}, rmse, mae, coalesce(COLUMNS(* EXCLUDE (model_name, n_predictions, rmse, mae)), 0)
    FROM (SELECT 'model' AS model_name, * FROM {_rating_error_sql(side)})
    LEFT JOIN {report("test", NAMED_LISTS)} USING (model_name)"""


def _cross_validate_knn_sql(side: str) -> str:
    ctes_by_fold = {
        fold: holdout(
            folds(min_ratings_filter_sql(valid_ratings_sql())), f"fold = {fold}"
        )
        for fold in range(1, 6)
    }
    return " UNION ALL ".join(
        f"SELECT {fold} AS fold, * FROM ({_train_knn_sql(side, ctes)})"
        for fold, ctes in ctes_by_fold.items()
    )


def _baseline_errors_sql(fold: int) -> str:
    return f"""(
    WITH {holdout(folds(min_ratings_filter_sql(valid_ratings_sql())), f"fold = {fold}")},
    guesses AS (
        SELECT rating, baseline,
               coalesce(CASE baseline WHEN 'user_mean' THEN u.mean WHEN 'item_mean' THEN i.mean END,
                        (SELECT avg(rating) FROM history)) AS predicted_rating
        FROM test LEFT JOIN user_means u USING (user_id) LEFT JOIN item_means i USING (item_id),
             unnest(['global_mean', 'user_mean', 'item_mean']) AS baselines(baseline))
    SELECT {fold} AS fold, baseline, {ERROR_AGGREGATES} FROM guesses GROUP BY baseline)"""


def _knn_setting_errors_sql(side: str, k: int, min_common: int) -> str:
    return f"""(
    WITH {similarity_ctes(side, min_common)}
    SELECT '{side}_based' AS method, {k} AS k_neighbors, {min_common} AS min_common, * FROM {_rating_error_sql(side, k)})"""


TRAIN_USER_KNN = _train_knn_sql(
    "user", holdout(split(min_ratings_filter_sql(valid_ratings_sql())))
)
TRAIN_ITEM_KNN = _train_knn_sql(
    "item", holdout(split(min_ratings_filter_sql(valid_ratings_sql())))
)
TRAIN_CONTENT = train_content_sql(valid_ratings_sql(), tfidf_ctes())
CROSS_VALIDATE_BASELINES = " UNION ALL ".join(map(_baseline_errors_sql, range(1, 6)))
CROSS_VALIDATE_USER_KNN = _cross_validate_knn_sql("user")
CROSS_VALIDATE_ITEM_KNN_SUMMARY = f"""
    SELECT metric, count(value)::INT AS n_folds, avg(value) AS mean_value, stddev_samp(value) AS std_value
    FROM (SELECT COLUMNS(* EXCLUDE (fold, n_train, n_test))::DOUBLE FROM ({_cross_validate_knn_sql("item")}))
    UNPIVOT INCLUDE NULLS (value FOR metric IN (*))
    GROUP BY metric"""
COMPARE_KNN_SETTINGS = f"""
    WITH {holdout(split(min_ratings_filter_sql(valid_ratings_sql(), 5)))}
    SELECT * FROM ({" UNION ALL ".join(_knn_setting_errors_sql(*params) for params in product(("user", "item"), (20, 50), (1, 5)))})"""
