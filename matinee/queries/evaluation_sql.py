"""Reference SQL for the evaluation queries. List metrics read a ``lists`` table with ``model_name`` and ``rank``."""

from matinee.queries.content_sql import COSINE_CTES
from matinee.queries.factors_sql import STORED_VECTOR_CTES, factor_predictions_sql
from matinee.queries.fusion_sql import MEMBER_LISTS_CTE, weighted_hybrid_sql
from matinee.queries.neighbors_sql import knn_predictions_sql, similarity_ctes
from matinee.queries.preparation_sql import matrix, valid_ratings_sql
from matinee.queries.text_sql import tfidf_ctes

VALID_RECENT_RATINGS = valid_ratings_sql("recent_ratings")
ERROR_AGGREGATES = """
    count(predicted_rating) AS n_predictions, sqrt(avg(pow(predicted_rating - rating, 2))) AS rmse,
    avg(abs(predicted_rating - rating)) AS mae"""


def ranking_metrics_sql(test_ratings: str, recommendations: str = "lists") -> str:
    return f"""(
    WITH relevant AS (SELECT DISTINCT user_id, item_id, true AS hit FROM {test_ratings} WHERE rating >= 4),
    per_user AS (
        SELECT model_name, user_id, k, count(hit) FILTER (rank <= k) AS hits
        FROM {recommendations} LEFT JOIN relevant USING (user_id, item_id), (VALUES (5), (10), (20)) AS cuts(k) GROUP BY ALL),
    shares AS (
        SELECT *, CASE WHEN n > 0 THEN hits / k END AS p, hits / n AS r
        FROM per_user LEFT JOIN (SELECT user_id, count(*) AS n FROM relevant GROUP BY ALL) USING (user_id))
    SELECT model_name, k, count(n) AS n_users, coalesce(avg(p), 0) AS precision_at_k,
           coalesce(avg(r), 0) AS recall_at_k,
           coalesce(avg(CASE WHEN hits > 0 THEN 2 * p * r / (p + r) WHEN n > 0 THEN 0 END), 0) AS f1_at_k
    FROM shares GROUP BY ALL)"""


def coverage_and_novelty_sql(
    recommendations: str = "lists", candidates: str = "item_means"
) -> str:
    return f"""(
    SELECT model_name, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS unique_items,
           coalesce(count(DISTINCT item_id) / (SELECT nullif(count(*), 0) FROM {candidates}), 0) AS coverage,
           avg(coalesce(log2((SELECT max(n_ratings) FROM item_means) / n_ratings), 10)) AS avg_novelty,
           count(*) AS n_evaluated
    FROM {recommendations} LEFT JOIN item_means USING (item_id) WHERE rank <= 10 GROUP BY model_name)"""


def diversity_sql(recommendations: str = "lists") -> str:
    return f"""(
    SELECT model_name, count(value) AS n_users, coalesce(avg(value), 0) AS intra_list_diversity
    FROM (SELECT DISTINCT model_name FROM {recommendations})
    LEFT JOIN (SELECT model_name, user_id, 1 - avg(similarity) AS value
               FROM {recommendations} a JOIN {recommendations} b USING (model_name, user_id)
               JOIN cosines c ON c.query_item_id = a.item_id AND c.item_id = b.item_id
               WHERE a.rank < b.rank AND b.rank <= 10 GROUP BY ALL) USING (model_name)
    GROUP BY ALL)"""


def report(
    test_ratings: str, recommendations: str = "lists", candidates: str = "item_means"
) -> str:
    pivot_columns = ", ".join(
        f"max({metric}_at_k) FILTER (k = {k}) AS {metric}_at_{k}"
        for metric in ("precision", "recall", "f1")
        for k in (5, 10, 20)
    )
    return f"""(
    SELECT wide.*, coverage, unique_items, avg_novelty, n_evaluated
    FROM (SELECT model_name, {pivot_columns} FROM {ranking_metrics_sql(test_ratings, recommendations)} GROUP BY ALL) wide
    JOIN {coverage_and_novelty_sql(recommendations, candidates)} USING (model_name))"""


def _weight_grid_sql() -> str:
    queries = (
        f"SELECT {cf_percent} AS model_name, * FROM {weighted_hybrid_sql(f'{cf_percent} / 200', f'1 - {cf_percent} / 100')}"
        for cf_percent in range(0, 101, 10)
    )
    return f"({' UNION ALL '.join(queries)})"


EVAL_RATING = f"""
    WITH {matrix()}, {STORED_VECTOR_CTES}
    SELECT coalesce(source, 'all') AS source, {ERROR_AGGREGATES}
    FROM {factor_predictions_sql(VALID_RECENT_RATINGS)} p WHERE predicted_rating IS NOT NULL GROUP BY ROLLUP (p.source)"""
EVAL_RATING_BY_SEGMENT = f"""
    WITH {matrix()}, {similarity_ctes("item")},
    described AS (
        SELECT rating, predicted_rating, unnest(['gender', 'occupation', 'age']) AS dimension,
               unnest([lower(trim(gender, ' ')), lower(trim(occupation, ' ')), (floor(age / 10) * 10)::BIGINT::VARCHAR])
               AS value
        FROM {VALID_RECENT_RATINGS}
        JOIN {knn_predictions_sql("item", f"(SELECT DISTINCT user_id, item_id FROM {VALID_RECENT_RATINGS})")} USING (user_id, item_id)
        LEFT JOIN viewers USING (user_id) WHERE predicted_rating IS NOT NULL)
    SELECT dimension, coalesce(nullif(value, ''), 'unknown') AS segment, {ERROR_AGGREGATES} FROM described GROUP BY ALL"""
EVAL_RANKING = (
    f"WITH {MEMBER_LISTS_CTE} SELECT * FROM {ranking_metrics_sql(VALID_RECENT_RATINGS)}"
)
EVAL_COVERAGE = f"WITH {MEMBER_LISTS_CTE}, {matrix()} SELECT model_name, n_users, unique_items, coverage FROM {coverage_and_novelty_sql()}"
EVAL_NOVELTY = f"WITH {MEMBER_LISTS_CTE}, {matrix()} SELECT model_name, n_evaluated, avg_novelty FROM {coverage_and_novelty_sql()}"
EVAL_INTRA_LIST_DIVERSITY = f"WITH {MEMBER_LISTS_CTE}, {tfidf_ctes()}, {COSINE_CTES} SELECT * FROM {diversity_sql()}"
EVAL_ALL = f"""
    WITH {MEMBER_LISTS_CTE}, {matrix()}, {tfidf_ctes()}, {COSINE_CTES}
    SELECT * EXCLUDE (n_users) FROM {report(VALID_RECENT_RATINGS)} JOIN {diversity_sql()} USING (model_name)"""
TUNE_HYBRID_WEIGHTS = f"""
    WITH {MEMBER_LISTS_CTE},
    measured AS (
        SELECT model_name::INT AS cf_percent, coalesce(n_users, 0) AS n_users,
               coalesce(precision_at_k, 0) AS precision_at_10, coalesce(recall_at_k, 0) AS recall_at_10
        FROM range(0, 101, 10) AS shares(model_name)
        LEFT JOIN (SELECT * FROM {ranking_metrics_sql(VALID_RECENT_RATINGS, _weight_grid_sql())} WHERE k = 10) USING (model_name))
    SELECT *, row_number() OVER (ORDER BY round(10 * precision_at_10 * n_users) DESC, cf_percent) = 1 AS is_best
    FROM measured"""

AB_TEST_MODELS = f"""
WITH lists AS (
    SELECT * FROM (SELECT DISTINCT * FROM member_lists WHERE isfinite(score))
    QUALIFY row_number() OVER (PARTITION BY model_name, user_id ORDER BY score DESC, item_id) <= 10),
relevant AS (SELECT DISTINCT user_id, item_id, true AS hit FROM {VALID_RECENT_RATINGS} WHERE rating >= 4),
per_list AS (
    SELECT model_name, user_id, count(hit) AS hits FROM lists LEFT JOIN relevant USING (user_id, item_id)
    WHERE user_id IN (SELECT user_id FROM relevant) GROUP BY ALL),
paired AS (
    SELECT a.model_name AS model_a, b.model_name AS model_b, a.hits AS a, b.hits AS b
    FROM per_list a JOIN per_list b USING (user_id)),
models AS (SELECT DISTINCT model_name FROM lists),
tested AS (
    SELECT model_a, model_b, count(a) AS n_users, coalesce(avg(a) / 10, 0) AS precision_a,
           coalesce(avg(b) / 10, 0) AS precision_b, count(*) FILTER (a > b) AS wins_a,
           count(*) FILTER (b > a) AS wins_b, stddev_samp(a - b) / 10 / sqrt(count(a)) AS std_error
    FROM models x(model_a) JOIN models y(model_b) ON model_a < model_b LEFT JOIN paired USING (model_a, model_b)
    GROUP BY ALL)
SELECT *, CASE WHEN precision_a - precision_b > 1.96 * std_error THEN model_a
               WHEN precision_b - precision_a > 1.96 * std_error THEN model_b END AS winner
FROM tested"""
