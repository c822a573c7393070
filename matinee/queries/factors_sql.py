"""Reference SQL for the queries on stored factors. Learned factors are tested against NumPy instead."""

from matinee.queries.neighbors_sql import REQUESTED_PAIRS
from matinee.queries.preparation_sql import top_n_sql, matrix, valid_ratings_sql

ALL_VALID_RATINGS = f"(SELECT * FROM {valid_ratings_sql()} UNION ALL SELECT * FROM {valid_ratings_sql('recent_ratings')})"
VALID_FACTORS_PREDICATE = "len(factors) = 50 AND len(list_filter(factors, lambda value: isfinite(value))) = 50"
STORED_VECTOR_CTES = f"""
    user_vectors AS (SELECT * FROM user_factors JOIN user_means USING (user_id) WHERE {VALID_FACTORS_PREDICATE}),
    item_vectors AS (SELECT * FROM movie_factors WHERE {VALID_FACTORS_PREDICATE})"""


def factor_predictions_sql(pairs: str) -> str:
    return f"""(
    SELECT r.*,
           CASE WHEN u.factors IS NULL THEN (SELECT avg(rating) FROM history)
                WHEN i.factors IS NULL THEN mean
                ELSE least(greatest(mean + list_dot_product(u.factors, i.factors), 1), 5) END AS predicted_rating,
           CASE WHEN u.factors IS NULL THEN 'global_mean' WHEN i.factors IS NULL THEN 'user_mean' ELSE 'model' END
           AS source
    FROM {pairs} r LEFT JOIN user_vectors u USING (user_id) LEFT JOIN item_vectors i USING (item_id))"""


def factor_scores_sql(requests: str) -> str:
    """Build a subquery scoring all candidates for each row of ``requests`` (``user_id``, ``exclude_seen``)."""
    return f"""(
    SELECT r.*, i.item_id, mean + list_dot_product(u.factors, i.factors) AS score, 'model' AS source
    FROM {requests} r JOIN user_vectors u USING (user_id), item_vectors i
    WHERE NOT (exclude_seen AND EXISTS (SELECT 1 FROM cells c WHERE c.user_id = r.user_id AND c.item_id = i.item_id))
    UNION ALL
    SELECT r.*, item_id, score, 'popular'
    FROM (SELECT * FROM {requests} ANTI JOIN user_vectors USING (user_id)) r, popularity)"""


PREDICT_FROM_FACTORS = f"WITH {matrix()}, {STORED_VECTOR_CTES} SELECT * FROM {factor_predictions_sql(REQUESTED_PAIRS)}"
RECOMMEND_FROM_FACTORS = f"""
    WITH {matrix()}, {STORED_VECTOR_CTES}
    SELECT user_id, rank, item_id, score, source
    FROM {top_n_sql(factor_scores_sql("(SELECT user_id, true AS exclude_seen FROM viewers)"))}"""
FOLD_IN_USERS = f"""
    WITH {matrix(ALL_VALID_RATINGS)}, {STORED_VECTOR_CTES},
    sums AS (
        SELECT user_id, mean, place, count(factors) AS n_movies,
               coalesce(sum((rating - mean) * factors[place]), 0) AS value
        FROM cells JOIN user_means USING (user_id) LEFT JOIN item_vectors USING (item_id), range(1, 51) AS t(place)
        WHERE user_id IN (SELECT user_id FROM {valid_ratings_sql("recent_ratings")}) GROUP BY ALL)
    SELECT user_id, mean AS mean_rating, n_movies, list(value ORDER BY place) AS factors FROM sums GROUP BY ALL"""
