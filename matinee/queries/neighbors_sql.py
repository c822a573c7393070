"""Reference SQL for the KNN queries, using a self-join over all co-ratings."""

from matinee.queries.preparation_sql import top_n_sql, matrix

OTHER_SIDE = {"user": "item", "item": "user"}
REQUESTED_PAIRS = """(
    SELECT DISTINCT user_id, item_id FROM pair_requests WHERE user_id IS NOT NULL AND item_id IS NOT NULL)"""
REQUESTING_USERS = (
    "(SELECT DISTINCT user_id FROM rec_requests WHERE user_id IS NOT NULL)"
)


def similarity_ctes(side: str, min_common: int = 1) -> str:
    return f"""
    unit_cells AS (SELECT *, rating / sqrt(sum(rating * rating) OVER (PARTITION BY {side}_id)) AS weight FROM cells),
    similarities AS MATERIALIZED (
        SELECT a.{side}_id, b.{side}_id AS neighbor_id, count(*) AS n_common, sum(a.weight * b.weight) AS similarity
        FROM unit_cells a JOIN unit_cells b USING ({OTHER_SIDE[side]}_id) WHERE a.{side}_id <> b.{side}_id
        GROUP BY ALL HAVING count(*) >= {min_common})"""


def knn_predictions_sql(side: str, pairs: str, k: int = 50) -> str:
    """Build a ``predicted_rating`` subquery. Requires distinct ``pairs`` and the matrix and similarity CTEs."""
    value_expr, prediction_expr = (
        ("rating - mean", "u.mean + vote") if side == "user" else ("rating", "vote")
    )
    neighbors = f"""(
        SELECT user_id, item_id, neighbor_id, similarity, value
        FROM {pairs}
        JOIN (SELECT {side}_id AS neighbor_id, {OTHER_SIDE[side]}_id, {value_expr} AS value
              FROM cells JOIN user_means USING (user_id)) USING ({OTHER_SIDE[side]}_id)
        JOIN similarities USING ({side}_id, neighbor_id))"""
    return f"""(
    SELECT user_id, item_id,
           CASE WHEN u.mean IS NULL THEN (SELECT avg(rating) FROM history)
                WHEN i.mean IS NULL THEN u.mean
                WHEN vote IS NULL THEN {side[0]}.mean
                ELSE least(greatest({prediction_expr}, 1), 5) END AS predicted_rating
    FROM {pairs}
    LEFT JOIN user_means u USING (user_id)
    LEFT JOIN item_means i USING (item_id)
    LEFT JOIN (SELECT user_id, item_id, sum(similarity * value) / sum(similarity) AS vote
               FROM {top_n_sql(neighbors, "user_id, item_id", k, "similarity", "neighbor_id")} GROUP BY ALL)
    USING (user_id, item_id))"""


def knn_recommendation_ctes(side: str, users: str, n: int) -> str:
    """Build the KNN recommendation CTEs, ending in ``lists``. Requires the matrix and similarity CTEs."""
    return f"""
    unseen AS MATERIALIZED (
        SELECT user_id, item_id FROM (SELECT user_id FROM {users} SEMI JOIN user_means USING (user_id)), item_means
        EXCEPT SELECT user_id, item_id FROM cells),
    neighbor_scores AS (
        SELECT user_id, item_id, predicted_rating AS score, 'model' AS source FROM {knn_predictions_sql(side, "unseen")}
        UNION ALL
        SELECT user_id, item_id, score, 'popular'
        FROM (SELECT user_id FROM {users} ANTI JOIN user_means USING (user_id)), popularity),
    lists AS MATERIALIZED {top_n_sql("neighbor_scores", n=n)}"""


def similar_pairs_sql(side: str, matrix_ctes: str = matrix()) -> str:
    return f"""
    WITH {matrix_ctes}, {similarity_ctes(side, 5)}
    SELECT {side}_id AS {side}_a, neighbor_id AS {side}_b, n_common, similarity
    FROM similarities WHERE {side}_id < neighbor_id"""


def _nearest_neighbors_sql(side: str) -> str:
    return f"""
    WITH {matrix()}, {similarity_ctes(side)}
    SELECT {side}_id, rank, neighbor_id, similarity
    FROM {top_n_sql("similarities", f"{side}_id", 50, "similarity", "neighbor_id")}"""


def _knn_recommendations_sql(side: str) -> str:
    return f"""
    WITH {matrix()}, {similarity_ctes(side)}, {knn_recommendation_ctes(side, REQUESTING_USERS, 10)}
    SELECT user_id, rank, item_id, score, source FROM lists"""


USER_SIMILARITY = similar_pairs_sql("user")
ITEM_SIMILARITY = similar_pairs_sql("item")
USER_NEIGHBORS = _nearest_neighbors_sql("user")
ITEM_NEIGHBORS = _nearest_neighbors_sql("item")
PREDICT_USER_KNN = f"WITH {matrix()}, {similarity_ctes('user')} SELECT * FROM {knn_predictions_sql('user', REQUESTED_PAIRS)}"
PREDICT_ITEM_KNN = f"WITH {matrix()}, {similarity_ctes('item')} SELECT * FROM {knn_predictions_sql('item', REQUESTED_PAIRS)}"
RECOMMEND_USER_KNN = _knn_recommendations_sql("user")
RECOMMEND_ITEM_KNN = _knn_recommendations_sql("item")
RECOMMEND_POPULAR = f"""
    WITH {matrix()}
    SELECT user_id, rank, item_id, score
    FROM (SELECT user_id FROM viewers ANTI JOIN user_means USING (user_id)), {top_n_sql("popularity", "true")}"""
SERVE_KNN_REQUESTS = f"""
    WITH {matrix()}, {similarity_ctes("user")},
    requests AS (
        SELECT DISTINCT request_id, user_id, least(coalesce(list_size, 10), 100) AS wanted,
               coalesce(exclude_seen, true) AS exclude_seen
        FROM rec_requests),
    pairs AS MATERIALIZED (
        SELECT user_id, item_id FROM (FROM {REQUESTING_USERS} SEMI JOIN user_means USING (user_id)), item_means),
    scores AS (
        SELECT request_id, wanted, user_id, item_id, predicted_rating AS score, 'model' AS source
        FROM requests JOIN {knn_predictions_sql("user", "pairs")} USING (user_id) LEFT JOIN cells USING (user_id, item_id)
        WHERE rating IS NULL OR NOT exclude_seen
        UNION ALL
        SELECT request_id, wanted, user_id, item_id, score, 'popular'
        FROM (FROM requests ANTI JOIN user_means USING (user_id)), popularity)
    SELECT request_id, rank, user_id, item_id, score, source FROM {top_n_sql("scores", "request_id", "wanted")}"""
