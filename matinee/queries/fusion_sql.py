"""Reference SQL for the fusion and explanation queries."""

from matinee.operators.explain import CONTENT_REASON, NEIGHBOR_REASON
from matinee.queries.content_sql import COSINE_CTES, most_similar_sql
from matinee.queries.neighbors_sql import (
    REQUESTED_PAIRS,
    knn_predictions_sql,
    similarity_ctes,
)
from matinee.queries.preparation_sql import top_n_sql, matrix
from matinee.queries.text_sql import tfidf_ctes

MEMBER_LISTS_CTE = """
    lists AS MATERIALIZED (
        SELECT *, (row_number() OVER (PARTITION BY model_name, user_id ORDER BY score DESC, item_id))::INT AS rank
        FROM (SELECT DISTINCT * FROM member_lists WHERE isfinite(score)))"""


def weighted_hybrid_sql(cf_weight: str, content_weight: str) -> str:
    return top_n_sql(
        f"""(
        SELECT user_id, item_id,
               sum(score * CASE model_name WHEN 'content' THEN {content_weight} ELSE {cf_weight} END) AS score
        FROM lists WHERE rank <= 30 AND model_name IN ('cf_user', 'mf_svd', 'content') GROUP BY ALL)"""
    )


HYBRID_WEIGHTED = f"WITH {MEMBER_LISTS_CTE} SELECT user_id, rank, item_id, score FROM {weighted_hybrid_sql('0.35', '0.3')}"
HYBRID_SWITCHING = f"""
    WITH {MEMBER_LISTS_CTE}, {matrix()}
    SELECT user_id, rank, item_id, score, model_name AS source, coalesce(n, 0) AS n_rated
    FROM lists LEFT JOIN (SELECT user_id, count(*) AS n FROM cells GROUP BY ALL) USING (user_id)
    WHERE rank <= 10 AND model_name = CASE WHEN n >= 10 THEN 'mf_svd' ELSE 'content' END"""
HYBRID_MIXED = f"""
    WITH {MEMBER_LISTS_CTE},
    quotas(model_name, turn, quota) AS (VALUES ('cf_user', 1, 4), ('mf_svd', 2, 3), ('content', 3, 3)),
    firsts AS (
        SELECT user_id, item_id, score, model_name, turn, rank AS place
        FROM lists JOIN quotas USING (model_name) WHERE rank <= quota
        QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY turn) = 1)
    SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY turn, place))::INT AS rank, item_id, score,
           model_name AS source
    FROM firsts"""
ENSEMBLE_RANK_VOTE = f"""
    WITH {MEMBER_LISTS_CTE},
    ballots AS (
        SELECT user_id, item_id, max(rank) OVER (PARTITION BY model_name, user_id) - rank + 1 AS points
        FROM lists WHERE rank <= 20),
    totals AS (SELECT user_id, item_id, sum(points)::BIGINT AS points FROM ballots GROUP BY ALL)
    SELECT user_id, rank, item_id, points FROM {top_n_sql("totals", score="points")}"""
ENSEMBLE_SCORE_VOTE = f"""
    WITH {MEMBER_LISTS_CTE},
    means AS (
        SELECT user_id, item_id, avg(score) AS score, count(*)::INT AS vote_count
        FROM lists WHERE rank <= 20 GROUP BY ALL)
    SELECT user_id, rank, item_id, score, vote_count FROM {top_n_sql("means", tie="vote_count DESC, item_id")}"""
EXPLAIN_RECOMMENDATIONS = f"""
    WITH {matrix()}, {similarity_ctes("user")}, {tfidf_ctes()}, {COSINE_CTES},
    tried AS (
        SELECT user_id, item_id AS query_item_id FROM cells WHERE rating >= 4
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY item_id) <= 3),
    found AS (
        SELECT user_id, item_id, min(query_item_id) AS liked_item_id,
               arg_min(similarity, query_item_id) AS liked_similarity
        FROM tried JOIN {most_similar_sql(20)} USING (query_item_id) GROUP BY ALL)
    SELECT user_id, item_id, predicted_rating AS cf_score, coalesce(round(cf_score, 9) > 3.5, false) AS cf_reason,
           liked_item_id, liked_similarity,
           list_filter([CASE WHEN cf_reason THEN printf('{NEIGHBOR_REASON}', round(cf_score, 9) + 1e-12) END,
                        printf('{CONTENT_REASON}', liked_item_id, round(liked_similarity, 9) + 1e-12)],
                       lambda reason: reason IS NOT NULL) AS reasons
    FROM {knn_predictions_sql("user", REQUESTED_PAIRS)} LEFT JOIN found USING (user_id, item_id)"""
