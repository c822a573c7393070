"""Reference SQL for the content-based queries, using brute-force all-pairs comparison."""

from matinee.queries.neighbors_sql import REQUESTING_USERS
from matinee.queries.preparation_sql import top_n_sql, matrix
from matinee.queries.text_sql import MOVIE_TEXT_EXPR, tfidf_ctes

COSINE_CTES = """
    shared_terms AS (
        SELECT a.item_id AS query_item_id, b.item_id, sum(a.weight * b.weight) AS similarity
        FROM vectors a JOIN vectors b USING (term) GROUP BY ALL),
    cosines AS (
        SELECT query_item_id, item_id, coalesce(similarity, 0) AS similarity
        FROM (SELECT a.item_id AS query_item_id, b.item_id FROM catalogue a, catalogue b)
        LEFT JOIN shared_terms USING (query_item_id, item_id))"""
PROFILE_CTES = """
    liked AS (
        SELECT user_id, item_id, count(*) OVER (PARTITION BY user_id) AS n_liked
        FROM history SEMI JOIN catalogue USING (item_id) WHERE rating >= 4),
    profiles AS MATERIALIZED (
        SELECT user_id, term, sum(weight) / n_liked AS weight, n_liked
        FROM liked JOIN vectors USING (item_id) GROUP BY user_id, term, n_liked)"""


def most_similar_sql(n: int) -> str:
    return top_n_sql(
        "(SELECT * FROM cosines WHERE query_item_id <> item_id)",
        "query_item_id",
        n,
        "similarity",
    )


def content_lists(users: str, n: int) -> str:
    """Build the recommendation CTEs, ending in ``lists``. Requires the rating matrix and text vector CTEs."""
    return f"""
    {PROFILE_CTES},
    unit_profiles AS (
        SELECT user_id, term, weight / sqrt(sum(weight * weight) OVER (PARTITION BY user_id)) AS weight FROM profiles),
    matches AS (
        SELECT user_id, item_id, 5 * sum(p.weight * v.weight) AS score
        FROM unit_profiles p JOIN vectors v USING (term) GROUP BY ALL),
    content_scores AS (
        SELECT user_id, item_id, coalesce(score, 0) AS score, 'profile' AS source
        FROM (SELECT user_id, item_id FROM (SELECT user_id FROM {users} SEMI JOIN liked USING (user_id)), catalogue)
        LEFT JOIN matches USING (user_id, item_id)
        UNION ALL
        SELECT user_id, item_id, mean, 'top_rated'
        FROM (SELECT user_id FROM {users} ANTI JOIN liked USING (user_id)), item_means WHERE n_ratings >= 5),
    lists AS MATERIALIZED {top_n_sql("(SELECT * FROM content_scores ANTI JOIN cells USING (user_id, item_id))", n=n)}"""


USER_PROFILES = f"WITH {matrix()}, {tfidf_ctes()}, {PROFILE_CTES} SELECT user_id, term, weight FROM profiles"
SIMILAR_MOVIES = f"""
    WITH {tfidf_ctes()}, {COSINE_CTES}
    SELECT query_item_id, rank, item_id, similarity, title, genres
    FROM {most_similar_sql(10)} JOIN movies USING (item_id)"""
SIMILAR_MOVIES_BY_CREDITS = f"""
    WITH {tfidf_ctes(f"concat_ws(' ', {MOVIE_TEXT_EXPR}, director, cast_names)")}, {COSINE_CTES}
    SELECT query_item_id, rank, item_id, similarity FROM {most_similar_sql(10)}"""
RECOMMEND_FOR_MOVIE = f"""
    WITH {tfidf_ctes()}, {COSINE_CTES}
    SELECT query_item_id AS page_item_id, rank, item_id, 5 * similarity AS score
    FROM {most_similar_sql(10)} WHERE query_item_id IN (SELECT page_item_id FROM pair_requests)"""
SIMILAR_MOVIES_FROM_SAVED_INDEX = f"""
    SELECT page_item_id AS query_item_id, rank, item_id, score / 5 AS similarity FROM ({RECOMMEND_FOR_MOVIE})"""
MOVIE_PAIR_SIMILARITY = f"""
    WITH {tfidf_ctes()}, {COSINE_CTES}
    SELECT query_item_id AS page_item_id, item_id, similarity
    FROM (SELECT DISTINCT page_item_id AS query_item_id, item_id FROM pair_requests
          WHERE page_item_id IS NOT NULL AND item_id IS NOT NULL)
    LEFT JOIN cosines USING (query_item_id, item_id)"""
RECOMMEND_CONTENT = f"""
    WITH {matrix()}, {tfidf_ctes()}, {content_lists("viewers", 10)}
    SELECT user_id, rank, item_id, score, source FROM lists"""
RECOMMEND_FROM_SAVED_MODEL = f"""
    WITH {matrix()}, {tfidf_ctes()}, {content_lists(REQUESTING_USERS, 10)}
    SELECT user_id, rank, item_id, score, source FROM lists"""
RECOMMEND_TOP_RATED = f"""
    WITH {matrix()}
    SELECT rank, item_id, mean AS score, n_ratings
    FROM {top_n_sql("(SELECT * FROM item_means WHERE n_ratings >= 5)", "true", score="mean")}"""
NEW_MOVIE_AUDIENCES = f"""
    WITH {matrix()}, {tfidf_ctes()}, {content_lists("viewers", 10)}
    SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY round(score, 9) DESC, user_id)::INT AS rank,
           user_id, score
    FROM matches SEMI JOIN viewers USING (user_id) ANTI JOIN history USING (item_id) QUALIFY rank <= 100"""
