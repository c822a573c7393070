"""Reference SQL for feed validation and incremental merges. All results are recomputed from scratch."""

from matinee.queries.content_sql import COSINE_CTES, SIMILAR_MOVIES, most_similar_sql
from matinee.queries.factors_sql import (
    ALL_VALID_RATINGS,
    FOLD_IN_USERS,
    RECOMMEND_FROM_FACTORS,
    VALID_FACTORS_PREDICATE,
)
from matinee.queries.neighbors_sql import similar_pairs_sql
from matinee.queries.preparation_sql import top_n_sql, matrix, valid_ratings_sql
from matinee.queries.text_sql import MOVIE_TEXT_EXPR, TFIDF_VOCABULARY, term_count_ctes
from matinee.sources.feeds import GENRE_NAMES

PARSED_FEED_CTES = r"""
    decoded AS (
        SELECT line_id, feed, file_name,
               [chr(('0x' || code)::INT) FOR code IN regexp_extract_all(hex(line_bytes), '..')] AS letters,
               regexp_replace(array_to_string(letters, ''), '\r$', '') AS line
        FROM raw_lines WHERE feed IN ('ratings', 'movies', 'viewers')),
    cut AS (
        SELECT *, string_split(line, CASE feed WHEN 'ratings' THEN chr(9) ELSE '|' END) AS f,
               [trim(field, ' ') FOR field IN f] AS t
        FROM decoded),
    judged AS MATERIALIZED (
        SELECT *, CASE
            WHEN line = '' THEN 'empty'
            WHEN len(f) <> CASE feed WHEN 'ratings' THEN 4 WHEN 'movies' THEN 24 ELSE 5 END THEN 'bad_shape'
            WHEN t[1] NOT SIMILAR TO '[0-9]{1,18}' THEN 'bad_value'
            WHEN feed = 'viewers' AND t[2] NOT SIMILAR TO '[0-9]{0,9}' THEN 'bad_value'
            WHEN feed = 'ratings' AND NOT (t[2] SIMILAR TO '[0-9]{1,18}' AND t[3] SIMILAR TO '[0-9]+(\.[0-9]+)?'
                 AND try_cast(t[3] AS DOUBLE) BETWEEN 1 AND 5 AND t[4] SIMILAR TO '[0-9]{0,18}') THEN 'bad_value'
            ELSE 'accepted' END AS verdict
        FROM cut),
    rating_lines AS MATERIALIZED (
        SELECT file_name, t[1]::BIGINT AS user_id, t[2]::BIGINT AS item_id, t[3]::DOUBLE AS rating,
               nullif(t[4], '')::BIGINT AS rated_at
        FROM judged WHERE feed = 'ratings' AND verdict = 'accepted'),
    movie_lines AS MATERIALIZED (
        SELECT line_id, t[1]::BIGINT AS item_id, nullif(f[2], '') AS title, nullif(f[3], '') AS release_date,
               nullif(f[4], '') AS video_release_date, nullif(f[5], '') AS url,
               [place FOR place IN range(19) IF t[6 + place] = '1'] AS flags, array_to_string(flags, '|') AS genres
        FROM judged WHERE feed = 'movies' AND verdict = 'accepted'),
    viewer_lines AS MATERIALIZED (
        SELECT t[1]::BIGINT AS user_id, nullif(t[2], '')::INT AS age, nullif(f[3], '') AS gender,
               nullif(f[4], '') AS occupation, nullif(f[5], '') AS zip_code
        FROM judged WHERE feed = 'viewers' AND verdict = 'accepted')"""

VALIDATE_DATA_FOLDER = f"""
    WITH {PARSED_FEED_CTES},
    orphans AS (
        SELECT 'ratings' AS feed, file_name,
               count(*) FILTER (user_id NOT IN (SELECT user_id FROM viewer_lines)) AS users,
               count(*) FILTER (item_id NOT IN (SELECT item_id FROM movie_lines)) AS items
        FROM rating_lines GROUP BY file_name)
    SELECT feed, file_name, count(*) AS n_lines, count(*) FILTER (verdict = 'empty') AS n_empty,
           count(*) FILTER (verdict = 'bad_shape') AS n_bad_shape,
           count(*) FILTER (verdict = 'bad_value') AS n_bad_value,
           count(*) FILTER (verdict = 'accepted') AS n_accepted,
           coalesce(max(users), 0) AS n_unknown_user, coalesce(max(items), 0) AS n_unknown_movie
    FROM judged LEFT JOIN orphans USING (feed, file_name) GROUP BY ALL"""
UPSERT_MOVIES = f"""
    WITH {PARSED_FEED_CTES},
    changes AS (
        SELECT item_id, title, array_to_string([{list(GENRE_NAMES)}[place + 1] FOR place IN flags], '|') AS genres,
               CASE WHEN right(release_date, 4) SIMILAR TO '[0-9]{{4}}' THEN right(release_date, 4)::INT END
               AS release_year
        FROM movie_lines QUALIFY line_id = max(line_id) OVER (PARTITION BY item_id))
    SELECT c.*, director, cast_names, plot, CASE WHEN m.item_id IS NULL THEN 'inserted' ELSE 'updated' END AS status
    FROM changes c LEFT JOIN movies m ON m.item_id = c.item_id
    UNION ALL
    SELECT *, 'kept' FROM movies ANTI JOIN changes USING (item_id)"""
MERGE_RATING_CELLS = f"""
    SELECT user_id, item_id, avg(rating) AS rating, count(*) AS n_ratings, max(rated_at) AS last_rated_at,
           CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'kept' END AS status
    FROM (SELECT *, false AS is_new FROM {valid_ratings_sql()} UNION ALL SELECT *, true FROM {valid_ratings_sql("recent_ratings")})
    GROUP BY ALL"""
REFRESH_ITEM_SIMILARITY = f"""
    SELECT rebuilt.*, earlier.n_common IS NULL AS is_new
    FROM ({similar_pairs_sql("item", matrix(ALL_VALID_RATINGS))}) rebuilt
    LEFT JOIN ({similar_pairs_sql("item")}) earlier USING (item_a, item_b)"""
REFRESH_RECOMMENDATIONS = f"""
    WITH earlier AS MATERIALIZED ({RECOMMEND_FROM_FACTORS}),
    folded AS MATERIALIZED (SELECT * FROM ({FOLD_IN_USERS}) SEMI JOIN viewers USING (user_id)),
    scored AS (
        SELECT user_id, item_id, mean_rating + list_dot_product(u.factors, i.factors) AS score
        FROM folded u, (SELECT * FROM movie_factors WHERE {VALID_FACTORS_PREDICATE}) i),
    unseen AS (SELECT * FROM scored ANTI JOIN {ALL_VALID_RATINGS} USING (user_id, item_id)),
    renewed AS {top_n_sql("unseen")}
    SELECT user_id, r.rank, item_id, r.score, 'model' AS source, true AS refreshed, e.rank IS NULL AS is_new
    FROM renewed r LEFT JOIN earlier e USING (user_id, item_id)
    UNION ALL
    SELECT *, false, false FROM earlier ANTI JOIN folded USING (user_id)"""
REFRESH_SIMILAR_MOVIES = f"""
    WITH earlier AS MATERIALIZED ({SIMILAR_MOVIES}), known AS MATERIALIZED ({TFIDF_VOCABULARY}),
    merged AS MATERIALIZED ({UPSERT_MOVIES}),
    renewed AS (
        WITH movies AS (SELECT * FROM merged), catalogue AS (SELECT * FROM merged),
        vectors AS MATERIALIZED (
            WITH {term_count_ctes(MOVIE_TEXT_EXPR)}
            SELECT item_id, term, n * idf / sqrt(sum(pow(n * idf, 2)) OVER (PARTITION BY item_id)) AS weight
            FROM term_counts JOIN known USING (term)), {COSINE_CTES}
        SELECT * FROM {most_similar_sql(10)})
    SELECT query_item_id, r.rank, item_id, r.similarity, e.rank IS NULL AS is_new
    FROM renewed r LEFT JOIN earlier e USING (query_item_id, item_id)"""
