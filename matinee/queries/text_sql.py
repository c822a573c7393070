"""Reference SQL for the text queries."""

MOVIE_TEXT_EXPR = (
    "concat_ws(' ', replace(genres, '|', ' '), title, 'year_' || release_year)"
)


def term_count_ctes(text_expr: str, movies: str = "movies") -> str:
    return rf"""
    words AS (
        SELECT item_id, unnest(found) AS word, generate_subscripts(found, 1) AS place
        FROM (SELECT item_id, regexp_extract_all(lower({text_expr}), '[\p{{L}}\p{{N}}_]{{2,}}') AS found FROM {movies})),
    kept_words AS (SELECT * FROM words ANTI JOIN stop_words USING (word)),
    term_counts AS MATERIALIZED (
        SELECT item_id, term, count(*) AS n
        FROM (SELECT item_id, word AS term FROM kept_words
              UNION ALL
              SELECT item_id, word || ' ' || lead(word) OVER (PARTITION BY item_id ORDER BY place) FROM kept_words)
        WHERE term IS NOT NULL GROUP BY ALL)"""


def tfidf_ctes(text_expr: str = MOVIE_TEXT_EXPR, movies: str = "movies") -> str:
    """Build the ``catalogue``, ``vocabulary`` and TF-IDF ``vectors`` CTEs."""
    return f"""
    catalogue AS MATERIALIZED (SELECT * FROM {movies}),
    {term_count_ctes(text_expr, "catalogue")},
    vocabulary AS (
        SELECT term, sum(n)::BIGINT AS total_count, count(*) AS movie_count,
               ln((1 + (SELECT count(*) FROM catalogue)) / (1 + count(*))) + 1 AS idf
        FROM term_counts GROUP BY term ORDER BY total_count DESC, term LIMIT 1000),
    vectors AS MATERIALIZED (
        SELECT item_id, term, n * idf / sqrt(sum(pow(n * idf, 2)) OVER (PARTITION BY item_id)) AS weight
        FROM term_counts JOIN vocabulary USING (term))"""


EXTRACT_YEAR = r"""
    SELECT item_id, try_cast(regexp_extract(title, '\(([0-9]{4})\)', 1) AS INT) AS title_year FROM movies"""
PROCESS_GENRES = r"""
    SELECT item_id, list_filter(
        list_transform(
            regexp_split_to_array(coalesce(genres, ''), '[|;,]'),
            lambda piece: lower(regexp_replace(piece, '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$', '', 'g'))),
        lambda name: name <> '') AS genre_list
    FROM movies"""
EXTRACT_KEYWORDS = f"""
    WITH {term_count_ctes("plot")},
    chosen AS (
        SELECT item_id, list_sort(list(term ORDER BY n DESC, term)[:10]) AS keywords FROM term_counts GROUP BY ALL)
    SELECT item_id, coalesce(keywords, []) AS keywords FROM movies LEFT JOIN chosen USING (item_id)"""
CONTENT_FEATURES = f"SELECT item_id, {MOVIE_TEXT_EXPR} AS content_text FROM movies"
TFIDF_VOCABULARY = f"WITH {tfidf_ctes()} SELECT * FROM vocabulary"
TFIDF_VECTORS = f"WITH {tfidf_ctes()} SELECT * FROM vectors"
