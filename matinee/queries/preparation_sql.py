"""Reference SQL for the preparation queries, plus rating fragments shared with the other SQL modules."""


def valid_ratings_sql(table: str = "ratings") -> str:
    return f"(SELECT * FROM {table} WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating BETWEEN 1 AND 5)"


def min_ratings_filter_sql(ratings: str, min_ratings: int = 20) -> str:
    filtered_by_user = f"(SELECT * FROM {ratings} QUALIFY count(*) OVER (PARTITION BY user_id) >= {min_ratings})"
    return f"(SELECT * FROM {filtered_by_user} QUALIFY count(*) OVER (PARTITION BY item_id) >= {min_ratings})"


SPLIT_HASH_EXPR = (
    "md5('42|' || user_id || '|' || item_id || '|' || coalesce(rated_at::VARCHAR, ''))"
)


def split(ratings: str) -> str:
    return f"""(
    SELECT *, CASE WHEN count(*) OVER own > 1
                    AND row_number() OVER (own ORDER BY {SPLIT_HASH_EXPR}, rating) <= (count(*) OVER own + 4) // 5
                   THEN 'test' ELSE 'train' END AS split
    FROM {ratings} WINDOW own AS (PARTITION BY user_id))"""


def folds(ratings: str) -> str:
    return f"""(
    SELECT *, CASE WHEN count(*) OVER () < 5 THEN 5
                   ELSE least((row_number() OVER (ORDER BY {SPLIT_HASH_EXPR}, rating) - 1) // (count(*) OVER () // 5) + 1, 5)
              END::INT AS fold
    FROM {ratings})"""


def matrix(ratings: str = valid_ratings_sql()) -> str:
    """Build CTEs for the matrix cells, user and item means, and item popularity of ``ratings``."""
    return f"""
    history AS MATERIALIZED (SELECT * FROM {ratings}),
    cells AS MATERIALIZED (SELECT user_id, item_id, avg(rating) AS rating FROM history GROUP BY ALL),
    user_means AS (SELECT user_id, avg(rating) AS mean FROM history GROUP BY ALL),
    item_means AS (SELECT item_id, avg(rating) AS mean, count(*) AS n_ratings FROM history GROUP BY ALL),
    popularity AS (
        SELECT item_id, sum(rating) / (SELECT count(*) FROM user_means) AS score FROM cells GROUP BY item_id)"""


def top_n_sql(
    relation: str,
    partition_by: str = "user_id",
    n: int | str = 10,
    score: str = "score",
    tie: str = "item_id",
) -> str:
    """Build a subquery for the top ``n`` rows per partition, with their rank by score rounded to nine decimals."""
    return f"""(
    SELECT *, (row_number() OVER (PARTITION BY {partition_by} ORDER BY round({score}, 9) DESC, {tie}))::INT AS rank
    FROM {relation} QUALIFY rank <= {n})"""


def _dataset_summary_sql(min_ratings: int) -> str:
    return f"""
    SELECT {min_ratings} AS min_ratings, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
           count(DISTINCT item_id) AS n_movies, count(DISTINCT (user_id, item_id)) AS n_cells,
           n_cells / nullif(n_users * n_movies, 0) AS density, avg(rating) AS mean_rating
    FROM {min_ratings_filter_sql(valid_ratings_sql(), min_ratings)}"""


def _rating_core_sql() -> str:
    """Build the k-core query, which prunes users and movies with fewer than 20 ratings until convergence."""
    return f"""
    WITH RECURSIVE peeled AS (
        SELECT *, false AS settled FROM {valid_ratings_sql()}
        UNION ALL
        SELECT user_id, item_id, rating, rated_at, bool_and(enough) OVER () AS settled
        FROM (SELECT *, least(count(*) OVER (PARTITION BY user_id), count(*) OVER (PARTITION BY item_id)) >= 20
                        AS enough
              FROM peeled WHERE NOT settled)
        QUALIFY enough)
    SELECT user_id, item_id, rating, rated_at FROM peeled WHERE settled"""


FILTER_MIN_RATINGS = f"SELECT * FROM {min_ratings_filter_sql(valid_ratings_sql())}"
FILTER_RATING_CORE = _rating_core_sql()
TRAIN_TEST_SPLIT = f"SELECT * FROM {split(valid_ratings_sql())}"
KFOLD_SPLIT = f"SELECT * FROM {folds(valid_ratings_sql())}"
USER_ITEM_MATRIX = f"SELECT user_id, item_id, avg(rating) AS rating, count(*) AS n_ratings FROM {valid_ratings_sql()} GROUP BY ALL"
NORMALIZE_MEAN = f"SELECT *, rating - avg(rating) OVER (PARTITION BY user_id) AS rating_normalized FROM {valid_ratings_sql()}"
NORMALIZE_ZSCORE = f"""
    SELECT *, (rating - avg(rating) OVER own) / (stddev_samp(rating) OVER own + 1e-8) AS rating_normalized
    FROM {valid_ratings_sql()} WINDOW own AS (PARTITION BY user_id)"""
IMPLICIT_FEEDBACK = """
    SELECT user_id, item_id, rated_at, CASE WHEN rating >= 3.5 AND NOT isnan(rating) THEN 1 ELSE 0 END AS feedback
    FROM ratings"""
RATING_MEANS = f"""
    SELECT CASE WHEN user_id IS NOT NULL THEN 'user' WHEN item_id IS NOT NULL THEN 'item' ELSE 'global' END AS level,
           coalesce(user_id, item_id, 0) AS entity_id, count(*) AS n_ratings, avg(rating) AS mean_rating
    FROM {valid_ratings_sql()} GROUP BY GROUPING SETS ((user_id), (item_id), ())"""
CENTERED_MATRIX = f"""
    WITH {matrix()}
    SELECT user_id, item_id, rating - mean AS centered, greatest(rating - mean, 0) AS positive_part
    FROM cells JOIN user_means USING (user_id)"""
DATASET_SUMMARY = " UNION ALL ".join(
    _dataset_summary_sql(min_ratings) for min_ratings in (0, 5, 10, 20)
)
