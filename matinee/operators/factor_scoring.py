"""Rating predictions, recommendations and user fold-in from any model's user and item factors.

Factor tables have ``user_id`` or ``item_id``, and ``factors``. A score is the user's mean rating plus a dot product.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions import arrays
from matinee.functions.hashing import hash_bucket
from matinee.functions.scale import clip_rating
from matinee.functions.vectors import dot, is_vector
from matinee.operators.factor_search import top_n_by_inner_product
from matinee.operators.grid import STRIPE_PARTS, map_grid, packed
from matinee.operators.matrix import RatingMatrix
from matinee.operators.popularity import with_popular_fallback
from matinee.operators.products import max_cells_per_block
from matinee.operators.ratings import filter_valid_ratings
from matinee.operators.skew import lookup
from matinee.operators.tiles import Columns, map_tiles
from matinee.runtime import TaskSizes, run_in_parallel, measured, compute_task_count


def filter_valid_vectors(vectors: DataFrame, n_factors: int) -> DataFrame:
    """Return the rows whose ``factors`` array holds exactly ``n_factors`` finite values."""
    return vectors.where(is_vector("factors", n_factors))


@dataclass(frozen=True)
class FactorPredictor:
    """Predicts ratings from factors and mean ratings, which are far cheaper to compute than a full rating matrix.

    Attributes:
        user_means: the ``mean_rating`` of each ``user_id`` with valid ratings.
        global_mean: the mean of all valid ratings, or None if there are none.
    """

    user_means: DataFrame
    global_mean: float | None
    user_factors: DataFrame
    item_factors: DataFrame

    @classmethod
    def of(
        cls, ratings: DataFrame, user_factors: DataFrame, item_factors: DataFrame
    ) -> FactorPredictor:
        user_totals = (
            filter_valid_ratings(ratings)
            .groupBy("user_id")
            .agg(F.sum("rating").alias("total"), F.count("*").alias("rows"))
        )
        user_totals, global_stats = measured(
            user_totals, mean=F.sum("total") / F.sum("rows")
        )
        user_means = user_totals.withColumn(
            "mean_rating", F.col("total") / F.col("rows")
        )
        return cls(user_means, global_stats["mean"], user_factors, item_factors)

    def with_predictions(self, df: DataFrame, busiest: int | None = None) -> DataFrame:
        """Add ``predicted_rating``, clipped to the scale, and its ``source`` to rows with ``user_id`` and ``item_id``.

        The source is 'global_mean' for users without factors or ratings, 'user_mean' for items without factors, and
        'model' otherwise. ``busiest`` is passed to ``lookup`` for skew handling.
        """
        users = _join_user_factors(
            self.user_means, self.user_factors
        ).withColumnRenamed("factors", "user_vector")
        items = self.item_factors.select(
            "item_id", F.col("factors").alias("item_vector")
        )
        with_users = lookup(df, users, "user_id", "left", busiest)
        joined = lookup(with_users, items, "item_id", "left", busiest, keys_from=df)
        prediction_cols = self._outcome(
            F.col("user_vector").isNull(), F.col("item_vector").isNull()
        )
        return joined.withColumn("product", dot("user_vector", "item_vector")).select(
            *df.columns, *prediction_cols
        )

    def of_pairs(self, pairs: DataFrame, n_pairs: int, n_factors: int) -> DataFrame:
        """Predict ratings for distinct, materialised ``pairs``, using vectors of at most ``n_factors`` dimensions.

        Equivalent to ``with_predictions``, whose join shuffles a user's vector once per pair. To avoid that, large
        inputs are partitioned into user blocks, and the item factors are streamed to each block in packed partitions.
        """
        spark = pairs.sparkSession
        task_sizes = TaskSizes.of(pairs.sparkSession)
        if n_pairs * n_factors <= task_sizes.routed_products:
            return self.with_predictions(pairs, n_pairs)
        n_users, n_items = run_in_parallel(
            spark, [self.user_means.count, self.item_factors.count]
        )
        n_parts = math.ceil(2 * n_items * n_factors / task_sizes.tile_entries)
        if not 0 < n_parts <= STRIPE_PARTS:
            return self.with_predictions(pairs, n_pairs)
        n_blocks = compute_task_count(
            spark, n_users * n_factors + 4 * n_pairs, task_sizes.tile_entries
        )
        users = _join_user_factors(self.user_means, self.user_factors).join(
            pairs, "user_id", "left_semi"
        )
        # Null arrays are far slower to convert to Arrow than empty ones.
        padded_pairs = pairs.withColumn("factors", F.array().cast("array<double>"))
        user_blocks = padded_pairs.unionByName(
            users, allowMissingColumns=True
        ).withColumn("tile", hash_bucket(n_blocks, "user_id"))
        item_parts = self.item_factors.select(
            "item_id", "factors", hash_bucket(n_parts, "item_id").alias("tile")
        )
        packed_inputs = run_in_parallel(
            spark,
            [
                partial(packed, user_blocks, n_blocks),
                partial(packed, item_parts, n_parts),
            ],
        )
        products = map_grid(
            *packed_inputs,
            _score_pairs,
            "user_id long, item_id long, user_mean double, product double",
        )
        prediction_cols = self._outcome(
            F.col("user_mean").isNull(), F.col("product").isNull()
        )
        return products.select("user_id", "item_id", *prediction_cols)

    def _outcome(
        self, is_unknown_user: Column, is_unknown_item: Column
    ) -> list[Column]:
        rating = (
            F.when(is_unknown_user, F.lit(self.global_mean).cast("double"))
            .when(is_unknown_item, F.col("user_mean"))
            .otherwise(clip_rating(F.col("user_mean") + F.col("product")))
        )
        source = (
            F.when(is_unknown_user, "global_mean")
            .when(is_unknown_item, "user_mean")
            .otherwise("model")
        )
        return [rating.alias("predicted_rating"), source.alias("source")]


def recommend_from_factors(
    users: DataFrame,
    matrix: RatingMatrix,
    user_factors: DataFrame,
    item_factors: DataFrame,
    n: int = 10,
    exclude_seen: bool = True,
    recall: float = 1.0,
) -> DataFrame:
    """Return the top ``n`` items by unclipped score for each of the distinct ``users``.

    Users without factors or ratings fall back to the most popular items. See ``top_n_by_inner_product`` for ``recall``.
    """
    known_users = _join_user_factors(matrix.users, user_factors).join(users, "user_id")
    queries = known_users.withColumnsRenamed(
        {"user_id": "query_id", "factors": "vector", "user_mean": "offset"}
    )
    seen = (
        matrix.cells_of(known_users).select(
            F.col("user_id").alias("query_id"), "item_id"
        )
        if exclude_seen
        else None
    )
    items = item_factors.select("item_id", F.col("factors").alias("vector"))
    recommendations = top_n_by_inner_product(
        queries, items, n, seen, recall
    ).withColumnRenamed("query_id", "user_id")
    return with_popular_fallback(
        recommendations, users.join(known_users, "user_id", "left_anti"), matrix, n
    )


def fold_in(matrix: RatingMatrix, item_factors: DataFrame, n_factors: int) -> DataFrame:
    """Compute factors for the users of ``matrix`` by projecting onto fixed item factors, as in a truncated SVD.

    ``factors`` is the sum of the rated items' vectors, weighted by each rating's deviation from ``mean_rating``.
    ``n_movies`` counts the rated items that have a vector. Each item vector is shuffled once per user block that needs
    it. Users with very many ratings are salted across several blocks, and their partial sums are aggregated afterwards.
    """
    spark = item_factors.sparkSession
    cells_per_block = max_cells_per_block(spark, 2 * n_factors)
    n_blocks = compute_task_count(spark, matrix.n_cells, cells_per_block)
    skew_threshold = cells_per_block // 4

    def project_block(cells: pa.Table, item_vectors: pa.Table) -> Iterator[Columns]:
        cells = cells.filter(
            pc.is_in(cells["item_id"], item_vectors["item_id"].combine_chunks())
        ).sort_by("user_id")
        user_ids, n_movies = np.unique(cells["user_id"].to_numpy(), return_counts=True)
        item_idx = arrays.lookup_positions(
            item_vectors["item_id"].to_numpy(), cells["item_id"].to_numpy()
        )
        deviations = arrays.SparseRows(
            n_movies, item_idx, cells["centered"].to_numpy(), n_factors
        )
        factors = deviations @ arrays.as_matrix(item_vectors["factors"])
        yield {
            "user_id": user_ids,
            "n_movies": n_movies,
            "factors": arrays.vector_column(factors),
        }

    salt = hash_bucket(F.ceil(F.col("length") / skew_threshold), "item_id")
    cells = matrix.attach(matrix.centered(), "user", length="n_cells").select(
        hash_bucket(n_blocks, "user_id", salt).alias("tile"),
        "user_id",
        "item_id",
        "centered",
    )
    item_vectors = (
        cells.select("tile", "item_id")
        .distinct()
        .join(item_factors.select("item_id", "factors"), "item_id")
    )
    sums = map_tiles(
        cells,
        item_vectors,
        project_block,
        "user_id long, n_movies long, factors array<double>",
        n_blocks,
    )
    if matrix.longest("user") > skew_threshold:
        vector_sum = vector_to_array(Summarizer.sum(array_to_vector(F.col("factors"))))
        sums = sums.groupBy("user_id").agg(
            F.sum("n_movies").alias("n_movies"), vector_sum.alias("factors")
        )
    return matrix.users.join(sums, "user_id", "left").select(
        "user_id",
        "mean_rating",
        F.coalesce("n_movies", F.lit(0)).alias("n_movies"),
        F.coalesce("factors", F.array_repeat(F.lit(0.0), n_factors)).alias("factors"),
    )


def _score_pairs(block: pa.Table, parts: Iterator[pa.Table]) -> Iterator[Columns]:
    """Yield a block's pairs, with ``user_mean`` if the user has a vector and ``product`` if the item also has one."""
    pairs = block.filter(block["item_id"].is_valid())
    users = block.filter(block["item_id"].is_null())
    nullable_user_idx = pc.index_in(pairs["user_id"], users["user_id"].combine_chunks())
    user_idx = nullable_user_idx.fill_null(-1).to_numpy()
    user_vectors = arrays.as_matrix(users["factors"])
    products = np.zeros(len(pairs))
    is_missing = np.ones(len(pairs), bool)
    for part in parts:
        item_idx = (
            pc.index_in(pairs["item_id"], part["item_id"].combine_chunks())
            .fill_null(-1)
            .to_numpy()
        )
        matched = np.flatnonzero((user_idx >= 0) & (item_idx >= 0))
        item_vectors = arrays.as_matrix(part["factors"])
        is_missing[matched] = False
        for chunk in arrays.chunk_slices(
            len(matched), arrays.CACHE_ELEMENTS // item_vectors.shape[1]
        ):
            # Sum left to right with cumsum so the result is bit-identical to ``dot``.
            products[matched[chunk]] = (
                user_vectors[user_idx[matched[chunk]]]
                * item_vectors[item_idx[matched[chunk]]]
            ).cumsum(axis=1)[:, -1]
    ids = (pairs[name].to_numpy() for name in ("user_id", "item_id"))
    means = users["user_mean"].take(nullable_user_idx)
    values = *ids, means.combine_chunks(), pa.array(products, mask=is_missing)
    yield dict(zip(("user_id", "item_id", "user_mean", "product"), values))


def _join_user_factors(user_means: DataFrame, user_factors: DataFrame) -> DataFrame:
    means = user_means.select("user_id", F.col("mean_rating").alias("user_mean"))
    return means.join(user_factors.select("user_id", "factors"), "user_id")
