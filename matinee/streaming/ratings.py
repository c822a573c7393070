"""Streaming jobs that maintain the rating matrix, rating statistics, weekly top movies and user profiles."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.functions.ranking import score_desc_order, top_n
from matinee.operators.content import count_likes, liked_term_sums, mean_profiles
from matinee.operators.ratings import explode_by_level, filter_valid_ratings
from matinee.operators.text import TextIndex
from matinee.plans.ingest import get_quarantine_table
from matinee.plans.maintenance import RatingCellStore
from matinee.runtime import counted, run_in_parallel, materialize
from matinee.sources import feeds
from matinee.sources.versions import Table
from matinee.streaming.job import StreamJob

DAY_SECONDS = 86_400
WEEK_SECONDS = 7 * DAY_SECONDS
# If a batch affects more weeks than this, all weekly rankings are recomputed.
MAX_LISTED_WEEKS = 1000


def add_period_start(
    ratings: DataFrame, period_col: str, period_seconds: int
) -> DataFrame:
    """Filter to valid ratings with a non-negative timestamp and add the period start in epoch seconds."""
    rated_at = F.col("rated_at")
    return (
        filter_valid_ratings(ratings)
        .where(rated_at >= 0)
        .withColumn(period_col, rated_at - rated_at % period_seconds)
    )


class RatingIngestionJob(StreamJob):
    """Parse rating lines, merge the valid ones into the user-by-movie matrix and quarantine the rejected ones."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.cells = RatingCellStore(spark, f"{output}/cells")
        self.quarantine = get_quarantine_table(spark, output)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return feeds.parse_lines(stream, feeds.RATINGS)

    def apply(self, batch_df: DataFrame, batch: str) -> None:
        quarantine_rejected = partial(
            self.quarantine.apply, feeds.filter_rejected(batch_df), batch
        )
        run_in_parallel(
            self.spark,
            [
                quarantine_rejected,
                partial(self.cells.merge, feeds.filter_accepted(batch_df), batch),
            ],
        )

    def result(self) -> DataFrame:
        return self.cells.read()


class RatingStatisticsJob(StreamJob):
    """Maintain the rating count, mean and sample standard deviation per user, per movie and overall.

    Spark's state store holds the running moments; each batch upserts only the rows that changed.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = "level string, entity_id long, n_ratings long, mean_rating double, std_rating double"
        self.statistics = Table(
            spark, f"{output}/statistics", schema, ["level", "entity_id"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Merging running moments adds floating-point error, so force the stddev to zero when all ratings are equal.
        has_variance = (F.min("rating") < F.max("rating")).cast("double")
        return (
            explode_by_level(filter_valid_ratings(stream), overall=True)
            .groupBy("level", "entity_id")
            .agg(
                F.count("*").alias("n_ratings"),
                F.avg("rating").alias("mean_rating"),
                (F.stddev_samp("rating") * has_variance).alias("std_rating"),
            )
        )

    def apply(self, batch_df: DataFrame, batch: str) -> None:
        # The state store commits only if the batch is evaluated, so materialize a replayed batch even if it is stored.
        self.statistics.apply(
            materialize(batch_df) if self.statistics.has_batch(batch) else batch_df,
            batch,
        )

    def result(self) -> DataFrame:
        return self.statistics.read()


class WeeklyTopMoviesJob(StreamJob):
    """Maintain the ``n`` most popular movies per week, recomputing a week's ranking whenever it gets new ratings."""

    def __init__(self, spark: SparkSession, output: str, n: int = 10):
        super().__init__(spark, output)
        self.n = n
        cells_schema = "week_start long, user_id long, item_id long, rating_sum double, n_ratings long"
        merge_rules = {"rating_sum": F.sum, "n_ratings": F.sum}
        rankings_schema = "week_start long, chart array<struct<rank int, item_id long, score double, n_raters long>>"
        self.cells = Table(
            spark,
            f"{output}/cells",
            cells_schema,
            ["week_start", "user_id", "item_id"],
            merge_rules,
        )
        self.charts = Table(spark, f"{output}/charts", rankings_schema, ["week_start"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return add_period_start(stream, "week_start", WEEK_SECONDS)

    def apply(self, batch_df: DataFrame, batch: str) -> None:
        increments_df = batch_df.groupBy(*self.cells.key).agg(
            F.sum("rating").alias("rating_sum"), F.count("*").alias("n_ratings")
        )
        affected_weeks_df = (
            batch_df.select("week_start").distinct().limit(MAX_LISTED_WEEKS + 1)
        )
        _, weeks = run_in_parallel(
            self.spark,
            [
                partial(self.cells.apply, increments_df, batch),
                affected_weeks_df.collect,
            ],
        )
        cells = self.cells.read()
        if len(weeks) <= MAX_LISTED_WEEKS:
            cells = cells.where(
                F.col("week_start").isin([week.week_start for week in weeks])
            )
        self.charts.apply(self._charts(cells), batch)

    def result(self) -> DataFrame:
        return self.charts.read().select("week_start", F.inline("chart"))

    def _charts(self, cells: DataFrame) -> DataFrame:
        user_counts = cells.groupBy("week_start").agg(
            F.count_distinct("user_id").alias("n_users")
        )
        scores = (
            cells.groupBy("week_start", "item_id")
            .agg(
                F.sum(F.col("rating_sum") / F.col("n_ratings")).alias("cell_sum"),
                F.count("*").alias("n_raters"),
            )
            .join(user_counts, "week_start")
            .withColumn("score", F.col("cell_sum") / F.col("n_users"))
        )
        ranking = F.sort_array(
            F.collect_list(F.struct("rank", "item_id", "score", "n_raters"))
        )
        return (
            top_n(scores, ["week_start"], score_desc_order(), self.n)
            .groupBy("week_start")
            .agg(ranking.alias("chart"))
        )


class UserProfilesJob(StreamJob):
    """Maintain user content profiles against a fixed text ``index``. Each batch writes only its increments."""

    def __init__(self, spark: SparkSession, output: str, index: TextIndex):
        super().__init__(spark, output)
        self.index = index
        schema = "user_id long, term_id int, weight double, n_liked long"
        merge_rules = {"weight": F.sum, "n_liked": F.sum}
        self.sums = Table(
            spark, f"{output}/profiles", schema, ["user_id", "term_id"], merge_rules
        )

    def begin_with(self, cells: DataFrame) -> None:
        """Bootstrap the profiles from historical rating ``cells``. Repeated calls are no-ops."""
        self._add(cells, "history")

    def apply(self, batch_df: DataFrame, batch: str) -> None:
        self._add(count_likes(batch_df), batch)

    def result(self) -> DataFrame:
        return mean_profiles(self.sums.read(), self.index)

    def _add(self, cells: DataFrame, batch: str) -> None:
        if not self.sums.has_batch(batch):
            cells, n_cells = counted(cells)
            self.sums.apply(liked_term_sums(cells, self.index, n_cells), batch)
