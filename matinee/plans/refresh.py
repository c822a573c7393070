"""Incremental refresh of stored recommendations without refitting. Already processed batch ids are skipped."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.functions.ranking import score_desc_order, top_n
from matinee.models import FactorModel
from matinee.operators import content
from matinee.operators.factor_scoring import recommend_from_factors, fold_in
from matinee.operators.matrix import RatingMatrix
from matinee.operators.ratings import select_distinct_ids, filter_valid_ratings
from matinee.operators.skew import lookup
from matinee.operators.term_index import TermIndex, TermShards
from matinee.operators.term_segments import SegmentedIndex
from matinee.operators.text import TextIndex
from matinee.plans.maintenance import extract_catalogue_changes
from matinee.runtime import run_in_parallel, materialize, measured, write_table
from matinee.sources import feeds, files
from matinee.sources.versions import CHANGES, WHOLE, Table, VersionedFolder

log = logging.getLogger(__name__)

LIST_ENTRY_TYPE = (
    "struct<rank: int, item_id: long, score: double, source: string, is_new: boolean>"
)
POSTINGS_SCHEMA = "item_id long, terms array<int>, weights array<double>, shards array<int>, shard int"


class RecommendationStore:
    """Each account's top ``n`` unseen movies from a factor model, at ``path``. Batches write only affected accounts."""

    def __init__(self, spark: SparkSession, path: str, model: FactorModel, n: int = 10):
        self.table = Table(
            spark, path, f"user_id long, entries array<{LIST_ENTRY_TYPE}>", ["user_id"]
        )
        self.model, self.n = model, n

    def start(self, accounts: DataFrame) -> None:
        """Initialize the table with the model's current recommendations."""
        lists = self.model.recommend(accounts, self.n).withColumn(
            "is_new", F.lit(False)
        )
        self.table.replace(_collect_entries_per_user(lists))

    def refresh(
        self,
        accounts: DataFrame,
        history: DataFrame,
        new_ratings: DataFrame,
        batch_id: str,
    ) -> None:
        """Recompute recommendations for ``accounts`` with valid ``new_ratings``, folding in those and ``history``."""
        if self.table.has_batch(batch_id):
            return
        active_users = select_distinct_ids(filter_valid_ratings(new_ratings), "user_id")
        active_users = materialize(
            active_users.join(select_distinct_ids(accounts, "user_id"), "user_id")
        )
        matrix = RatingMatrix.of(
            lookup(
                filter_valid_ratings(history.unionByName(new_ratings)),
                active_users,
                "user_id",
                "left_semi",
            )
        )
        user_factors = materialize(
            fold_in(matrix, self.model.item_factors, self.model.n_factors)
        )
        old_lists = (
            self.table.read()
            .join(active_users, "user_id", "left_semi")
            .selectExpr("user_id", "entries.item_id AS old")
        )
        lists = recommend_from_factors(
            active_users, matrix, user_factors, self.model.item_factors, self.n
        ).join(old_lists, "user_id", "left")
        lists = lists.withColumn(
            "is_new", ~F.array_contains("old", F.col("item_id")).eqNullSafe(True)
        )
        # The left join keeps accounts with no unseen movies left, so their previous recommendations are cleared.
        self.table.apply(
            active_users.join(_collect_entries_per_user(lists), "user_id", "left"),
            batch_id,
        )

    def read(self, after: str) -> DataFrame:
        """Read the snapshot as of batch ``after``, flagging lists it ``refreshed`` and movies it added (``is_new``)."""
        snapshot = self.table.after(after).selectExpr(
            "user_id", "inline(entries)", "status != 'kept' AS refreshed"
        )
        return snapshot.selectExpr(
            "* EXCEPT (is_new)", "refreshed AND is_new AS is_new"
        )


class SimilarMoviesStore:
    """The vocabulary, vectors and similar-movie lists of a catalogue, published together at ``path``.

    A full snapshot also stores the term index. Incremental versions reuse it and record the movies changed since.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.location = VersionedFolder(spark, path)

    def start(self, movies: DataFrame, stop_words: Sequence[str], n: int = 10) -> None:
        text_index = TextIndex.of(movies, stop_words)
        index = SegmentedIndex.of(text_index.vectors, n + 1)
        lists = content.best_matches(index.vectors, index, n).withColumn(
            "is_new", F.lit(False)
        )
        self._publish(
            "",
            text_index.vocabulary,
            index,
            lists,
            {"stop_words": list(stop_words), "n": n},
        )

    def merge(self, lines: DataFrame, batch_id: str) -> None:
        """Merge raw catalogue ``lines`` using the stored vocabulary. Invalid lines are counted and skipped.

        Only changed movies, and movies whose lists contain one, need a full catalogue search.
        Every other list can only gain changed movies that outrank its last entry.
        """
        if self.location.has_batch(batch_id):
            return
        settings = self.report()
        vocabulary = self.read("vocabulary")
        old_lists = self.read("lists")
        parsed, counts = measured(
            feeds.parse_lines(lines, feeds.MOVIES), n_rejected=F.count("reason")
        )
        level = logging.WARNING if counts["n_rejected"] else logging.INFO
        log.log(level, "Leaving out %d invalid catalogue lines", counts["n_rejected"])
        changed = TextIndex.vectors_under(
            vocabulary, extract_catalogue_changes(parsed), settings["stop_words"]
        )
        n = settings["n"]
        index = self._index().updated(changed, n + 1)

        referencing_ids = lookup(
            old_lists, changed.select("item_id"), "item_id"
        ).select(F.col("query_item_id").alias("item_id"))
        stale_ids = materialize(
            referencing_ids.union(changed.select("item_id")).distinct()
        )
        stale_vectors, other_vectors = (
            index.vectors.join(stale_ids, "item_id", how)
            for how in ("left_semi", "left_anti")
        )
        searches = [
            partial(content.best_matches, stale_vectors, index, n),
            partial(
                content.best_matches,
                other_vectors,
                TermIndex(changed),
                n,
                to_enter=old_lists,
            ),
        ]
        recomputed, new_matches = run_in_parallel(self.spark, searches)
        retained = old_lists.join(
            stale_ids.toDF("query_item_id"), "query_item_id", "left_anti"
        ).drop("is_new")
        lists = recomputed.unionByName(
            top_n(
                retained.unionByName(new_matches),
                ["query_item_id"],
                score_desc_order("similarity"),
                n,
            )
        )
        join_keys = ["query_item_id", "item_id"]
        flagged = lists.join(
            old_lists.select(*join_keys, "is_new"), join_keys, "left"
        ).withColumn("is_new", F.col("is_new").isNull())
        self._publish(
            batch_id,
            vocabulary,
            index,
            flagged.select(*old_lists.columns),
            settings | counts,
        )

    def read(self, table: str = "lists") -> DataFrame:
        """Read the latest 'vocabulary', 'vectors' or 'lists' table. ``is_new`` flags pairs added by the last batch."""
        return self.spark.read.parquet(f"{self.location.latest()}/{table}")

    def report(self) -> dict:
        """Return the stored settings and the last batch's rejected line count (``n_rejected``)."""
        return files.read_json(self.spark, f"{self.location.latest()}/report.json")

    def _index(self) -> SegmentedIndex:
        versions = self.location.versions()
        spark = self.spark
        folder = [version.folder for version in versions if version.kind == WHOLE][-1]
        shards = TermShards(
            spark.read.schema(POSTINGS_SCHEMA).parquet(f"{folder}/postings"),
            spark.read.parquet(f"{folder}/directory"),
            files.read_json(spark, f"{folder}/index.json")["copies"],
        )
        pending = self.read("pending") if versions[-1].kind == CHANGES else None
        return SegmentedIndex(self.read("vectors"), shards, pending)

    def _publish(
        self,
        batch_id: str,
        vocabulary: DataFrame,
        index: SegmentedIndex,
        lists: DataFrame,
        report: dict,
    ) -> None:
        is_full_snapshot = index.pending is None
        shards = index.shards
        index_tables = (
            {"postings": shards.postings, "directory": shards.directory}
            if is_full_snapshot
            else {"pending": index.pending}
        )
        tables = {
            "vocabulary": vocabulary,
            "vectors": index.vectors,
            "lists": lists,
        } | index_tables
        with self.location.publish(
            batch_id, WHOLE if is_full_snapshot else CHANGES
        ) as folder:
            jobs = [
                partial(write_table, df, f"{folder}/{name}", name == "postings")
                for name, df in tables.items()
            ]
            run_in_parallel(self.spark, jobs)
            files.write_json(self.spark, f"{folder}/report.json", report)
            if is_full_snapshot:
                files.write_json(
                    self.spark, f"{folder}/index.json", {"copies": shards.copies}
                )


def _collect_entries_per_user(lists: DataFrame) -> DataFrame:
    entry = F.struct("rank", "item_id", "score", "source", "is_new")
    return lists.groupBy("user_id").agg(
        F.sort_array(F.collect_list(entry)).alias("entries")
    )
