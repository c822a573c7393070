"""Keyword extraction and TF-IDF vectors for catalogue text. Terms are unigrams and bigrams."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.arguments import require_positive
from matinee.functions.text import content_text, tokenize, unigrams_and_bigrams
from matinee.functions.vectors import norm, scale_vector
from matinee.operators.term_index import TermIndex
from matinee.runtime import counted, materialize, ensure_parallelism

# The vocabulary is broadcast and determines the size of per-user profiles, so it has a hard limit.
MAX_VOCABULARY_SIZE = 200_000


def with_term_counts(
    df: DataFrame, text: str | Column, stop_words: Collection[str]
) -> DataFrame:
    """Add ``term_counts``: each distinct ``term`` of the whole text with its ``count``, in code point order.

    Terms are counted within each row by sorting and run-length encoding them, which avoids a shuffle.
    """
    terms = F.col("sorted_terms")

    def mark_run_start(term: Column, position: Column) -> Column:
        return F.when(~term.eqNullSafe(F.get(terms, position - 1)), position)

    def encode_run(start: Column, run_index: Column) -> Column:
        stop = F.coalesce(F.get("run_starts", run_index + 1), F.size(terms))
        return F.struct(
            F.get(terms, start).alias("term"), (stop - start).alias("count")
        )

    return (
        df.withColumn("words", tokenize(text, stop_words))
        .withColumn("sorted_terms", F.sort_array(unigrams_and_bigrams("words")))
        .withColumn("run_starts", F.array_compact(F.transform(terms, mark_run_start)))
        .select(*df.columns, F.transform("run_starts", encode_run).alias("term_counts"))
    )


def with_keywords(
    df: DataFrame, text: str | Column, stop_words: Collection[str], top_k: int = 10
) -> DataFrame:
    """Add ``keywords``: the ``top_k`` most frequent terms of the text, in code point order."""
    require_positive(top_k=top_k)
    by_frequency = F.sort_array(
        F.transform(
            "term_counts",
            lambda entry: F.struct(-entry["count"], entry["term"].alias("term")),
        )
    )
    keywords = F.sort_array(F.slice(by_frequency, 1, top_k)["term"])
    return with_term_counts(df, text, stop_words).select(
        *df.columns, keywords.alias("keywords")
    )


@dataclass(frozen=True)
class TextIndex:
    """A catalogue's TF-IDF vectors.

    MLlib's ``CountVectorizer`` breaks vocabulary ties arbitrarily and its ``IDF`` omits the +1 offset, so both steps
    are implemented here.

    Attributes:
        vocabulary: ``term_id``, ``term``, ``total_count``, ``movie_count`` and ``idf`` of the most frequent terms.
        by_term: the search index over ``vectors``.
    """

    vocabulary: DataFrame
    by_term: TermIndex
    n_movies: int

    @property
    def vectors(self) -> DataFrame:
        """Each movie's ``terms`` (ascending term ids) and ``weights``, L2-normalised unless empty."""
        return self.by_term.vectors

    @classmethod
    def of(
        cls,
        movies: DataFrame,
        stop_words: Collection[str],
        max_terms: int = 1000,
        extra_columns: Sequence[str] = (),
    ) -> TextIndex:
        """Index the genres, title and year of ``movies`` (unique by ``item_id``), and any ``extra_columns``."""
        if not 1 <= max_terms <= MAX_VOCABULARY_SIZE:
            raise ValueError(
                f"max_terms must lie between 1 and {MAX_VOCABULARY_SIZE}, not {max_terms}"
            )
        text = content_text(movies.columns, extra_columns)
        # Tokenising costs far more than reading, so repartition first if the catalogue is stored in few files.
        texts = ensure_parallelism(
            movies.select(F.col("item_id").cast("long"), text.alias("text")), "item_id"
        )
        term_counts_df, n_movies = counted(
            with_term_counts(texts, "text", stop_words).drop("text")
        )
        vocabulary = materialize(
            term_counts_df.select(F.inline("term_counts"))
            .groupBy("term")
            .agg(F.sum("count").alias("total_count"), F.count("*").alias("movie_count"))
            .orderBy(F.desc("total_count"), "term")
            .limit(max_terms)
            .agg(F.sort_array(F.collect_list(F.struct("*"))).alias("entries"))
            .select(F.posexplode("entries").alias("term_id", "entry"))
            .select("term_id", "entry.*")
            .withColumn("idf", F.log((1 + n_movies) / (1 + F.col("movie_count"))) + 1)
        )
        return cls(
            vocabulary, TermIndex(cls._weighed(term_counts_df, vocabulary)), n_movies
        )

    @classmethod
    def vectors_under(
        cls, vocabulary: DataFrame, movies: DataFrame, stop_words: Collection[str]
    ) -> DataFrame:
        """Compute TF-IDF vectors for ``movies`` using a previously fitted ``vocabulary``."""
        texts = movies.select("item_id", content_text(movies.columns).alias("text"))
        return cls._weighed(with_term_counts(texts, "text", stop_words), vocabulary)

    @staticmethod
    def _weighed(term_counts_df: DataFrame, vocabulary: DataFrame) -> DataFrame:
        entry = F.when(
            F.col("idf").isNotNull(),
            F.struct("term_id", (F.col("count") * F.col("idf")).alias("weight")),
        )
        return materialize(
            term_counts_df.select("item_id", F.inline_outer("term_counts"))
            .join(F.broadcast(vocabulary), "term", "left")
            .groupBy("item_id")
            .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
            .select(
                "item_id",
                F.col("entries.term_id").alias("terms"),
                scale_vector(
                    "entries.weight", F.try_divide(F.lit(1.0), norm("entries.weight"))
                ).alias("weights"),
            )
        )

    def spelled_out(self, df: DataFrame) -> DataFrame:
        """Add ``term`` to ``df`` by joining the vocabulary on ``term_id``."""
        return df.join(
            F.broadcast(self.vocabulary.select("term_id", "term")), "term_id"
        )

    def entries(self, vectors: DataFrame) -> DataFrame:
        """Explode sparse ``vectors`` into one row per ``term`` and ``weight``, keeping the other columns."""
        other_columns = [
            name for name in vectors.columns if name not in ("terms", "weights")
        ]
        entries = F.inline(F.arrays_zip("terms", "weights")).alias("term_id", "weight")
        return self.spelled_out(vectors.select(*other_columns, entries)).select(
            *other_columns, "term", "weight"
        )


def sum_term_vectors(
    df: DataFrame,
    group_columns: Sequence[str],
    counter_columns: Sequence[str],
    times: Column | int = 1,
) -> DataFrame:
    """Sum sparse vectors (``terms``, ``weights``), scaled by ``times``, into one ``weight`` per group and ``term_id``.

    A row's ``counter_columns`` are attributed only to its first term, or to a null term if its vector is empty, so
    summing them over a group's terms gives the group's totals without double counting.
    """
    entries = F.posexplode_outer(F.arrays_zip("terms", "weights")).alias(
        "place", "entry"
    )
    is_first_entry = F.coalesce("place", F.lit(0)) == 0
    return (
        df.select(*group_columns, *counter_columns, entries)
        .groupBy(*group_columns, F.col("entry.terms").alias("term_id"))
        .agg(
            F.sum(F.col("entry.weights") * times).alias("weight"),
            *(
                F.sum(F.when(is_first_entry, F.col(name))).alias(name)
                for name in counter_columns
            ),
        )
    )
