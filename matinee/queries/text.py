"""Queries that extract text features from the movie catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matinee.functions.text import content_text, genre_list, title_year
from matinee.operators.text import with_keywords
from matinee.queries.inputs import build_catalogue_index
from matinee.runtime import ensure_parallelism
from matinee.sources.tables import read_stop_words, read_table


def extract_year(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the year in parentheses from each title, if present."""
    return read_table(spark, folder, "movies").select(
        "item_id", title_year("title").alias("title_year")
    )


def process_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each movie's genres into an array of trimmed, lowercase names."""
    return read_table(spark, folder, "movies").select(
        "item_id", genre_list("genres").alias("genre_list")
    )


def extract_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the ten most frequent unigrams and bigrams from each movie's full plot."""
    plots = ensure_parallelism(
        read_table(spark, folder, "movies").select("item_id", "plot"), "item_id"
    )
    return with_keywords(plots, "plot", read_stop_words(spark, folder)).drop("plot")


def content_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the content model's input text from each movie's genres, title and release year."""
    movies = read_table(spark, folder, "movies")
    return movies.select("item_id", content_text(movies.columns).alias("content_text"))


def tfidf_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 1000 most frequent terms in the catalogue, with their inverse document frequencies."""
    return build_catalogue_index(spark, folder).vocabulary.drop("term_id")


def tfidf_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each movie's L2-normalized TF-IDF vector, as one row per term."""
    index = build_catalogue_index(spark, folder)
    return index.entries(index.vectors)
