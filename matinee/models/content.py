"""Content-based recommendation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any, ClassVar, Self

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.arguments import require_choice
from matinee.models.base import Recommender
from matinee.operators import content
from matinee.operators.matrix import RatingMatrix
from matinee.operators.popularity import recommend_random_items
from matinee.operators.term_index import TermIndex, TermShards
from matinee.operators.text import TextIndex
from matinee.runtime import run_in_parallel, materialize
from matinee.sources.tables import RATINGS_SCHEMA


@dataclass(eq=False)
class ContentModel(Recommender):
    """Scores a movie by cosine similarity between its TF-IDF vector and the mean vector of the user's liked movies.

    Falls back to top-rated movies for users with no liked movies, and to random ones if fitted with ``ratings=None``.

    Attributes:
        max_terms: the maximum vocabulary size.
        stop_words: words to ignore; Spark's English list by default.
        extra_columns: catalogue columns to index in addition to genres, title and release year.
    """

    kind: ClassVar[str] = "content"

    method: str = "tfidf"
    max_terms: int = 1000
    stop_words: Sequence[str] | None = None
    extra_columns: Sequence[str] = ()
    seed: int = 42

    def __post_init__(self) -> None:
        require_choice("content method", self.method, ("tfidf",))
        if self.stop_words is not None:
            self.stop_words = sorted(self.stop_words)

    def index(self, movies: DataFrame | TextIndex | None) -> TextIndex:
        """Index ``movies`` using this model's settings. An existing index is returned as is, so it can be shared."""
        if movies is None:
            raise ValueError("The content model needs a catalogue of movies")
        if isinstance(movies, TextIndex):
            return movies
        stop_words = (
            StopWordsRemover.loadDefaultStopWords("english")
            if self.stop_words is None
            else self.stop_words
        )
        return TextIndex.of(movies, stop_words, self.max_terms, self.extra_columns)

    def fit(
        self,
        ratings: DataFrame | RatingMatrix | None,
        movies: DataFrame | TextIndex | None = None,
    ) -> Self:
        if isinstance(ratings, DataFrame):
            jobs = [lambda: RatingMatrix.of(ratings), lambda: self.index(movies)]
            return self.fit(*run_in_parallel(ratings.sparkSession, jobs))
        index = self.index(movies)
        if ratings is None:
            matrix = RatingMatrix.of(
                index.vectors.sparkSession.createDataFrame([], RATINGS_SCHEMA)
            )
            profiles = None
        else:
            term_sums = content.liked_term_sums(
                ratings.cells, index, ratings.longest("item"), ratings.longest("user")
            )
            build_shards = partial(index.by_term.shards, ratings.longest("user"))
            jobs = [
                partial(materialize, content.profile_vectors(term_sums)),
                build_shards,
            ]
            matrix, (profiles, _) = ratings, run_in_parallel(
                term_sums.sparkSession, jobs
            )
        self._index, self._profiles = index, profiles
        return super().restore(matrix)

    @property
    def text_index(self) -> TextIndex:
        self._require_fitted()
        return self._index

    @property
    def n_candidates(self) -> int:
        return self.text_index.n_movies

    def profiles(self) -> DataFrame:
        """Return user profiles: ``n_liked`` and the mean ``weight`` of each ``term`` over the user's liked movies."""
        index = self.text_index
        if self._profiles is None:
            raise ValueError("A model fitted without ratings has no profiles")
        return index.entries(self._profiles)

    def similar_movies(self, items: DataFrame | None = None, n: int = 10) -> DataFrame:
        """Return the ``n`` most similar other movies for each ``item_id`` in ``items`` (all movies by default)."""
        return content.similar_items(self.text_index, n, items)

    def more_like_this(self, items: DataFrame, n: int = 10) -> DataFrame:
        """Return ``similar_movies`` with a score on the rating scale."""
        return content.more_like_this(self.text_index, items, n)

    def audiences_of_unrated(self, users: DataFrame, n: int = 100) -> DataFrame:
        """Return the top ``n`` of ``users`` by profile similarity for each unrated movie in the catalogue."""
        unrated = self.text_index.vectors.join(
            self.matrix.items, "item_id", "left_anti"
        )
        if self._profiles is None:
            raise ValueError("A model fitted without ratings has no profiles")
        return content.top_users_per_item(
            unrated,
            self._profiles.join(users.select("user_id").distinct(), "user_id"),
            n,
        )

    def state(self) -> dict[str, Any]:
        shards = self._index.by_term.shards()
        return {
            "vocabulary": self._index.vocabulary,
            "movie_vectors": self._index.vectors,
            "n_movies": self._index.n_movies,
            "profiles": self._profiles,
            "postings": shards.postings,
            "directory": shards.directory,
            "copies": shards.copies,
        }

    def restore(
        self,
        matrix: RatingMatrix,
        vocabulary: DataFrame,
        movie_vectors: DataFrame,
        n_movies: int,
        profiles: DataFrame | None,
        **shards: Any,
    ) -> Self:
        term_index = TermIndex(movie_vectors, TermShards(**shards) if shards else None)
        self._index, self._profiles = (
            TextIndex(vocabulary, term_index, n_movies),
            profiles,
        )
        return super().restore(matrix)

    def _lists(self, users: DataFrame, n: int, exclude_seen: bool) -> DataFrame:
        if self._profiles is None:
            return recommend_random_items(
                users, self._index.vectors, n, self.seed
            ).withColumn("source", F.lit("random"))
        return content.recommend_from_profiles(
            users, self._profiles, self._index, self.matrix, n, exclude_seen
        )
