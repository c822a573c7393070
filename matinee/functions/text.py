"""Column expressions for parsing and tokenizing catalogue text."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns for a year in parentheses, a token of two or more characters, genre separators and surrounding whitespace.
YEAR_PATTERN = r"\(([0-9]{4})\)"
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"
GENRE_SEPARATORS = r"[|;,]"
TRIM_PATTERN = r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"


def title_year(title: str | Column) -> Column:
    """Extract the first four-digit number in parentheses from ``title``, or null if there is none."""
    return F.regexp_extract(title, YEAR_PATTERN, 1).try_cast("int")


def genre_list(genres: str | Column) -> Column:
    """Parse a raw genre string into an array of trimmed, lowercase names, preserving order and duplicates."""
    parts = F.split(F.coalesce(genres, F.lit("")), GENRE_SEPARATORS)
    names = F.transform(
        parts, lambda part: F.lower(F.regexp_replace(part, TRIM_PATTERN, ""))
    )
    return F.array_remove(names, "")


def content_text(
    available_columns: Collection[str], extra_columns: Sequence[str] = ()
) -> Column:
    """Concatenate a movie's genres, title and year (if in ``available_columns``), followed by ``extra_columns``."""
    text_exprs = {
        "genres": F.translate("genres", "|", " "),
        "title": F.col("title"),
        "release_year": F.concat(F.lit("year_"), F.col("release_year").cast("string")),
    }
    return F.concat_ws(
        " ",
        *(expr for name, expr in text_exprs.items() if name in available_columns),
        *extra_columns,
    )


def tokenize(text: str | Column, stop_words: Collection[str]) -> Column:
    """Split ``text`` into lowercase tokens in order and remove stop words. Null text yields an empty array."""
    tokens = F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN_PATTERN), 0
    )
    return (
        F.filter(tokens, lambda token: ~token.isin(list(stop_words)))
        if stop_words
        else tokens
    )


def unigrams_and_bigrams(tokens_col: str) -> Column:
    """Return the tokens in ``tokens_col``, followed by their space-joined bigrams."""
    n_bigrams = F.greatest(F.size(tokens_col) - 1, F.lit(0))
    bigrams = F.zip_with(
        F.slice(tokens_col, 1, n_bigrams),
        F.slice(tokens_col, 2, n_bigrams),
        lambda a, b: F.concat_ws(" ", a, b),
    )
    return F.concat(F.col(tokens_col), bigrams)
