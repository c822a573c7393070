"""Read and parse delimited text feeds: headerless, Latin-1, with unquoted fields.

Files are read as raw lines and then split. The CSV reader would skip, pad or partially parse some malformed lines,
whereas here each line gets exactly one validation status and retains its raw text for the quarantine table.

A *lines* DataFrame has the columns ``file_name``, ``line`` and ``line_order``, a sort key for delivery order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.functions.scale import MAX_RATING, MIN_RATING
from matinee.sources import files

ENCODING = "ISO-8859-1"
# Genre names, in the order of the flag fields in a catalogue record.
GENRE_NAMES = (
    "Drama",
    "Comedy",
    "Action",
    "Thriller",
    "Romance",
    "Horror",
    "Sci-Fi",
    "Documentary",
    "Animation",
    "Crime",
    "Adventure",
    "Family",
    "Fantasy",
    "Mystery",
    "History",
    "Music",
    "Sport",
    "War",
    "Western",
)
GENRE_FLAGS = tuple(f"genre_{position}" for position in range(len(GENRE_NAMES)))
EMPTY, BAD_SHAPE, BAD_VALUE, ACCEPTED = VERDICTS = (
    "empty",
    "bad_shape",
    "bad_value",
    "accepted",
)


@dataclass(frozen=True)
class Field:
    """A feed column with its data type, converter and optional validator. Without a validator, any text is valid."""

    name: str
    type: str
    convert: Callable[[Column], Column]
    accepts: Callable[[Column], Column] | None = None


@dataclass(frozen=True)
class Feed:
    """A feed's file format. Within a data directory, it is stored as subdirectory ``name`` or file ``single_file``."""

    name: str
    single_file: str
    separator: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]


def _matches(text: Column, pattern: str) -> Column:
    return F.trim(text).rlike(rf"\A(?:{pattern})\z")


def _numeric_field(name: str, data_type: str, pattern: str) -> Field:
    return Field(name, data_type, F.trim, lambda text: _matches(text, pattern))


def _id_field(name: str) -> Field:
    return _numeric_field(name, "long", "[0-9]{1,18}")


def _text_field(name: str) -> Field:
    return Field(name, "string", lambda text: F.when(text != "", text))


def _flag_field(name: str) -> Field:
    return Field(name, "int", lambda text: F.trim(text) == "1")


def _is_valid_rating(text: Column) -> Column:
    return _matches(text, r"[0-9]+(\.[0-9]+)?") & text.try_cast("double").between(
        MIN_RATING, MAX_RATING
    )


RATINGS = Feed(
    "ratings",
    "u.data",
    "\t",
    (
        _id_field("user_id"),
        _id_field("item_id"),
        Field("rating", "double", F.trim, _is_valid_rating),
        _numeric_field("rated_at", "long", "[0-9]{0,18}"),
    ),
)
MOVIES = Feed(
    "movies",
    "u.item",
    r"\|",
    (
        _id_field("item_id"),
        *map(_text_field, ("title", "release_date", "video_release_date", "url")),
        *map(_flag_field, GENRE_FLAGS),
    ),
)
VIEWERS = Feed(
    "viewers",
    "u.user",
    r"\|",
    (
        _id_field("user_id"),
        _numeric_field("age", "int", "[0-9]{0,9}"),
        *map(_text_field, ("gender", "occupation", "zip_code")),
    ),
)
FEEDS = {feed.name: feed for feed in (RATINGS, MOVIES, VIEWERS)}


def read_lines(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's files as lines, using file name order as delivery order. Raise if the feed is missing."""
    paths = [f"{data_dir}/{name}" for name in (feed.name, feed.single_file)]
    existing_paths = [path for path in paths if files.exists(spark, path)]
    if not existing_paths:
        raise FileNotFoundError(f"No {feed.name} files at {' or '.join(paths)}")
    sort_key = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("row"),
    )
    raw_df = spark.read.text(existing_paths[0], lineSep="\n")
    return raw_df.select(
        "_metadata.file_name", _decode_line("value"), sort_key.alias("line_order")
    )


def stream_lines(
    spark: SparkSession, input_dir: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the text files arriving in ``input_dir`` as ``file_name`` and ``line`` columns."""
    raw_df = spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(
        input_dir, lineSep="\n"
    )
    return raw_df.select("_metadata.file_name", _decode_line("value"))


def select_feed_lines(raw_lines: DataFrame, feed: Feed) -> DataFrame:
    """Select and decode one feed's lines from a landing table or stream with one row per raw line."""
    feed_df = raw_lines.where(F.col("feed") == feed.name)
    return feed_df.select(
        "file_name", _decode_line("line_bytes"), F.col("line_id").alias("line_order")
    )


def parse_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse and validate lines, adding a ``verdict``, a rejection ``reason`` and the feed's typed columns."""
    raw_cols = {
        field: F.get("fields", position) for position, field in enumerate(feed.fields)
    }
    field_errors = [
        F.when(~field.accepts(text), f"invalid {field.name}")
        for field, text in raw_cols.items()
        if field.accepts
    ]
    is_empty = F.col("line") == ""
    has_wrong_field_count = F.size("fields") != len(feed.fields)
    field_count_error = F.format_string(
        f"expected {len(feed.fields)} fields, found %d", F.size("fields")
    )
    reason = F.when(
        ~is_empty,
        F.when(has_wrong_field_count, field_count_error).otherwise(
            F.coalesce(*field_errors)
        ),
    )
    status = (
        F.when(is_empty, EMPTY)
        .when(has_wrong_field_count, BAD_SHAPE)
        .when(F.col("reason").isNotNull(), BAD_VALUE)
        .otherwise(ACCEPTED)
    )
    # The explode blocks predicate pushdown of filters on the verdict, which would repeat the split for every check.
    fields = F.explode(F.array(F.split("line", feed.separator))).alias("fields")
    typed_cols = [
        field.convert(text).try_cast(field.type).alias(field.name)
        for field, text in raw_cols.items()
    ]
    return (
        lines.select("*", fields)
        .withColumn("reason", reason)
        .select(*lines.columns, status.alias("verdict"), "reason", *typed_cols)
    )


def filter_accepted(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.where(F.col("verdict") == ACCEPTED)


def filter_rejected(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.where(F.col("reason").isNotNull()).select(
        "file_name", "line", "reason"
    )


def genres_from_flags(labels: Sequence[str] | None = None) -> Column:
    """Build a pipe-delimited string of the flagged genres, using ``labels`` or, by default, the flag positions."""
    labels = labels or [str(position) for position in range(len(GENRE_FLAGS))]
    label_cols = (
        F.when(F.col(flag) == 1, label)
        for flag, label in zip(GENRE_FLAGS, labels, strict=True)
    )
    return F.concat_ws("|", *label_cols)


def _decode_line(column: str) -> Column:
    """Decode a line's bytes and strip at most one trailing carriage return."""
    return F.regexp_replace(
        F.decode(F.col(column).cast("binary"), ENCODING), r"\r\z", ""
    ).alias("line")
