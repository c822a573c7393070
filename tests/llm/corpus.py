"""Helpers for building small synthetic corpora and reading the provided test datasets."""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Callable, Iterable

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Synthetic edge cases, including null, blank, non-ASCII and very long texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "x",
    "12 34 !?",
    "Ünï cödé 語 😀\0",
    "  two  words\n",
    "a" * 20_000,
]
# Two distinct synthetic words with the same hash.
HASH_COLLISION_TEXTS = ("}z!7lkqj%@xb+3%'", "}_$h_ei5%[u189-\\")
# Names that operators use internally for temporary columns.
CONFLICTING_COLUMNS = (
    "salt",
    "Value",
    "key",
    "count",
    "found",
    "text_key",
    "text_id",
    "site",
    "rates",
    "rate",
    "copies",
    "run",
    "identity",
    "section",
    "label",
    "copy_of",
    "given",
    "evidence",
    "hits",
    "size",
    "place",
    "leaf",
    "a.b",
)


def create_documents_df(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    texts = list(texts)
    ids = range(len(texts)) if ids is None else ids
    return table(
        spark,
        [
            (doc_id, text, "en", "web", text and len(text) or 0)
            for doc_id, text in zip(ids, texts)
        ],
    )


def table(spark: SparkSession, rows: list[tuple], schema: str = SCHEMA) -> DataFrame:
    empty_df = spark.createDataFrame([], schema).limit(0)
    arrow_schema = empty_df.toArrow().schema
    columns = [
        pa.array([row[i] for row in rows], field.type)
        for i, field in enumerate(arrow_schema)
    ]
    return (
        spark.createDataFrame(pa.table(columns, schema=arrow_schema))
        if rows
        else empty_df
    )


def collect_in_input_order(
    operator: Callable[[DataFrame], DataFrame], df: DataFrame
) -> list:
    """Apply ``operator`` to ``df`` and collect the resulting rows in input order."""
    return (
        operator(df.withColumn("given_order", F.monotonically_increasing_id()))
        .orderBy("given_order")
        .collect()
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(rows: list) -> None:
    assert rows and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS
    )


def generate_words(
    seed: int, n_words: int, syllables: str = "ka lo mi ne su ra te vo bi du"
) -> list[str]:
    """Generate random words with enough variety that two texts rarely share a word trigram."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return [
        "".join(rng.choices(syllable_pool, k=rng.randint(2, 4))) for _ in range(n_words)
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def given(data_dir: str, name: str = "documents") -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def run_documents_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out
