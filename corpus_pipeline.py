"""Build a shuffled, tokenized training set: filter, deduplicate documents and passages, mix sources and encode.

Every stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``
and ``labels`` tables. All stages except the last preserve the input columns. Every stage processes texts without
truncation, treats null text as empty and duplicate rows as separate documents, and returns no rows for empty input.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.llm import queries
from matinee.llm.minhash import NearDuplicates
from matinee.llm.mixing import mix_sources
from matinee.runtime import scratch_folder
from matinee.sources.versions import VersionedFolder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier, including those with no words.

    A score of exactly 0.5 passes. If the labels lack either class, every document with at least one word passes.
    """
    return (
        queries.with_quality(
            _wrap_input_rows(docs), queries.read(spark, sf_dir, "labels")
        )
        .where("kept")
        .select("given.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of near-duplicates, linked by at least 80% similarity of their five-word shingles.

    The row with the smallest id is kept, with ties broken arbitrarily. Documents with no words are always kept.
    """
    return NearDuplicates(shingle_words=5, threshold=0.8).drop(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages, update ``n_chars``, and drop documents that become empty as a result.

    Every occurrence of a duplicate passage is removed, including repeats within a single document.
    """
    deduplicated_df = queries.PASSAGES.remove(_wrap_input_rows(docs)).where(
        "n_removed = 0 OR text != ''"
    )
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
        F.col("given.n_chars")
    )
    updated_row = (
        F.col("given").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    return deduplicated_df.select(updated_row.alias("changed")).select("changed.*")


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample and shuffle documents so that each source's weight is proportional to the square root of its size.

    Null is treated as a separate source. Duplicate rows are sampled identically and are adjacent in the output.
    """
    return mix_sources(_wrap_input_rows(docs), queries.MIX_EXPONENT).select("given.*")


def encode_and_decode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids``, token count, and SHA-256 digests of the ids and the decoded text.

    Null or empty text encodes to just the end-of-sequence id.
    """
    return queries.with_round_trip(docs).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "source", "ids"
    )


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("repeated substrings", cut_repeated_passages),
    ("source mixing", mix_to_target_weights),
    ("sentencepiece", encode_and_decode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages in order, writing each result under ``output`` for the next stage to read.

    A rerun with the same ``output`` skips completed stages whose input file names are unchanged. By default, results
    are written to a new directory under the shared folder.
    """
    docs = queries.read(spark, sf_dir)
    output = output or scratch_folder(spark, "corpus")
    label_files = queries.read(spark, sf_dir, "labels").inputFiles()
    for _, stage in STAGES:
        stage_output = VersionedFolder(spark, f"{output}/{stage.__name__}")
        input_fingerprint = hashlib.sha256(
            "\n".join(sorted(docs.inputFiles() + label_files)).encode()
        ).hexdigest()
        if input_fingerprint not in [
            version.batch for version in stage_output.versions()[-1:]
        ]:
            with stage_output.publish(input_fingerprint) as version_dir:
                stage(spark, docs, sf_dir).write.parquet(version_dir)
        docs = spark.read.parquet(stage_output.latest())
    return docs


def _wrap_input_rows(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the original row in ``given``, so added columns cannot overwrite it."""
    optional_columns = ["url"] if "url" in docs.columns else []
    return docs.select(
        "doc_id",
        "text",
        "lang",
        "source",
        *optional_columns,
        F.struct("*").alias("given"),
    )
