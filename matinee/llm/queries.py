"""Predefined corpus jobs that take ``(spark, data_dir)``, and the configuration they share with the corpus pipeline.

``data_dir`` contains the Parquet tables ``documents``, ``labels``, ``pages``, ``benchmark`` and ``embeddings``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.llm.batches import sanitize_text
from matinee.llm.forest import nearest_neighbors
from matinee.llm.language import LanguageModel
from matinee.llm.lexical import LexicalSearch
from matinee.llm.minhash import NearDuplicates
from matinee.llm.mixing import mix_sources
from matinee.llm.negatives import HardNegativeMiner
from matinee.llm.quality import QualityModel
from matinee.llm.simhash import SimHash
from matinee.llm.substrings import RepeatedPassages
from matinee.llm.tokenizer import round_trip
from matinee.llm.toxicity import ToxicityModel
from matinee.llm.urls import Rule, extract_host, classify_urls, extract_path
from matinee.llm.vocabulary import Vocabulary
from matinee.llm.words import split_words
from matinee.operators.skew import lookup

URL_RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
PASSAGES = RepeatedPassages(window=35)
# Weight sources by the square root of their size to upsample small ones without excessive repetition.
MIX_EXPONENT = 0.5


def read(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    return with_round_trip(read(spark, data_dir)).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read(spark, data_dir).withColumn("held_out", _is_in_fold(2, of=4))
    model = LanguageModel.fit(docs.where("NOT held_out"), Vocabulary.load())
    return model.identify(docs).select("doc_id", "held_out", "lang_pred", "score")


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to its host's reputation.

    A page is bad if its document, identified by the last number in the URL path, is labelled low quality or toxic.
    Unlabelled pages are also classified, but do not contribute to their host's reputation.
    """
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    doc_id = F.regexp_extract(
        extract_path(F.col("url")), r"(?<!\d)(\d++)\D*+$", 1
    ).try_cast("long")
    labels = (
        read(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(F.expr("bool_or(quality = 0 OR toxic = 1) AS bad"))
    )
    outcomes = lookup(pages.withColumn("doc_id", doc_id), labels, "doc_id")
    return classify_urls(pages, outcomes, URL_RULES).drop("url")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a third of the labels from training."""
    docs = read(spark, data_dir)
    held_out = _is_in_fold(1, of=3)
    model = ToxicityModel.fit(docs, read(spark, data_dir, "labels").where(~held_out))
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from its text and site, and flag whether to keep it."""
    scored = with_quality(
        read(spark, data_dir), read(spark, data_dir, "labels"), keep_text=False
    )
    return scored.select("doc_id", "text_score", "site_prior", "score", "kept")


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by Jaccard similarity >= 0.85 on three-word shingles, marking each cluster's first as kept."""
    labelled = NearDuplicates(shingle_words=3, threshold=0.85).label(
        read(spark, data_dir)
    )
    return labelled.select("doc_id", "n_shingles", "component_id", "kept")


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 35-word passages, returning word counts and a digest of the remaining text."""
    df = PASSAGES.remove(read(spark, data_dir)).select(
        "doc_id", "n_removed", split_words(sanitize_text()).alias("kept")
    )
    return df.selectExpr(
        "doc_id",
        "size(kept) + n_removed AS n_words",
        "n_removed",
        "sha2(array_join(kept, ' '), 256) AS kept_sha256",
    )


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a shuffled sample the size of the corpus, weighting each source by the square root of its size."""
    return mix_sources(read(spark, data_dir), MIX_EXPONENT)


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each vector whose id is divisible by 20, find its 20 nearest neighbors by inner product, excluding itself."""
    vectors = read(spark, data_dir, "embeddings")
    return nearest_neighbors(vectors.where(F.col("vec_id") % 20 == 0), vectors, k=20)


def group_by_simhash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SimHash fingerprints from three-word shingles and cluster documents by Hamming distance <= 2."""
    simhash = SimHash(shingle_words=3, distance=2)
    return simhash.group(
        simhash.fingerprint(read(spark, data_dir)).select("doc_id", "fingerprint")
    )


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten lexical matches for each benchmark item, to detect possible benchmark contamination."""
    searcher = LexicalSearch(depth=10, k1_tenths=8, b_percent=90)
    return searcher.search(read(spark, data_dir, "benchmark"), read(spark, data_dir))


def training_triplets(vectors: DataFrame) -> DataFrame:
    """For every hundredth vector and its five positives, mine the ten hardest negatives scoring 30% to 90% as high."""
    miner = HardNegativeMiner(
        positives=5, negatives=10, low_percent=30, high_percent=90, scale=256
    )
    return miner.mine(vectors, F.col("vec_id") % 100 == 0)


def with_quality(
    docs: DataFrame, labels: DataFrame, keep_text: bool = True
) -> DataFrame:
    """Fit and apply the quality model. A site is the host and top-level directory of a document's ``url``.

    Documents without a URL fall back to ``source`` for the host and ``lang`` for the directory.
    """
    url = F.col("url") if ("url", "string") in docs.dtypes else F.lit("")
    has_host = extract_host(url) != ""
    host = F.when(has_host, extract_host(url)).otherwise(F.col("source"))
    section = F.when(
        has_host, F.regexp_extract(extract_path(url), "^/[^/]*/", 0)
    ).otherwise(F.col("lang"))
    return QualityModel.fit(docs, labels).score(
        docs, host, section, keep_text=keep_text
    )


def with_round_trip(docs: DataFrame) -> DataFrame:
    """Add the token ``ids``, the ``decoded`` text, the SHA-256 digest of each, and the token count."""
    return round_trip(docs, Vocabulary.load()).withColumns(
        {
            "n_tokens": F.size("ids").cast("long"),
            "ids_sha256": F.sha2(
                F.array_join(F.col("ids").cast("array<string>"), " "), 256
            ),
            "decoded_sha256": F.sha2("decoded", 256),
        }
    )


def _is_in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of the doc_id string, modulo ``of``, equals ``fold``. A null id is in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
