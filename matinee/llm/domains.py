"""Split hosts into registered domain and public suffix by joining against a suffix list of any size.

Rules follow the Public Suffix List format: ``co.uk`` is a suffix, the wildcard ``*.ck`` makes every name under ``ck``
a suffix, and ``!www.ck`` is an exception to it. Exception rules take precedence; otherwise the longest match wins.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.llm.words import ascii_lower
from matinee.operators.skew import lookup
from matinee.runtime import measured

# Common multi-label public suffixes, used when the full list is not provided.
MULTI_LABEL_SUFFIXES = (
    "ac.jp",
    "ac.uk",
    "blogspot.com",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "edu.au",
    "github.io",
    "gov.au",
    "gov.uk",
    "netlify.app",
    "org.au",
    "org.uk",
)
# Each row counts as one narrow row toward the broadcast limit, plus one more per ROW_BYTES bytes of text.
ROW_BYTES = 32

Suffixes = DataFrame | Sequence[str]


def read_public_suffixes(spark: SparkSession, path: str) -> DataFrame:
    """Read the first token of each line of a text file as ``suffix``, skipping blank lines and ``//`` comments."""
    tokens_df = spark.read.text(path).select(
        F.regexp_extract("value", r"^\s*(\S*)", 1).alias("suffix")
    )
    return tokens_df.where((F.col("suffix") != "") & ~F.col("suffix").startswith("//"))


def with_domains(
    sites_df: DataFrame, suffixes: Suffixes = MULTI_LABEL_SUFFIXES
) -> DataFrame:
    """Add ``suffix`` and registered ``domain`` columns to a DataFrame with one row per non-null ``site``.

    If no rule matches, the suffix is the last label. A site that is itself a suffix is its own domain. An IP address
    is also its own domain and has an empty suffix. Null and duplicate rules are ignored.
    """
    if not isinstance(suffixes, DataFrame):
        suffixes = sites_df.sparkSession.createDataFrame(
            pa.table({"suffix": pa.array(suffixes, pa.string())})
        )
    site = F.col("site")
    rule = ascii_lower(F.col("suffix"))
    priority = F.struct(
        rule.startswith("!").cast("int").alias("excepted"),
        count_labels(rule).alias("labels"),
    )
    rules_df = suffixes.select(
        F.regexp_replace(rule, r"^(!|\*\.)", "").alias("ending"),
        priority.alias("entry"),
    )
    rules_df, stats = measured(
        rules_df.distinct(),
        load=estimate_broadcast_rows("ending"),
        labels=F.max("entry.labels"),
    )

    candidates_df = sites_df.withColumn(
        "ending", explode_host_suffixes(site, stats["labels"] or 1)
    )
    applicable_rule = F.when(
        F.col("entry.labels") <= count_labels(site), F.col("entry")
    )
    joined_df = lookup(
        candidates_df, rules_df, "ending", "left", table_rows=stats["load"]
    )
    best_rule_df = joined_df.groupBy(*sites_df.columns).agg(
        F.max(applicable_rule).alias("entry")
    )
    n_suffix_labels = F.coalesce(
        F.col("entry.labels") - F.col("entry.excepted"), F.lit(1)
    )
    is_ip_address = site.rlike(r"^([\d.]+|\[.*\])$")
    return best_rule_df.select(
        *sites_df.columns,
        F.when(is_ip_address, "")
        .otherwise(_last_labels(site, n_suffix_labels))
        .alias("suffix"),
        F.when(is_ip_address, site)
        .otherwise(_last_labels(site, n_suffix_labels + 1))
        .alias("domain"),
    )


def explode_host_suffixes(host: Column, max_labels: int) -> Column:
    """Explode a host into one row per suffix: its last label, its last two, and so on up to ``max_labels``."""
    label_counts = F.sequence(F.lit(1), F.least(count_labels(host), F.lit(max_labels)))
    return F.explode(
        F.transform(label_counts, lambda n_labels: _last_labels(host, n_labels))
    )


def count_labels(host: Column) -> Column:
    return F.length(host) - F.length(F.replace(host, F.lit("."))) + 1


def estimate_broadcast_rows(*column_names: str) -> Column:
    """Return an aggregate that estimates the broadcast size, in narrow rows, of a table with these string columns."""
    return F.zeroifnull(
        F.ceil(F.sum(1 + F.octet_length(F.concat(*column_names)) / ROW_BYTES))
    )


def _last_labels(host: Column, n_labels: Column) -> Column:
    return F.call_function("substring_index", host, F.lit("."), -n_labels)
