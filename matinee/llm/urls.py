"""Rule-based URL filtering, with host reputation as the fallback.

Rules are applied with a join, so a blocklist can have millions of entries. Each host is looked up by all its suffixes,
and each path only at the prefix lengths that have rules for that suffix. A host's rules are never collected in one row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, fields
from statistics import NormalDist
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.arguments import require_choice, require_fraction
from matinee.functions.names import unique_column_name
from matinee.llm.domains import (
    MULTI_LABEL_SUFFIXES,
    Suffixes,
    explode_host_suffixes,
    estimate_broadcast_rows,
    count_labels,
    with_domains,
)
from matinee.llm.shrinkage import beta_lower_bound, with_posterior_rates
from matinee.operators.skew import lookup
from matinee.runtime import measured

VERDICTS = ("allow", "block")


@dataclass(frozen=True)
class Rule:
    """Assigns a ``verdict`` to URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        require_choice("verdict", self.verdict, VERDICTS)

    @property
    def name(self) -> str:
        return self.host + self.path


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased text after the first ``://`` up to a ``/``, ``?`` or ``#``, or an empty string."""
    return F.translate(
        _first_match(url, "://([^/?#]*)"), ascii_uppercase, ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Return the text after the host up to a ``?`` or ``#``, or an empty string if there is none."""
    return _first_match(url, "://[^/?#]*([^?#]*)")


def host_reputation(
    pages: DataFrame,
    outcomes: DataFrame,
    confidence: float = 0.95,
    suffixes: Suffixes = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Compute the page ``count``, posterior ``bad_rate`` and ``bad_rate_bound`` for each ``site`` in either input.

    ``outcomes`` has a ``url`` and a ``bad`` label. Null labels are ignored, and repeated labels are averaged so each
    URL counts once. Rates shrink from host to registered domain to suffix to the global rate, so a host without
    outcomes inherits from its parent levels. The true rate exceeds the bound with probability ``confidence``.
    """
    url_labels = outcomes.groupBy("url").agg(
        F.avg(F.col("bad").cast("double")).alias("bad")
    )
    all_urls = pages.select("url", F.lit(1).alias("page")).unionByName(
        url_labels, allowMissingColumns=True
    )
    site_counts = all_urls.groupBy(_extract_site(F.col("url")).alias("site")).agg(
        F.count("page").alias("count"),
        F.coalesce(F.sum("bad"), F.lit(0)).alias("hits"),
        F.count("bad").alias("trials"),
    )
    alpha, beta = F.col("alpha"), F.col("beta")
    return with_posterior_rates(
        with_domains(site_counts, suffixes), ["suffix", "domain", "site"]
    ).select(
        "site",
        "suffix",
        "domain",
        "count",
        (alpha / (alpha + beta)).alias("bad_rate"),
        beta_lower_bound(alpha, beta, NormalDist().inv_cdf(confidence)).alias(
            "bad_rate_bound"
        ),
    )


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: DataFrame | Sequence[Rule] = (),
    max_bad_rate: float = 0.3,
    confidence: float = 0.95,
    suffixes: Suffixes = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Add the ``host``, ``path``, matching ``rule``, ``verdict`` and host reputation rates for each page's ``url``.

    The longest matching rule applies. Ties are broken by the longer host, then in favour of blocking.
    If no rule matches, a page is blocked when its lower bound from ``host_reputation`` exceeds ``max_bad_rate``.
    URLs that are null or lack ``://`` share the empty host. With no outcomes, only rules can block a page.

    A ``rules`` DataFrame has the fields of ``Rule``; rows with a null field or an unknown verdict are ignored. See
    ``matinee.llm.domains`` for the format of a ``suffixes`` table.
    """
    require_fraction(max_bad_rate=max_bad_rate)
    reputation, stats = measured(
        host_reputation(pages, outcomes, confidence, suffixes),
        rows=F.count("*"),
        busiest=F.max("count"),
    )
    url = F.col("url")
    join_key = unique_column_name("site", pages)
    rates_col = unique_column_name("rates", pages)
    # Hash site names so every row has the same small size, which the broadcast relies on.
    site_rates = reputation.selectExpr(
        f"xxhash64(site) AS {join_key}",
        "count",
        f"struct(bad_rate, bad_rate_bound) AS {rates_col}",
    )
    keyed_pages = pages.withColumns(
        {
            "host": extract_host(url),
            "path": extract_path(url),
            join_key: F.xxhash64(_extract_site(url)),
        }
    )
    size_hints = {
        "busiest": stats["busiest"],
        "table_rows": stats["rows"],
        "counts": site_rates,
    }
    joined = lookup(
        keyed_pages, site_rates.drop("count"), join_key, "left", **size_hints
    )
    reputation_verdict = F.when(
        F.col(rates_col).bad_rate_bound > max_bad_rate, "block"
    ).otherwise("allow")
    rule_col = unique_column_name("fitting", pages)
    output_columns = {
        "rule": F.col(rule_col)["name"],
        "verdict": F.coalesce(F.col(rule_col).verdict, reputation_verdict),
    }
    output_columns |= {
        name: F.col(rates_col)[name] for name in ("bad_rate", "bad_rate_bound")
    }
    return (
        _with_matching_rule(joined, keyed_pages, rules, rule_col)
        .withColumns(output_columns)
        .drop(join_key, rates_col, rule_col)
    )


def _with_matching_rule(
    df: DataFrame, urls: DataFrame, rules: DataFrame | Sequence[Rule], name: str
) -> DataFrame:
    """Add the best matching rule, if any, as the struct ``name``. ``urls`` has the same hosts and paths as ``df``.

    Rules depend only on a host suffix and a path prefix, so each distinct pair (``place``) is looked up once.
    """
    if not isinstance(rules, DataFrame):
        columns = {
            f.name: pa.array([getattr(rule, f.name) for rule in rules], pa.string())
            for f in fields(Rule)
        }
        rules = df.sparkSession.createDataFrame(pa.table(columns))
    host, path = F.col("host"), F.col("path")
    valid_rules = rules.where(
        F.col("verdict").isin(*VERDICTS) & host.isNotNull() & path.isNotNull()
    )
    rules, rule_stats = measured(
        valid_rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict")),
        load=estimate_broadcast_rows("host", "path"),
        labels=F.max(count_labels(host)),
        host=F.zeroifnull(F.max(F.length(host))),
        path=F.zeroifnull(F.max(F.length(path))),
    )
    # Hosts contain no slashes, so the first slash separates the host suffix from the path prefix.
    url_key = F.concat(
        F.right(host, F.lit(rule_stats["host"] + 1)),
        F.lit("/"),
        F.left(path, F.lit(rule_stats["path"])),
    )
    key_counts, key_stats = measured(
        urls.groupBy(url_key.alias("place")).count(),
        rows=F.count("*"),
        busiest=F.max("count"),
    )
    matches = _match_longest_rules(
        key_counts,
        key_stats["rows"],
        rules,
        rule_stats["load"],
        rule_stats["labels"] or 1,
    )
    matches, match_stats = measured(
        matches, load=estimate_broadcast_rows("place", "rule.name")
    )
    join_key = unique_column_name("place", df)
    size_hints = {
        "busiest": key_stats["busiest"],
        "table_rows": match_stats["load"],
        "counts": key_counts.toDF(join_key, "count"),
    }
    return lookup(
        df.withColumn(join_key, url_key),
        matches.toDF(join_key, name),
        join_key,
        "left",
        **size_hints,
    ).drop(join_key)


def _match_longest_rules(
    url_keys: DataFrame,
    n_keys: int,
    rules: DataFrame,
    broadcast_rows: int,
    max_labels: int,
) -> DataFrame:
    """Return the highest-priority ``rule`` for each ``place`` that matches any of the deduplicated ``rules``."""
    host_suffix = F.substring_index("place", "/", 1)
    path_prefix = F.substr("place", F.length(host_suffix) + 2)
    size_hints = {"busiest": n_keys, "table_rows": broadcast_rows}
    path_lengths = rules.select("host", F.length("path").alias("length")).distinct()
    suffixes = url_keys.select(
        "place",
        path_prefix.alias("stem"),
        explode_host_suffixes(host_suffix, max_labels).alias("host"),
    )
    candidates = lookup(suffixes, path_lengths, "host", **size_hints).where(
        F.col("length") <= F.length("stem")
    )
    matches = lookup(
        candidates.withColumn("path", F.left("stem", "length")),
        rules,
        ["host", "path"],
        **size_hints,
    )
    name = F.concat("host", "path")
    ranked_rule = F.struct(
        F.length(name).alias("length"),
        F.length("host").alias("reach"),
        "verdict",
        name.alias("name"),
    )
    return matches.groupBy("place").agg(F.max(ranked_rule).alias("rule"))


def _extract_site(url: Column) -> Column:
    """Return the host without user info, port or trailing dot, so these variants share one reputation."""
    return F.regexp_replace(extract_host(url), r"^.*@|\.?(:\d*)?$", "")


def _first_match(text: Column, pattern: str) -> Column:
    return F.coalesce(F.regexp_extract(text, pattern, 1), F.lit(""))
