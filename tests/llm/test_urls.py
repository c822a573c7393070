"""Tests for URL parsing, rule matching and host reputation."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from matinee.llm import queries
from matinee.llm.domains import read_public_suffixes, with_domains
from matinee.llm.shrinkage import beta_lower_bound, with_posterior_rates
from matinee.llm.urls import Rule, host_reputation, classify_urls
from tests.llm import corpus

OUTCOME_SCHEMA = "url string, bad boolean"
# Synthetic URLs with their expected host, path, rule and verdict.
URL_VERDICT_CASES = [
    (
        "https://WWW.Example.com/en/a?x=/1#y",
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    (
        "http://m.www.example.com/en/",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    (
        "http://blog.example.com/en/1",
        "blog.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    ("http://example.com/EN/1", "example.com", "/EN/1", "com/", "allow"),
    ("http://notexample.com/en/1", "notexample.com", "/en/1", "com/", "allow"),
    ("http://example.net/fr/", "example.net", "/fr/", "net/fr/", "block"),
    ("http://example.net/fr", "example.net", "/fr", None, "allow"),
    ("http://example.net?to=http://a.net/es/", "example.net", "", None, "allow"),
    ("http://ÉX.com#/en/", "Éx.com", "", None, "allow"),
    ("http://u@example.net:80/es/\n", "u@example.net:80", "/es/\n", None, "allow"),
    ("file:///es/", "", "/es/", None, "allow"),
    ("example.net/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def build_outcome_rows(host_counts: dict[str, tuple[int, int]]) -> list[tuple]:
    return [
        (f"http://{host}/{n}", n < bad)
        for host, (bad, total) in host_counts.items()
        for n in range(total)
    ]


def test_classifies_by_rules_only_when_outcomes_are_empty(spark):
    pages = corpus.add_conflicting_columns(
        corpus.table(spark, [row[:1] for row in URL_VERDICT_CASES], "url string")
    )
    rows = classify_urls(
        pages, corpus.table(spark, [], OUTCOME_SCHEMA), queries.URL_RULES
    ).collect()
    assert [
        (row.url, row.host, row.path, row.rule, row.verdict) for row in rows
    ] == URL_VERDICT_CASES
    corpus.assert_conflicting_columns_preserved(rows)


def test_breaks_rule_ties_and_handles_very_long_url(spark):
    rules = [Rule("allow", "b.example", "/x/"), Rule("block", "example", "/x/y/")]
    rules += [Rule("allow", "c.example"), Rule("block", "c.example")]
    urls = [
        "https://b.example/x/y/z",
        "https://c.example/",
        f"https://{'a.' * 2000}c.example/{'x/' * 100_000}",
    ]
    pages = corpus.table(spark, list(enumerate(urls)), "page_id long, url string")
    rows = (
        classify_urls(pages, corpus.table(spark, [], OUTCOME_SCHEMA), rules)
        .orderBy("page_id")
        .collect()
    )
    assert [(row.rule, row.verdict) for row in rows] == [
        ("b.example/x/", "allow"),
        *[("c.example/", "block")] * 2,
    ]


def test_large_rule_table_matches_brute_force(spark, as_if_huge):
    rng = random.Random(0)

    def generate_url_parts(max_labels: int, max_path_length: int) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "b", "ab", "é", ""], k=rng.randint(1, max_labels))
        )
        path = "/" + "".join(rng.choices("xy/", k=rng.randrange(max_path_length)))
        return host if rng.random() < 2 / 3 else "a.b", path

    random_rules = [
        (rng.choice(["allow", "block"]), *generate_url_parts(3, 7)) for _ in range(3000)
    ]
    rules = [rule for rule in random_rules if len(rule[2]) > 2] + [
        ("block", "é.ab", "")
    ]
    invalid_rules = [
        (None, "a", "/"),
        ("maybe", "b", "/"),
        ("block", None, "/"),
        ("block", "a", None),
    ]
    urls = [("http://{}{}".format(*generate_url_parts(6, 10)),) for _ in range(600)] + [
        ("http://a.b/xx",),
        ("x://é.ab",),
    ] * 150
    rules_df = corpus.add_conflicting_columns(
        corpus.table(
            spark, rules + invalid_rules, "verdict string, host string, path string"
        )
    )
    rows = classify_urls(
        corpus.table(spark, urls, "url string"),
        corpus.table(spark, [], OUTCOME_SCHEMA),
        rules_df,
    ).collect()
    assert len(rows) == len(urls) and any(row.rule is None for row in rows)
    for row in rows:
        matches = [
            (len(host + path), len(host), verdict, host + path)
            for verdict, host, path in rules
            if f".{row.host}".endswith(f".{host}") and row.path.startswith(path)
        ]
        assert (row.verdict, row.rule) == (
            max(matches)[2:] if matches else ("allow", None)
        )


def test_public_suffix_list_supports_wildcards_and_exceptions(
    spark, tmp_path, as_if_huge
):
    lines = [
        "// made up",
        "",
        "uk",
        "GOV.uk remark",
        "service.gov.uk",
        "uk",
        "*.ck",
        "!www.ck",
        "*.kobe.jp",
    ]
    (tmp_path / "list.dat").write_text("\n".join(lines))
    expected = {
        "a.tax.service.gov.uk": ("tax.service.gov.uk", "service.gov.uk"),
        "www.leeds.gov.uk": ("leeds.gov.uk", "gov.uk"),
        "gov.uk": ("gov.uk", "gov.uk"),
        "a.shop.co.ck": ("shop.co.ck", "co.ck"),
        "a.www.ck": ("www.ck", "ck"),
        "kobe.jp": ("kobe.jp", "jp"),
        "a.b.unlisted": ("b.unlisted", "unlisted"),
        "[::1]": ("[::1]", ""),
        "": ("", ""),
    }
    sites = corpus.table(spark, [(site,) for site in expected], "site string")
    rows = with_domains(
        sites, read_public_suffixes(spark, str(tmp_path / "list.dat"))
    ).collect()
    assert {row.site: (row.domain, row.suffix) for row in rows} == expected
    assert {row.suffix for row in with_domains(sites, []).collect()} == {
        "uk",
        "ck",
        "jp",
        "unlisted",
        "",
    }


def compute_reference_posteriors(
    counts: dict[tuple, tuple[float, float]],
) -> dict[tuple, tuple[float, float]]:
    """Compute each group's posterior (alpha, beta) from (hits, trials). Keys list hierarchy levels, coarsest first."""
    if () in counts:
        return {(): (1 + counts[()][0], 1 + counts[()][1] - counts[()][0])}
    children_by_parent = defaultdict(list)
    for group, (hits, trials) in counts.items():
        children_by_parent[group[:-1]] += [(hits / trials, trials)] if trials else []
    ss_between = ss_within = effective_size = dof_between = dof_within = 0
    for rates, trials in (
        np.array(children).T for children in children_by_parent.values() if children
    ):
        ss_between += trials @ (rates - np.average(rates, weights=trials)) ** 2
        ss_within += trials @ (rates * (1 - rates))
        effective_size += trials.sum() - trials @ trials / trials.sum()
        dof_between = dof_between + len(rates) - 1
        dof_within = dof_within + (trials - 1).sum()
    strength = 10
    if dof_between and dof_within > 0:
        between_variance = (
            ss_between - ss_within / dof_within * dof_between
        ) / effective_size
        strength = (
            np.clip(ss_within / dof_within / between_variance, 2, 200)
            if between_variance > 0
            else 200
        )
    weighted = {
        group: np.array(stats) * (strength + 1) / (strength + max(stats[1], 1))
        for group, stats in counts.items()
    }
    parent_posteriors = compute_reference_posteriors(
        {
            key: sum(stats for child, stats in weighted.items() if child[:-1] == key)
            for key in children_by_parent
        }
    )
    posteriors = {}
    for group, (hits, trials) in counts.items():
        leave_one_out = np.array(parent_posteriors[group[:-1]]) - [
            weighted[group][0],
            weighted[group][1] - weighted[group][0],
        ]
        posteriors[group] = tuple(
            leave_one_out * strength / (strength + leave_one_out.sum() + 1)
            + [hits, trials - hits]
        )
    return posteriors


def test_host_reputation_matches_reference_implementation(spark):
    rng, counts = np.random.default_rng(0), {}
    for suffix, mean in (("test", 0.1), ("co.uk", 0.3), ("github.io", 0.7)):
        for domain, rate in enumerate(rng.beta(6 * mean, 6 * (1 - mean), 6)):
            for host, trials in enumerate(rng.integers(0, 25, 5).tolist()):
                hits = rng.binomial(
                    trials, rng.beta(0.1 + 15 * rate, 0.1 + 15 * (1 - rate))
                )
                counts[suffix, f"d{domain}", f"h{host}"] = hits, trials
    host_counts = {".".join(reversed(group)): stats for group, stats in counts.items()}
    pages = corpus.table(
        spark, [(f"http://{host}/",) for host in host_counts], "url string"
    )
    rows = classify_urls(
        pages, corpus.table(spark, build_outcome_rows(host_counts), OUTCOME_SCHEMA)
    ).collect()
    posteriors = compute_reference_posteriors(counts)
    assert len(rows) == len(host_counts) and {row.verdict for row in rows} == {
        "allow",
        "block",
    }
    for row in rows:
        alpha, beta = posteriors[tuple(reversed(row.host.split(".", 2)))]
        bound = np.quantile(rng.beta(alpha, beta, 50_000), 0.05)
        assert row.bad_rate == pytest.approx(alpha / (alpha + beta))
        assert (
            row.verdict == ("block" if bound > 0.3 else "allow")
            or abs(bound - 0.3) < 0.015
        )


def test_blocks_host_only_with_sufficient_evidence(spark, as_if_huge):
    host_counts = {f"h{n}.spam.test": (19, 20) for n in range(6)} | {
        "fine.spam.test": (0, 200),
        "unlucky.d0.test": (1, 1),
    }
    host_counts |= {
        f"h{n}.d{domain}.test": (n % 2, 20) for domain in range(8) for n in range(3)
    }
    host_counts |= {"hacked.d1.test": (55, 60)}
    verdicts = {
        "h0.spam.test": "block",
        "me@H1.spam.test.:8080": "block",
        "h2.spam.test": "allow",
        "fine.spam.test": "allow",
        "unlucky.d0.test": "allow",
        "hacked.d1.test": "block",
        "h0.d1.test": "allow",
        "unheard.example": "allow",
    }
    duplicate_and_null_rows = [("http://unlucky.d0.test/0", True)] * 50 + [
        ("http://h0.d1.test/x", None),
        (None, False),
    ]
    outcomes = corpus.table(
        spark, build_outcome_rows(host_counts) + duplicate_and_null_rows, OUTCOME_SCHEMA
    )
    pages = corpus.table(
        spark,
        [(f"http://{host}/", host) for host in verdicts] * 30,
        "url string, name string",
    )
    rows = classify_urls(pages, outcomes, [Rule("allow", "h2.spam.test")]).collect()
    assert sorted((row.name, row.verdict) for row in rows) == sorted(
        [*verdicts.items()] * 30
    )


def test_unseen_host_inherits_reputation_from_consistent_siblings(spark):
    host_counts = {
        f"h{n}.{domain}.test": (bad, 20)
        for domain, bad in (("spam", 19), ("fine", 1))
        for n in range(6)
    }
    pages = corpus.table(
        spark,
        [(f"http://new.{domain}.test/",) for domain in ("spam", "fine", "other")],
        "url string",
    )
    rows = classify_urls(
        pages, corpus.table(spark, build_outcome_rows(host_counts), OUTCOME_SCHEMA)
    ).collect()
    assert [row.verdict for row in rows] == ["block", "allow", "allow"]


def test_hosts_are_split_into_domain_and_suffix(spark):
    expected = {
        "a.b.shop.co.uk": ("shop.co.uk", "co.uk"),
        "x.taco.uk": ("taco.uk", "uk"),
        "localhost": ("localhost",) * 2,
    }
    expected |= {"192.0.2.1": ("192.0.2.1", "")}
    pages = corpus.table(
        spark, [(f"http://{host}/",) for host in expected], "url string"
    )
    rows = host_reputation(pages, corpus.table(spark, [], OUTCOME_SCHEMA)).collect()
    assert {row.site: (row.domain, row.suffix) for row in rows} == expected


def test_shrinkage_error_is_close_to_error_with_true_prior(spark):
    rng = np.random.default_rng(0)
    means = np.repeat(rng.uniform(0.1, 0.9, 20), 50)
    rates = rng.beta(20 * means, 20 * (1 - means))
    trials = rng.integers(0, 12, 1000)
    hits = rng.binomial(trials, rates)
    rows = [(n // 50, n, int(hits[n]), int(trials[n])) for n in range(1000)]
    counts = corpus.table(spark, rows, "parent int, child int, hits int, trials int")
    fitted = (
        with_posterior_rates(counts, ["parent", "child"])
        .toPandas()
        .sort_values("child")
    )
    oracle_rates = (hits + 20 * means) / (trials + 20)
    assert ((fitted.alpha / (fitted.alpha + fitted.beta) - rates) ** 2).mean() < 1.2 * (
        (oracle_rates - rates) ** 2
    ).mean()


def test_lower_bound_is_close_to_the_true_quantile(spark):
    shapes = [
        (a, b) for a in (0.01, 0.5, 1.0, 3.0, 40.0, 1e6) for b in (1.0, 5.0, 300.0)
    ]
    bounds = corpus.table(spark, shapes, "a double, b double").select(
        beta_lower_bound(F.col("a"), F.col("b"), 1.645)
    )
    quantiles = [
        np.quantile(np.random.default_rng(0).beta(a, b, 200_000), 0.05)
        for a, b in shapes
    ]
    assert [row[0] for row in bounds.collect()] == pytest.approx(quantiles, abs=0.015)


def test_empty_table(spark):
    empty_df = corpus.table(spark, [], OUTCOME_SCHEMA)
    assert classify_urls(empty_df, empty_df, queries.URL_RULES).collect() == []


def test_job_classifies_every_page(spark, given_folder):
    pages = corpus.given(given_folder, "pages")
    rows = queries.filter_urls(spark, given_folder).toPandas().merge(pages)
    assert len(rows) == len(pages) and set(rows.verdict) == {"allow", "block"}
    for row in rows.itertuples():
        host, path = re.match(
            "([^/?#]*)([^?#]*)", (row.url or "").partition("://")[2]
        ).groups()
        host_rules = [
            rule
            for rule in queries.URL_RULES
            if f".{host.lower()}".endswith(f".{rule.host}")
        ]
        rule = max(
            (rule for rule in host_rules if path.startswith(rule.path)),
            key=lambda rule: len(rule.name),
            default=None,
        )
        assert (row.host, row.path, row.rule) == (
            host.lower(),
            path,
            rule and rule.name,
        )
        assert row.verdict == (
            rule.verdict if rule else "block" if row.bad_rate_bound > 0.3 else "allow"
        )
