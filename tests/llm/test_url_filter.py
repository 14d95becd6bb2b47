import numpy as np
import pytest

from folioscope.llm import jobs
from folioscope.llm.url_filter import (
    PropagationConfig,
    Rule,
    classify_hosts,
    classify_urls,
)
from folioscope.sources.workspace import local_table
from tests.llm.support import assert_matches_sql, sorted_tuples, make_pages_df

SHORT_PROPAGATION = PropagationConfig(steps=3)


def test_scores_match_power_iteration(spark):
    rng = np.random.default_rng(2)
    weights = (
        rng.integers(1, 5, (30, 30))
        * (rng.random((30, 30)) < 0.08)
        * ~np.eye(30, dtype=bool)
    )
    edges = [
        (str(source), str(target), int(weights[source, target]))
        for source, target in np.argwhere(weights)
    ]
    seeds_df = local_table(
        spark,
        [("0", "allow"), ("1", "allow"), ("2", "block")],
        "host string, verdict string",
    )
    edges_df = local_table(spark, edges, "source string, target string, weight long")
    classified_df = classify_hosts(edges_df, seeds_df, PropagationConfig(steps=7))
    actual = np.zeros((2, 30))
    for row in classified_df.collect():
        actual[:, int(row.host)] = row.trust, row.distrust
    for actual_scores, adjacency, seed_hosts in zip(
        actual, (weights, weights.T), ([0, 1], [2]), strict=True
    ):
        expected_scores = restart = np.isin(np.arange(30), seed_hosts).astype(float)
        for _ in range(7):
            expected_scores = (
                restart
                + 0.85
                * (expected_scores / np.maximum(adjacency.sum(axis=1), 1))
                @ adjacency
            )
        assert actual_scores == pytest.approx(expected_scores)


def test_blocks_untrusted_hosts_that_link_to_spam(spark):
    # All hostnames are fictional.
    links = {
        "library.org": ["news.net"],
        "news.net": ["big-casino.net"],
        "farm.net": ["BIG-casino.net", "library.org"],
        "feeder.net": ["farm.net"],
        "big-casino.net": ["victim.net"],
        "victim.net": [],
        "roads.net": [],
    }
    html_by_host = {
        host: "".join(f"<A class=x HREF='//{target}/a'>" for target in targets)
        for host, targets in links.items()
    }
    pages_df = make_pages_df(
        spark,
        [(n, f"http://{host}/", html_by_host[host]) for n, host in enumerate(links)],
    )
    classified_rows = classify_urls(
        pages_df, jobs.URL_RULES, propagation=SHORT_PROPAGATION
    ).collect()
    assert {row.host for row in classified_rows if row.verdict == "block"} == {
        "big-casino.net",
        "farm.net",
        "feeder.net",
    }


def test_rule_matching_and_edge_cases(spark):
    cases = [
        (
            "HTTP://WWW.Example.ORG/en/12?q=/es/#x",
            "www.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/EN/1", "example.org", "/EN/1", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://a.org?x=/", "a.org", "", None, "allow"),
        ("http://casino.com/fr/1", "casino.com", "/fr/1", "com/fr/", "allow"),
        ("http://casino.com/fr", "casino.com", "/fr", None, "block"),
        ("x://com/de/://org/", "com", "/de/://org/", "com/de/", "block"),
        ("http://É.com:80/de/", "É.com:80", "/de/", None, "allow"),
        (
            "http://tie.net/" + "p" * 50_000,
            "tie.net",
            "/" + "p" * 50_000,
            "net/pppp",
            "block",
        ),
        *((url, "", "", None, "allow") for url in (None, None, "", "example.org/es/")),
    ]
    pages_df = make_pages_df(
        spark, [(None, url, None if url else "<a " * 50_000) for url, *_ in cases]
    )
    rules = [*jobs.URL_RULES, Rule("allow", "tie.net"), Rule("block", "net", "/pppp")]
    classified_df = classify_urls(
        pages_df, rules, propagation=SHORT_PROPAGATION
    ).select("host", "path", "rule", "verdict")
    assert sorted_tuples(classified_df.collect()) == sorted_tuples(
        case[1:] for case in cases
    )


def test_empty_table(spark):
    assert (
        classify_urls(make_pages_df(spark, []), [], [], SHORT_PROPAGATION).count() == 0
    )


def test_job_matches_reference_sql(spark, tables):
    classified_df = jobs.url_verdicts(spark, tables).selectExpr(
        "*", "if(rule is null, null, verdict) as rule_verdict"
    )
    assert_matches_sql(classified_df, tables, "url_rules")
