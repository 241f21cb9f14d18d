"""Tests for URL rules on hand-written cases, and host reputation against exact PageRank."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from changeweir.frames import create_dataframe
from changeweir.llm.link_graph import host_reputation
from changeweir.llm.queries import URL_RULES
from changeweir.llm.url_filters import RULE_SCHEMA, UrlFilter, extract_host_links
from tests.llm.support import collect_by_id, with_conflicting_columns
from tests.support import to_multiset

PAGE_SCHEMA = "page_id bigint, url string, html string"
SEED_HOST_SCHEMA = "host string, trusted boolean"


@pytest.fixture
def url_filter(spark) -> UrlFilter:
    edge_case_rules = [("allow", "net", "/fr/"), ("block", None, "/"), *URL_RULES]
    return UrlFilter(
        create_dataframe(spark, [*URL_RULES, *edge_case_rules], RULE_SCHEMA)
    )


def test_longest_matching_rule_takes_precedence(spark, url_filter):
    # The URLs are synthetic test data.
    expected_by_url = {
        None: ("", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "HTTP://A.Example.COM/en/x?q=/#f": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "x://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "x://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "x://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "x://example.com?to=y://a.net/fr/": ("example.com", "", None, "allow"),
        "://É.net/fr/\nmore": ("É.net", "/fr/\nmore", "net/fr/", "block"),
        "x://net/es": ("net", "/es", None, "allow"),
    }
    pages = create_dataframe(
        spark,
        2 * [(n, url, None) for n, url in enumerate(expected_by_url)],
        PAGE_SCHEMA,
    )
    result_df = url_filter.judge(
        with_conflicting_columns(pages), create_dataframe(spark, [], SEED_HOST_SCHEMA)
    )
    expected_rows = [
        (n, *row, 0.0, 0.0) for n, row in enumerate(expected_by_url.values())
    ]
    assert to_multiset(result_df) == to_multiset(2 * expected_rows)


def test_extracts_only_followable_links_with_a_host(spark):
    html = """<A class=x HREF='HTTPS://One.test/a'> <a href=//two.test> <a href="/local">
        <a href="http://ad.test" rel="noopener nofollow"> <!-- <a href="http://old.test"> -->
        <script>'<a href="http://script.test">'</script> <abbr href="http://no.test">"""
    pages = create_dataframe(
        spark,
        [(1, "http://a.test/", "<p>" * 300_000 + html), (2, None, html)],
        PAGE_SCHEMA,
    )
    assert to_multiset(extract_host_links(pages)) == to_multiset(
        [("a.test", "one.test"), ("a.test", "two.test")]
    )


def test_reputation_matches_exact_pagerank_solution(spark):
    rng, num_hosts = Random(0), 30
    sources = [rng.choice([0, n % num_hosts]) for n in range(3 * num_hosts)]
    edges = [(source, rng.choice([1, rng.randrange(num_hosts)])) for source in sources]
    adjacency = np.zeros((num_hosts, num_hosts))
    for source, target in edges:
        adjacency[source, target] = source != target

    def solve_pagerank(matrix: np.ndarray, seeds: list[int]) -> np.ndarray:
        transitions = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        return np.linalg.solve(
            np.eye(num_hosts) - 0.4 * transitions.T, np.isin(range(num_hosts), seeds)
        )

    reputation = host_reputation(
        create_dataframe(spark, [*edges, (None, 1)], "source int, target int"),
        create_dataframe(
            spark,
            [(0, True), (0, True), (5, True), (1, False)],
            "host int, trusted boolean",
        ),
        damping=0.4,
    )
    actual = np.zeros((num_hosts, 2))
    for host, *scores in reputation.collect():
        actual[host] = scores
    assert actual[:, 0] == pytest.approx(solve_pagerank(adjacency, [0, 5]), abs=2e-3)
    assert actual[:, 1] == pytest.approx(solve_pagerank(adjacency.T, [1]), abs=2e-3)


def test_blocks_hosts_linking_to_blocked_hosts_unless_trust_is_higher(
    spark, url_filter
):
    # The hosts are synthetic test data.
    outlinks = {
        "big-casino.test": ["victim.test"],
        "farm.test": ["big-casino.test"],
        "feeder.test": ["farm.test"],
        "paper.test": ["big-casino.test"],
        "library.example.com": ["paper.test"],
        "victim.test": [],
        "occasinos.test": [],
    }
    rows = [
        (
            n,
            f"http://{host}/",
            "".join(f'<a href="http://{target}/">' for target in targets),
        )
        for n, (host, targets) in enumerate(outlinks.items())
    ]
    pages = create_dataframe(spark, rows, PAGE_SCHEMA)
    results = collect_by_id(
        url_filter.judge(pages, url_filter.seeds(pages, ["casino"]))
    )
    blocked_hosts = {row.host for row in results.values() if row.verdict == "block"}
    assert blocked_hosts == {"big-casino.test", "farm.test", "feeder.test"}


def test_empty_pages_and_rules_return_no_rows(spark):
    pages = create_dataframe(spark, [], PAGE_SCHEMA)
    url_filter = UrlFilter(create_dataframe(spark, [], RULE_SCHEMA))
    assert url_filter.judge(pages, url_filter.seeds(pages)).collect() == []
