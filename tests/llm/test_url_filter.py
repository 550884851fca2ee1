"""Tests for URL filtering. All hosts and pages are synthetic."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from playtally.llm.url_filter import (
    PropagationConfig,
    apply_rules,
    extract_host_links,
    compute_host_reputation,
    classify_urls,
    build_rule_table,
)
from tests.support import to_multiset, create_dataframe, get_physical_plan

PAGES_SCHEMA = "url string, html string"
EXPECTED_RULE_MATCHES = {
    "https://WWW.Example.com/en/a?x=/y#z": (
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    "https://awww.example.com/en/": (
        "awww.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "https://example.com?/en/": ("example.com", "", None, None),
    "x://É.tie/a/b://c": ("É.tie", "/a/b://c", "tie/", "block"),
    "://" + "a." * 5_000 + "com/": ("a." * 5_000 + "com", "/", "com/", "allow"),
    "example.com/en/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def make_page(host, *targets, path="/"):
    return f"https://{host}{path}", "".join(
        f'<a href="https://{target}/x">link</a>' for target in targets
    )


def test_longest_matching_rule_takes_precedence(spark):
    rules_df = build_rule_table(
        spark,
        ["com/", "www.example.com/en/", "tie/", None],
        ["example.com/en/", "tie/", "tie/"],
    )
    pages_df = create_dataframe(
        spark,
        "url string, fitting string, host string",
        [(url, "own", "old") for url in EXPECTED_RULE_MATCHES] * 2,
    )

    result_df = apply_rules(pages_df, rules_df).select(
        "url", "fitting", "host", "path", "rule", "verdict"
    )

    assert to_multiset(result_df) == to_multiset(
        [(url, "own", *expected) for url, expected in EXPECTED_RULE_MATCHES.items()] * 2
    )


def test_extracts_only_anchor_links_to_external_hosts(spark):
    html = """<A class=x HREF='HTTP://One.test?x'><a href=//two.test><a href="/own"><a href="https://self.test/">
        <link href="https://style.test"><a data-href="https://data.test"><a href="mailto:a@mail.test">"""
    pages_df = create_dataframe(
        spark,
        PAGES_SCHEMA,
        [("https://self.test/", html)] * 2
        + [(None, html), ("https://empty.test", None)],
    )

    assert to_multiset(extract_host_links(pages_df)) == to_multiset(
        [("self.test", "one.test"), ("self.test", "two.test")]
    )


def test_reputation_matches_forward_and_reverse_personalized_pagerank(spark):
    rng = random.Random(1)
    links = {tuple(rng.sample(range(30), 2)) for _ in range(60)} | {
        (host, 0) for host in range(1, 12)
    }
    adjacency = np.zeros((30, 30))
    adjacency[tuple(zip(*links, strict=True))] = 1

    def compute_pagerank(matrix, seeds):
        transition = 0.85 * matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        return 0.15 * sum(
            np.linalg.matrix_power(transition, power) for power in range(4)
        )[seeds].sum(axis=0)

    seeds_df = create_dataframe(
        spark,
        "host bigint, verdict string",
        [(1, "allow"), (2, "allow"), (2, "allow"), (0, "block")],
    )
    actual = np.zeros((30, 2))
    edges_df = create_dataframe(spark, "source bigint, target bigint", list(links))
    for host, *scores in compute_host_reputation(
        edges_df, seeds_df, PropagationConfig(steps=3)
    ).collect():
        actual[host] = scores

    assert actual == pytest.approx(
        np.stack(
            [compute_pagerank(adjacency, [1, 2]), compute_pagerank(adjacency.T, [0])],
            axis=1,
        ),
        abs=1e-9,
    )


def test_blocks_hosts_linking_to_blocked_hosts_unless_trusted_or_allowlisted(spark):
    expected_verdicts = {
        make_page("good.test", "vouched.test"): "allow",
        make_page("bad.test", "victim.test"): "block",
        make_page("farm.test", "bad.test"): "block",
        make_page("farm.test", path="/other"): "block",
        make_page("farm.test", path="/ok/"): "allow",
        make_page("feeder.test", "farm.test"): "block",
        make_page("vouched.test", "bad.test"): "allow",
        make_page("victim.test"): "allow",
        (None, None): "allow",
    }
    rules_df = build_rule_table(
        spark, allow=["good.test/", "farm.test/ok/"], block=["bad.test/"]
    )
    pages_df = create_dataframe(
        spark, PAGES_SCHEMA, list(expected_verdicts)
    ).withColumn("trust", F.lit("old"))

    classified_df = classify_urls(pages_df, rules_df, PropagationConfig(steps=2))

    assert to_multiset(classified_df.select("url", "html", "verdict")) == to_multiset(
        [(*row, verdict) for row, verdict in expected_verdicts.items()]
    )
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(classified_df))
