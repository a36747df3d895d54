"""Tests for longest-match URL rules and host reputation against closed-form PageRank. Hosts are synthetic."""

import random

import numpy as np
import pytest

from tests.llm.made_up import get_query_plan, table, add_conflicting_columns
from tillcast.llm import link_graph
from tillcast.llm.jobs import URL_RULES
from tillcast.llm.tables import SCHEMAS, scratch_tables
from tillcast.llm.urls import RULE_SCHEMA, filter_urls, extract_host_links

PAGES_SCHEMA = SCHEMAS["pages"]


def make_html_links(*hosts: str) -> str:
    return "".join(
        f'<a class="x" href="https://{host}/page">link</a>' for host in hosts
    )


def solve_page_rank(
    edges: set, n_nodes: int, seeds: list[int], damping: float
) -> np.ndarray:
    transitions = np.zeros((n_nodes, n_nodes))
    transitions[tuple(zip(*edges))] = 1
    transitions = (
        damping * transitions / np.maximum(transitions.sum(axis=1, keepdims=True), 1)
    )
    return np.linalg.inv(np.eye(n_nodes) - transitions)[seeds].sum(axis=0)


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://a.example.net/de/1": ("a.example.net", "/de/1", "net/", "block"),
        "HTTP://A.Example.NET/en/X?q=/#f": (
            "a.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/en/": ("example.net", "/en/", "example.net/en/", "allow"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://example.com/de/x#/en/": (
            "example.com",
            "/de/x",
            "example.com/de/",
            "block",
        ),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "http://example.com?to=http://b.net/": ("example.com", "", None, "allow"),
        "http://É.internet/a\nb": ("É.internet", "/a\nb", None, "allow"),
        "http://free-bets.org/fr/": ("free-bets.org", "/fr/", "org/fr/", "allow"),
        "http://free-bets.org/es/": ("free-bets.org", "/es/", None, "block"),
        "http://alphabets.org/es/": ("alphabets.org", "/es/", None, "allow"),
        "http://tie.test/a": ("tie.test", "/a", "tie.test/", "block"),
        "http://"
        + "a." * 50_000
        + "net/": ("a." * 50_000 + "net", "/", "net/", "block"),
        "example.net/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rules = [tuple(rule.values()) for rule in URL_RULES]
    rules += [
        ("allow", "tie.test", "/"),
        ("block", "TIE.test", "/"),
        ("block", None, "/"),
    ]
    pages_df = table(
        spark, PAGES_SCHEMA, [(page_id, url, None) for page_id, url in enumerate(cases)]
    )
    result_df = filter_urls(pages_df, table(spark, RULE_SCHEMA, rules))
    assert {
        r.url: (r.host, r.path, r.rule, r.verdict) for r in result_df.collect()
    } == cases
    assert "Python" not in get_query_plan(result_df)


def test_hosts_linking_to_blocked_hosts_are_blocked_unless_trust_is_higher(spark):
    links = {
        "bad.test": ["victim.test"],
        "good.test": ["reporter.test"],
        "farm.test": ["bad.test", "bad.test", "farm.test"],
        "reporter.test": ["bad.test"],
        "feeder.test": ["farm.test"],
        "victim.test": [],
    }
    rows = [
        (None, f"http://{host}/", make_html_links(*targets))
        for host, targets in links.items()
    ]
    pages_df = add_conflicting_columns(
        table(spark, PAGES_SCHEMA, rows * 2), "host rule rules source target trust"
    )
    rules_df = table(
        spark, RULE_SCHEMA, [("block", "bad.test", "/"), ("allow", "good.test", None)]
    )
    actual = filter_urls(pages_df, rules_df).collect()
    assert len(actual) == 12
    assert {
        r.host: (r.verdict, round(r.trust, 5), round(r.distrust, 5)) for r in actual
    } == {
        "bad.test": ("block", 0.7225, 1.0),
        "good.test": ("allow", 1.0, 0.36125),
        "farm.test": ("block", 0.0, 0.425),
        "reporter.test": ("allow", 0.85, 0.425),
        "feeder.test": ("block", 0.0, 0.36125),
        "victim.test": ("allow", 0.61412, 0.0),
    }


def test_page_rank_converges_to_linear_solution_with_salted_hub(spark, monkeypatch):
    monkeypatch.setattr(link_graph, "ROWS_PER_SHARE", 4)
    rng = random.Random(7)
    edges = {(0, node) for node in range(1, 30)}
    edges |= {tuple(rng.sample(range(40), 2)) for _ in range(70)}
    expected = solve_page_rank(edges, 40, [0, 35], damping=0.3)

    edges_df = table(spark, "source int, target int", edges)
    seeds_df = table(spark, "node int", [[0], [35]])
    with scratch_tables(spark) as store:
        scores = dict(
            link_graph.personalised_page_rank(
                edges_df, seeds_df, store, 0.3, 1e-5
            ).collect()
        )
    assert [scores.get(node, 0) for node in range(40)] == pytest.approx(
        expected, abs=1e-5
    )


def test_page_rank_converges_on_cyclic_graph(spark):
    edges_df = table(spark, "source int, target int", [(0, 1), (1, 0)])
    seeds_df = table(spark, "node int", [[0]])
    with scratch_tables(spark) as store:
        scores_df = link_graph.personalised_page_rank(edges_df, seeds_df, store, 0.75)
        assert sum(row.score for row in scores_df.collect()) == pytest.approx(
            4, abs=3e-3
        )


def test_verdicts_match_reference_rules_and_linear_solution(spark):
    rng = random.Random(8)
    domains = ["net", "org", "example.com", *["test"] * 5]
    hosts = [f"h{n}.{domain}" for n, domain in enumerate(domains * 3)]
    edges = {tuple(rng.sample(range(24), 2)) for _ in range(40)}
    trust = solve_page_rank(edges, 24, [1, 9, 17], damping=0.4)
    distrust = solve_page_rank(
        {edge[::-1] for edge in edges}, 24, [0, 8, 16], damping=0.4
    )
    rows, expected = [], {}
    for n, host in enumerate(hosts):
        for path in ("/de/x", "/fr/x"):
            html = make_html_links(
                *[hosts[target] for source, target in edges if source == n]
            )
            rows.append((len(rows), f"http://{host}{path}", html))
            matching_rules = [
                r
                for r in URL_RULES
                if host.endswith(r["host"]) and path.startswith(r["path"])
            ]
            reputation_verdict = (
                "block" if distrust[n] > max(trust[n], 0.05) else "allow"
            )
            expected[rows[-1][0]] = (
                matching_rules[-1]["action"] if matching_rules else reputation_verdict
            )
    rules_df = table(spark, RULE_SCHEMA, [tuple(rule.values()) for rule in URL_RULES])
    actual = filter_urls(
        table(spark, PAGES_SCHEMA, rows), rules_df, max_distrust=0.05, damping=0.4
    ).collect()
    assert {row.page_id: row.verdict for row in actual} == expected
    assert {row.verdict for row in actual if row.rule is None} == {"allow", "block"}


def test_extracts_only_anchor_links_to_other_hosts(spark):
    html = "<a " * 50_000 + """<A\nHREF = 'HTTP://One.test'><a href=//two.test?x>
        <a href="/local"><a href="http://me.test">
        <img src="http://image.test/"><a data-href="http://data.test">
        <a href="mailto:a@mail.test">"""
    links_df = extract_host_links(
        table(spark, PAGES_SCHEMA, [(1, "http://me.test/", html), (2, None, html)])
    )
    assert set(map(tuple, links_df.collect())) == {
        ("me.test", "one.test"),
        ("me.test", "two.test"),
    }


def test_handles_empty_inputs(spark):
    empty_rules_df = table(spark, RULE_SCHEMA, [])
    assert filter_urls(table(spark, PAGES_SCHEMA, []), empty_rules_df).collect() == []
    pages_df = table(spark, PAGES_SCHEMA, [(1, "http://casino.test/", "")])
    assert (
        filter_urls(pages_df, empty_rules_df, blocked_words=[]).first().verdict
        == "allow"
    )
