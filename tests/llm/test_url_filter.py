"""Tests for URL filtering. All hosts and pages are synthetic."""

import random
import re

import numpy as np
import pytest

from airloom.llm import url_filter
from airloom.llm.queries import URL_RULES, read_table, url_verdicts
from airloom.llm.url_filter import (
    ALLOW,
    BLOCK,
    PageRankConfig,
    extract_host_links,
    classify_pages,
    rank_hosts,
    build_rule_table,
)
from airloom.workspace import iterate, create_small_table
from tests.llm.corpora import collect_by_id, add_conflicting_columns
from tests.support import get_executed_plan, rows, setting


def create_pages_df(spark, records):
    return create_small_table(spark, records, "page_id long, url string, html string")


def build_links_html(*hosts):
    return "".join(
        f'<a class="x" href="https://{host}/page">link</a>' for host in hosts
    )


def test_url_verdicts_applies_longest_matching_rule(spark, data_dir):
    urls = dict(read_table(spark, data_dir, "pages").select("page_id", "url").collect())
    verdicts = collect_by_id(url_verdicts(spark, data_dir), "page_id")
    assert verdicts.keys() == urls.keys()
    for page_id, row in verdicts.items():
        assert f"://{row.host}{row.path}" in urls[page_id].lower()
        matching_rules = [
            rule for rule in URL_RULES if f".{rule}" in f".{row.host}{row.path}"
        ]
        assert row.rule == max(matching_rules, key=len, default=None)
        assert row.verdict == URL_RULES.get(
            row.rule, BLOCK if row.distrust > row.trust else ALLOW
        )


def test_urls_are_parsed_and_matched_on_whole_domain_labels(spark):
    expected = {
        "HTTP://WWW.Example.COM/en/A?x=/fr/": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            ALLOW,
        ),
        "x://a.b.example.com/en/#top": (
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        "x://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
        "x://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "x://example.com?to=y://net/es/": ("example.com", "", None, ALLOW),
        "x://net/es/\nmore": ("net", "/es/\nmore", "net/es/", BLOCK),
        "x://É.net:80/fr/": ("É.net:80", "/fr/", None, ALLOW),
        "example.com/en/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    result_df = classify_pages(
        create_pages_df(
            spark, [(page_id, url, None) for page_id, url in enumerate(expected)]
        ),
        build_rule_table(spark, URL_RULES),
    )
    assert [row[1:5] for row in rows(result_df)] == list(expected.values())


def test_extracts_links_from_anchor_tags_in_entire_page(spark):
    html = (
        "<A HREF=//B.test>1</A> <a\nhref = 'http://c.test?q'>2</a> <a href='/d.test'>3</a> <a data-href='//e.test'>"
        f"<img src='http://f.test/'> {build_links_html('a.test', 'c.test')} {'<p>text</p>' * 100_000} {build_links_html('g.test')}"
    )
    links_df = extract_host_links(
        create_pages_df(
            spark,
            [(0, "http://a.test/", html), (1, None, html), (2, "http://h.test/", "")],
        )
    )
    assert rows(links_df) == [
        ("a.test", "b.test"),
        ("a.test", "c.test"),
        ("a.test", "g.test"),
    ]


@pytest.mark.parametrize("fan_size", [2, PageRankConfig.fan_size])
def test_ranks_match_exact_pagerank_solution(spark, fan_size):
    rng, n_hosts = random.Random(0), 30
    links = {
        (src, dst)
        for src in range(n_hosts - 3)
        for dst in [0, *rng.sample(range(n_hosts), 2)]
        if src != dst
    }
    adjacency = np.zeros((n_hosts, n_hosts))
    adjacency[tuple(zip(*links))] = 1
    links_df = create_small_table(
        spark,
        [(str(src), str(dst)) for src, dst in links],
        "host string, target string",
    )
    seeds_df = create_small_table(
        spark, [("1", True), ("2", True), ("0", False)], "host string, trusted boolean"
    )
    ranks = collect_by_id(
        rank_hosts(
            links_df,
            seeds_df,
            PageRankConfig(damping=0.5, tolerance=1e-4, fan_size=fan_size),
        ),
        "host",
    )
    for column, matrix, seed_hosts in (
        ("trust", adjacency, [1, 2]),
        ("distrust", adjacency.T, [0]),
    ):
        transition = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(n_hosts) - 0.5 * transition.T, np.isin(range(n_hosts), seed_hosts)
        )
        assert [
            ranks[str(n)][column] if str(n) in ranks else 0 for n in range(n_hosts)
        ] == pytest.approx(expected, abs=3e-4)


def test_skewed_host_is_balanced_across_partitions_and_links_are_not_reshuffled(
    spark, monkeypatch
):
    captured = {}

    def spy_iterate(start, step, is_final):
        by_partition = (
            step.args[0]
            .selectExpr("spark_partition_id() AS task", "size(neighbours) AS n")
            .groupBy("task")
        )
        captured["loads"] = [n for _, n in by_partition.sum("n").collect()]
        captured["plan"] = get_executed_plan(step(start))
        return iterate(start, step, is_final)

    monkeypatch.setattr(url_filter, "iterate", spy_iterate)
    links_df = spark.range(1, 20_001).selectExpr("string(id) AS host", "'0' AS target")
    seeds_df = create_small_table(spark, [("0", False)], "host string, trusted boolean")
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        ranks_df = rank_hosts(links_df, seeds_df, PageRankConfig(fan_size=50))
    assert rows(ranks_df.groupBy("distrust").count()) == [
        (0.85 / 20_000, 20_000),
        (1.0, 1),
    ]
    assert (
        max(captured["loads"]) < 1.3 * np.mean(captured["loads"])
        and len(captured["loads"]) == 8
    )
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\(.*fan#.*ENSURE_REQUIREMENTS",
                captured["plan"],
            )
        )
        == 1
    ), captured["plan"]


def test_blocks_hosts_linking_to_blocked_hosts_unless_trust_outweighs_distrust(spark):
    graph = {
        "good.test": ["vouched.test"],
        "bad.test": ["victim.test"],
        "vouched.test": ["bad.test"],
        "feeder.test": ["bad.test"],
        "remote.test": ["feeder.test"],
        "victim.test": [],
    }
    pages_df = create_pages_df(
        spark,
        [
            (0, f"http://{host}/", build_links_html(*targets))
            for host, targets in graph.items()
        ],
    )
    result_df = classify_pages(
        pages_df, build_rule_table(spark, {"good.test/": ALLOW, "bad.test/": BLOCK})
    )
    assert {row.host for row in result_df.collect() if row.verdict == BLOCK} == {
        "bad.test",
        "feeder.test",
        "remote.test",
    }


def test_handles_tied_rules_null_ids_duplicate_rows_conflicting_columns_and_empty_input(
    spark,
):
    pages_df = add_conflicting_columns(
        create_pages_df(spark, [(None, "http://a.test/x", None)] * 2)
    )
    tied_rules_df = create_small_table(
        spark,
        [("a.test/", ALLOW), ("a.test/", BLOCK), (None, ALLOW)],
        "rule string, verdict string",
    )
    assert (
        rows(
            classify_pages(pages_df, tied_rules_df).select("page_id", "rule", "verdict")
        )
        == [(None, "a.test/", BLOCK)] * 2
    )
    assert (
        rows(
            classify_pages(pages_df, build_rule_table(spark, {})).select(
                "rule", "verdict"
            )
        )
        == [(None, ALLOW)] * 2
    )
    assert classify_pages(create_pages_df(spark, []), tied_rules_df).collect() == []
