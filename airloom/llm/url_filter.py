"""URL filtering by allow/block rules and trust propagation over the host link graph, using only built-in functions.

Trust propagates forward along links from trusted hosts (TrustRank, Gyongyi et al. 2004). Distrust propagates
backward from blocked hosts (Anti-TrustRank, Krishnan and Raj 2006), because a host controls its outbound links
but not its inbound links.

Per-host tables are materialized before joins, so that Spark can broadcast them when they are small, and can
otherwise split a skewed host across tasks.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    first,
    inline,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    substring_index,
    when,
    xxhash64,
)

from airloom.llm.documents import ascii_lower
from airloom.workspace import iterate, materialize

ALLOW, BLOCK = "allow", "block"

# Trust and distrust propagate over two copies of the graph, stored in one table and distinguished by ``trusted``.
_VERTEX = ["trusted", "host"]

_URL = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST = (
    r"""(?i)<a\s[^<>]*?(?<=\s)href\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]+)"""
)


@dataclass(frozen=True)
class PageRankConfig:
    """Settings for rank propagation and blocking. Each seed starts at rank 1, so none depends on the graph size.

    A host's adjacency list is split into buckets ("fans") of about ``fan_size`` links. This distributes high-degree
    hosts across tasks to avoid skew, and does not affect the ranks.
    """

    damping: float = 0.85
    tolerance: float = 1e-3
    min_distrust: float = 0.1
    fan_size: int = 256

    def __post_init__(self) -> None:
        if not (0 <= self.damping < 1 and self.tolerance > 0 and self.fan_size > 0):
            raise ValueError(
                "damping runs from 0 to below 1, and tolerance and fan_size must be positive."
            )


def build_rule_table(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """Build the rules table for ``classify_pages`` from a small mapping such as ``{"example.com/ads/": BLOCK}``."""
    rule_array, verdict_array = (
        lit(list(values)).cast("array<string>")
        for values in (verdicts, verdicts.values())
    )
    return (
        spark.range(1, numPartitions=1)
        .select(inline(arrays_zip(rule_array, verdict_array)))
        .toDF("rule", "verdict")
    )


def classify_pages(
    pages: DataFrame, rules: DataFrame, config: PageRankConfig = PageRankConfig()
) -> DataFrame:
    """Classify each page as allowed or blocked.

    Returns the page's ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``, and its host's ``trust`` and
    ``distrust``.

    ``rules`` is a table of any size with columns ``rule`` (a host followed by a path prefix) and ``verdict``. A rule
    matches pages on its host or any subdomain whose path starts with the prefix. The longest match wins, and block
    wins ties. Hosts with a majority of pages allowed by rules are trust seeds, and those with a majority blocked are
    distrust seeds. An unmatched page is blocked if its host's distrust is at least ``min_distrust`` and exceeds its
    trust.

    A URL that is null or has no ``://`` gets an empty host and path, is excluded from the graph, and is allowed.
    Null or empty ``html`` has no links, and long HTML is not truncated. Ids may be null or non-unique, and duplicate
    rows are each classified. Empty input returns no rows, and other columns are ignored.
    """
    parsed_urls = pages.select(
        "page_id", _url_host().alias("host"), _url_part(2).alias("path")
    )
    rule_matches = materialize(_match_rules(parsed_urls, rules))
    host_majorities = rule_matches.groupBy("host").agg(
        *(
            (2 * count_if(col("verdict") == verdict) > count("*")).alias(verdict)
            for verdict in (ALLOW, BLOCK)
        )
    )
    seeds = host_majorities.filter(col(ALLOW) | col(BLOCK)).select(
        "host", col(ALLOW).alias("trusted")
    )
    ranks = materialize(rank_hosts(extract_host_links(pages), seeds, config))
    is_distrusted = (col("distrust") >= config.min_distrust) & (
        col("distrust") > col("trust")
    )
    verdict = coalesce("verdict", when(is_distrusted, BLOCK).otherwise(ALLOW))
    ranked_pages = rule_matches.join(ranks, "host", "left").fillna(
        0.0, ["trust", "distrust"]
    )
    return ranked_pages.select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "trust", "distrust"
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract the distinct (``host``, ``target``) edges from the pages' anchor tags, excluding self-links."""
    targets = array_distinct(regexp_extract_all("html", lit(_LINKED_HOST)))
    links = pages.select(_url_host().alias("host"), explode(targets).alias("target"))
    return (
        links.withColumn("target", ascii_lower(col("target")))
        .filter("host NOT IN ('', target)")
        .distinct()
    )


def rank_hosts(
    links: DataFrame, seeds: DataFrame, config: PageRankConfig = PageRankConfig()
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` as two personalized PageRanks, for every host reached from ``seeds``.

    Each iteration propagates only the rank received in the previous one, damped and split equally among neighbors,
    until every host receives less than ``tolerance``. Both scores are propagated in the same join. Ranks are not
    normalized to sum to 1.

    The adjacency lists are partitioned once and cached, so each iteration shuffles only ranks. Partitions lost with
    an executor are recomputed from the materialized links, and each iteration's stored ranks replace the previous ones.
    """
    edges = materialize(links).selectExpr(
        "stack(2, true, host, target, false, target, host) AS (trusted, host, next)"
    )
    edge_weight = config.damping / count("*")
    n_fans = ceil(count("*") / config.fan_size)
    degrees = materialize(
        edges.groupBy(*_VERTEX).agg(edge_weight.alias("share"), n_fans.alias("n_fans"))
    )
    hubs = degrees.filter("n_fans > 1").selectExpr(
        *_VERTEX, "0D AS rank", "0D AS arrived", "n_fans"
    )
    initial_ranks = materialize(
        _sum_ranks(
            seeds.selectExpr(*_VERTEX, "1D AS rank", "1D AS arrived", "1L AS n_fans"),
            hubs,
        )
    )
    adjacency_lists = _build_adjacency_lists(edges.join(degrees, _VERTEX)).persist()
    try:
        is_active = col("arrived") >= config.tolerance
        ranks = iterate(
            initial_ranks,
            partial(_propagate_ranks, adjacency_lists),
            lambda state: state.filter(is_active).isEmpty(),
        )
    finally:
        adjacency_lists.unpersist()
    sums = expr("sum(IF(trusted, rank, 0)) AS trust"), expr(
        "sum(IF(trusted, 0, rank)) AS distrust"
    )
    return ranks.filter("rank > 0").groupBy("host").agg(*sums)


def _build_adjacency_lists(edges: DataFrame) -> DataFrame:
    """Hash each vertex's ``neighbours`` into ``n_fans`` lists, partitioned and sorted by the propagation join key."""
    join_keys = [*_VERTEX, "fan"]
    num_partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        edges.withColumn("fan", pmod(xxhash64("next"), "n_fans"))
        .repartition(num_partitions, *join_keys)
        .groupBy(*join_keys)
        .agg(first("share").alias("share"), collect_list("next").alias("neighbours"))
        .sortWithinPartitions(*join_keys)
    )


def _propagate_ranks(fans: DataFrame, ranks: DataFrame) -> DataFrame:
    deltas = ranks.filter("arrived > 0").selectExpr(
        *_VERTEX, "arrived", "explode(sequence(0, n_fans - 1)) AS fan"
    )
    contributions = fans.join(deltas, [*_VERTEX, "fan"]).selectExpr(
        "trusted", "neighbours", "arrived * share AS rank"
    )
    updates = contributions.selectExpr(
        "trusted",
        "explode(neighbours) AS host",
        "rank",
        "rank AS arrived",
        "1L AS n_fans",
    )
    return _sum_ranks(ranks.withColumn("arrived", lit(0.0)), updates)


def _sum_ranks(ranks: DataFrame, updates: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("rank", "arrived"))
    return (
        ranks.unionByName(updates)
        .groupBy(*_VERTEX)
        .agg(*sums, F.max("n_fans").alias("n_fans"))
    )


def _url_part(group: int) -> Column:
    return regexp_extract(coalesce("url", lit("")), _URL, group)


def _url_host() -> Column:
    return ascii_lower(_url_part(1))


def _match_rules(parsed_urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Equi-join rules to the domain suffixes of each distinct host, then pick each row's best match by path prefix."""
    candidate_sql = (
        "struct(length(rule) AS length, verdict = 'block' AS blocks, rule, verdict, "
        "substring(rule, length(domain) + 1) AS prefix) AS choice"
    )
    valid_rules = rules.select("rule", "verdict").dropna()
    domain_rules = valid_rules.withColumn(
        "domain", ascii_lower(substring_index("rule", "/", 1))
    ).selectExpr("domain", candidate_sql)
    suffixes_sql = "transform(sequence(1, size(split(host, '[.]'))), labels -> substring_index(host, '.', -labels))"
    domains = (
        parsed_urls.select("host")
        .distinct()
        .selectExpr("host", f"explode({suffixes_sql}) AS domain")
    )
    host_rules = (
        domains.join(domain_rules, "domain")
        .groupBy("host")
        .agg(collect_set("choice").alias("choices"))
    )
    best_match_sql = (
        "array_max(filter(choices, choice -> startswith(path, choice.prefix))) AS best"
    )
    matched = parsed_urls.join(materialize(host_rules), "host", "left").selectExpr(
        *parsed_urls.columns, best_match_sql
    )
    return matched.select(*parsed_urls.columns, "best.rule", "best.verdict")
