"""Allow or block pages by URL rules, falling back to link-based host reputation. Uses only built-in Spark functions.

Hosts whose pages are mostly allowed by the rules are trusted seeds, and those mostly blocked are blocked seeds. Trust
propagates along links as personalized PageRank (Gyöngyi et al., "Combating Web Spam with TrustRank", 2004). Distrust
propagates in reverse, to hosts that link to blocked ones (Krishnan and Raj, "Anti-Trust Rank", 2006).
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.llm.rows import join_on_computed_key, unique_column_name
from playtally.operators.hot_keys import lookup_join
from playtally.sources.scratch import ScratchTables, materialize

ALLOW, BLOCK = "allow", "block"

_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
)


@dataclass(frozen=True)
class PropagationConfig:
    """Settings for reputation propagation and the blocking threshold.

    Each seed starts with a score of 1, so the scale is independent of graph size. In each of up to ``steps``
    iterations, a host propagates a ``damping`` fraction of the score it just received and retains the rest. Hosts
    without outgoing edges propagate nothing. A host is blocked if its retained distrust is at least ``min_distrust``
    and exceeds its trust.
    """

    damping: float = 0.85
    steps: int = 20
    min_distrust: float = 0.01


DEFAULT_PROPAGATION = PropagationConfig()


def build_rule_table(
    spark: SparkSession, allow: Sequence[str] = (), block: Sequence[str] = ()
) -> DataFrame:
    """``(rule, verdict)`` rows for short lists of rules, each a host and a path like ``example.com/en/``."""
    rules = F.lit([*allow, *block]).cast("array<string>").alias("rule")
    verdicts = (
        F.lit([ALLOW] * len(allow) + [BLOCK] * len(block))
        .cast("array<string>")
        .alias("verdict")
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(F.arrays_zip(rules, verdicts))
    )


def _lowercase_host(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _url_part(group_index: int) -> Column:
    return F.regexp_extract(
        F.coalesce("url", F.lit("")), "://([^/?#]*)([^?#]*)", group_index
    )


def _host() -> Column:
    return _lowercase_host(_url_part(1))


def _rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``(host, fitting)`` rows listing the rules for each host and its parent domains in precedence order."""
    domain = F.substring_index("rule", "/", 1)
    rules = rules.filter(
        F.col("rule").isNotNull() & F.col("verdict").isin(ALLOW, BLOCK)
    ).select(
        _lowercase_host(domain).alias("domain"),
        F.struct(
            F.length("rule"),
            "verdict",
            F.length(domain),
            "rule",
            F.substr("rule", F.length(domain) + 1).alias("path"),
        ).alias("ranked"),
    )
    max_depth = rules.agg(F.max(F.size(F.split("domain", r"\.")))).scalar()
    depths = F.sequence(
        F.lit(1),
        F.least(F.size(F.split("host", r"\.")), F.coalesce(max_depth, F.lit(1))),
    )
    domains = (
        hosts.withColumn("depths", depths)
        .select("host", F.explode("depths").alias("depth"))
        .select("host", F.expr("substring_index(host, '.', -depth)").alias("domain"))
    )
    candidate_rules = F.sort_array(F.collect_set("ranked"), asc=False).alias("fitting")
    return domains.join(rules, "domain").groupBy("host").agg(candidate_rules)


def apply_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, plus the matching ``rule`` and ``verdict`` (null if unmatched).

    A rule matches its host and all subdomains when its path is a prefix of the URL path. The longest rule takes
    precedence, with ties broken by block over allow and then by longer host. Rules with nulls are ignored. A URL that
    is null or has no ``://`` gets an empty host and path.
    """
    candidates_col = unique_column_name(pages, "fitting")
    host_rules = materialize(
        _rules_by_host(pages.select(_host().alias("host")).distinct(), rules),
        "host-rules",
    )
    parsed_pages = pages.withColumns({"host": _host(), "path": _url_part(2)})
    pages_with_rules = join_on_computed_key(
        parsed_pages, host_rules.toDF("host", candidates_col), {"host": F.col("host")}
    )
    best_match = F.get(
        F.filter(candidates_col, lambda rule: F.startswith("path", rule["path"])), 0
    )
    return pages_with_rules.withColumns(
        {"rule": best_match["rule"], "verdict": best_match["verdict"]}
    ).drop(candidates_col)


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return distinct ``(source, target)`` host pairs where a page on the source links to the target."""
    targets = F.explode(
        F.array_distinct(F.regexp_extract_all("html", F.lit(_LINKED_HOST_PATTERN), 1))
    )
    links = pages.select(_host().alias("source"), "html").select(
        "source", targets.alias("target")
    )
    return (
        links.withColumn("target", _lowercase_host(F.col("target")))
        .filter("source NOT IN ('', target)")
        .distinct()
    )


def compute_host_reputation(
    links: DataFrame,
    seeds: DataFrame,
    propagation: PropagationConfig = DEFAULT_PROPAGATION,
) -> DataFrame:
    """Return ``(host, trust, distrust)`` for hosts reachable from the ``(host, verdict)`` seeds over distinct links.

    Trust and distrust propagate together as two layers of one graph. Each iteration is materialized, so losing an
    executor recomputes at most one iteration. Sums are partially aggregated before the shuffle, and adaptive query
    execution splits join partitions skewed by high-degree hosts.
    """
    node_keys = ["host", "verdict"]
    layered_edges = F.expr(
        f"stack(2, source, '{ALLOW}', target, target, '{BLOCK}', source)"
    ).alias(*node_keys, "receiver")
    with ScratchTables(links.sparkSession, "reputation") as scratch:
        edges = scratch.table(links.select(layered_edges))
        out_degrees = scratch.table(
            edges.groupBy(node_keys).agg(F.count("*").alias("receivers"))
        )
        step_scores = [
            scratch.table(
                seeds.select(node_keys).distinct().withColumn("amount", F.lit(1.0))
            )
        ]
        score_per_edge = (
            propagation.damping * F.col("amount") / F.col("receivers")
        ).alias("share")
        while len(step_scores) <= propagation.steps and not step_scores[-1].isEmpty():
            contributions = lookup_join(
                edges,
                step_scores[-1]
                .join(out_degrees, node_keys)
                .select(*node_keys, score_per_edge),
                node_keys,
                "inner",
            )
            next_scores = contributions.groupBy(
                F.col("receiver").alias("host"), "verdict"
            ).agg(F.sum("share").alias("amount"))
            step_scores.append(scratch.table(next_scores))

        def sum_retained_score(verdict: str) -> Column:
            amounts = F.when(F.col("verdict") == verdict, F.col("amount")).otherwise(
                0.0
            )
            # Round so that floating-point summation order does not decide ties.
            return F.round((1 - propagation.damping) * F.sum(amounts), 12)

        scores_by_host = reduce(DataFrame.unionByName, step_scores).groupBy("host")
        return materialize(
            scores_by_host.agg(
                sum_retained_score(ALLOW).alias("trust"),
                sum_retained_score(BLOCK).alias("distrust"),
            ),
            "reputation",
        )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    propagation: PropagationConfig = DEFAULT_PROPAGATION,
) -> DataFrame:
    """Run ``apply_rules`` and add host ``trust`` and ``distrust``, which set the ``verdict`` when no rule matches.

    A host is a seed if the rules give more than half of its pages the same verdict. The fallback allows hosts with no
    distrust and pages without a host. A null ``html`` has no links. Every row is classified, regardless of its id.
    """
    pages_with_rules = apply_rules(pages, rules)
    majority_verdicts = (
        F.when(2 * F.count_if(F.col("verdict") == verdict) > F.count("*"), verdict)
        for verdict in (ALLOW, BLOCK)
    )
    seeds = (
        pages_with_rules.filter("host != ''")
        .groupBy("host")
        .agg(F.coalesce(*majority_verdicts).alias("verdict"))
        .dropna()
    )
    scored_pages = join_on_computed_key(
        pages_with_rules,
        compute_host_reputation(extract_host_links(pages), seeds, propagation),
        {"host": F.col("host")},
    )
    trust = F.zeroifnull("trust")
    distrust = F.zeroifnull("distrust")
    fallback_verdict = F.when(
        (distrust >= propagation.min_distrust) & (distrust > trust), BLOCK
    ).otherwise(ALLOW)
    return scored_pages.withColumns(
        {
            "trust": trust,
            "distrust": distrust,
            "verdict": F.coalesce("verdict", fallback_verdict),
        }
    )
