"""Allow or block pages by the longest matching URL rule, falling back to host reputation.

Trust is personalised PageRank seeded from trusted hosts (TrustRank; Gyongyi et al., 2004). Distrust is seeded from
blocked hosts and follows reversed edges, penalising hosts that link to them (Anti-TrustRank; Krishnan and Raj, 2006).
Each iteration is a join and a sum. Links are first aggregated to one edge per host pair to limit skew from large hosts.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folioscope.llm.tasks import staged
from folioscope.operators.combine import broadcast_if_small, union_tables
from folioscope.sources.workspace import materialize

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that indicate gambling, drugs, pornography, spam or tracking.
BLOCKED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s[^<>]*?\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
)
_MIRROR_SUBDOMAIN_PATTERN = r"^(?:www\d*|m|mobile|blog)\.(?=[^.]+\.)"
_CHECKPOINT_INTERVAL = 5


class Rule(NamedTuple):
    """An allow or block rule for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class PropagationConfig:
    """Settings for trust and distrust propagation.

    Seeds start with a score of 1. Each step propagates a `damping` fraction of a host's score, split by edge weight.
    A non-seed host is blocked if its distrust is at least `min_distrust` and exceeds its trust.
    """

    damping: float = 0.85
    steps: int = 20
    min_distrust: float = 0.25


DEFAULT_PROPAGATION_CONFIG = PropagationConfig()


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    blocked_words: Sequence[str] = BLOCKED_HOST_WORDS,
    propagation: PropagationConfig = DEFAULT_PROPAGATION_CONFIG,
) -> DataFrame:
    """Return `host`, `path`, `rule`, `verdict`, `trust` and `distrust` for each (`page_id`, `url`, `html`) row.

    Seeds are hosts matched by a host-wide rule, plus hosts whose name contains a blocked word (seeded as blocked).
    Block rules win ties between rules of equal length. A URL that is null or lacks `://` gets an empty host and path
    and is allowed. Null HTML has no links, and long HTML is not truncated. Duplicate rows are counted separately, null
    IDs are preserved, and empty input returns no rows.
    """
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed = pages.select(
        "page_id", _ascii_lower(host).alias("host"), path.alias("path"), "html"
    )
    with staged(pages.sparkSession) as retain:
        edges = materialize(build_host_edges(parsed))
        hosts = (
            union_tables([parsed.select("host"), edges.selectExpr("target as host")])
            .filter("host != ''")
            .distinct()
        )
        has_blocked_word = F.arrays_overlap(
            F.split("host", "[^a-z]+"), F.lit(list(blocked_words)).cast("array<string>")
        )
        seed_verdict = F.when(has_blocked_word, BLOCK).otherwise(
            _longest_matching_rule(F.col("host"), F.lit("/"), rules).verdict
        )
        reputations = retain(
            classify_hosts(
                edges,
                hosts.select("host", seed_verdict.alias("verdict")).dropna(),
                propagation,
            )
        )
    with_rules = parsed.select(
        "page_id",
        "host",
        "path",
        _longest_matching_rule(F.col("host"), F.col("path"), rules).alias("fit"),
    )
    return with_rules.join(broadcast_if_small(reputations), "host", "left").selectExpr(
        "page_id",
        "host",
        "path",
        "fit.name as rule",
        f"coalesce(fit.verdict, verdict, '{ALLOW}') as verdict",
        "coalesce(trust, 0) as trust",
        "coalesce(distrust, 0) as distrust",
    )


def build_host_edges(pages: DataFrame) -> DataFrame:
    """Build (`source`, `target`, `weight`) edges from `host` and `html`, weighted by the number of linking pages.

    A mirror such as www.example.com is also connected to example.com by one link in each direction.
    """
    targets = F.transform(
        F.regexp_extract_all("html", F.lit(_LINKED_HOST_PATTERN), 1), _ascii_lower
    )
    targets_with_self = F.array_union(
        F.array("host"), F.coalesce(targets, F.array("host"))
    )
    page_links = pages.select(
        F.col("host").alias("source"), F.explode(targets_with_self).alias("target")
    )
    page_links = page_links.filter("source != ''")
    host_links = materialize(
        page_links.groupBy("source", "target").agg(F.expr("count(*) as weight"))
    )
    sites = (
        host_links.select("target")
        .distinct()
        .withColumn("site", F.regexp_replace("target", _MIRROR_SUBDOMAIN_PATTERN, ""))
    )
    mirror_links = sites.selectExpr(
        "stack(2, target, site, site, target) as (source, target)", "1L as weight"
    )
    edges = union_tables([host_links, mirror_links]).filter("source != target")
    return edges.groupBy("source", "target").agg(F.sum("weight").alias("weight"))


def classify_hosts(
    edges: DataFrame,
    seeds: DataFrame,
    propagation: PropagationConfig = DEFAULT_PROPAGATION_CONFIG,
) -> DataFrame:
    """Return `trust`, `distrust` and `verdict` for each `host` reachable from `seeds` (`host`, `verdict`).

    Seeds keep their verdict. A seed listed as both allowed and blocked is blocked.
    """
    bidirectional_sql = f"stack(2, '{ALLOW}', source, target, '{BLOCK}', target, source) as (verdict, host, next)"
    transitions = edges.selectExpr(bidirectional_sql, "weight")
    totals = transitions.groupBy("verdict", "host").agg(F.sum("weight").alias("total"))
    share = (propagation.damping * F.col("weight") / F.col("total")).alias("share")
    transitions = materialize(
        transitions.join(materialize(totals), ["verdict", "host"]).select(
            "verdict", "host", "next", share
        )
    )
    scores = seed_scores = materialize(
        seeds.select("verdict", "host").distinct().withColumn("score", F.lit(1.0))
    )
    for step in range(1, propagation.steps + 1):
        contributions = scores.join(transitions, ["verdict", "host"]).selectExpr(
            "verdict", "next host", "score * share score"
        )
        scores = (
            union_tables([seed_scores, contributions])
            .groupBy("verdict", "host")
            .agg(F.sum("score").alias("score"))
        )
        if step % _CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores)
    totals = union_tables(
        [scores, seed_scores.selectExpr("host", "verdict as seed")]
    ).groupBy("host")
    totals = totals.agg(
        F.expr(f"sum(if(verdict = '{ALLOW}', score, 0)) as trust"),
        F.expr(f"sum(if(verdict = '{BLOCK}', score, 0)) as distrust"),
        F.expr(f"any(seed = '{BLOCK}') as is_blocked"),
    )
    block_condition = f"coalesce(is_blocked, distrust >= {propagation.min_distrust} and distrust > trust)"
    return totals.selectExpr(
        "host",
        "trust",
        "distrust",
        f"if({block_condition}, '{BLOCK}', '{ALLOW}') as verdict",
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _longest_matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the `name` and `verdict` of the longest matching rule, or null if none matches."""
    matches = [
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name()).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name()), rule.verdict != BLOCK)
        )
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )
