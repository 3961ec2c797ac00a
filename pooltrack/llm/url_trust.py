"""URL filters: rules first, link-graph trust for every other host.

Rules allow or block urls by host and path. Hosts with allowed pages are
trusted seeds of a personalised PageRank along the links between hosts.
Hosts with blocked pages are distrusted seeds of the same walk against the
links, so hosts that link to bad ones lose standing. A url without a rule is
blocked when its host's distrust exceeds its trust. The walks go on until they
reach no further host and the scores have settled.

Links are summed per pair of hosts before any walk, so the rounds work on
host pairs and never on pages.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pooltrack.llm.urls import LOWER, UPPER, url_host, url_path
from pooltrack.sources.tables import read_table, run_dir, table_writer


class Rule(NamedTuple):
    """Fits ``host`` and its subdomains where the url's path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


RULES = (Rule("allow", "org"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
         Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"))

DAMPING = 0.85
#: What all scores together may still change by when the walk ends.
TOLERANCE = 1e-4
#: Rounds between two tables of scores.
KEEP_EVERY = 8

#: Host scores joined by broadcast, at most; a row has well under 100 bytes.
BROADCAST_HOSTS = 100_000

LINK = r"""(?i)(?:href|src)\s*=\s*["']?\s*[a-z][a-z0-9+.-]*://([^/?#"'\s>]+)"""


def fitting_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits; null without one."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"),
                                      F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """``(source, target, links)`` between different hosts.

    Links come from the pages' markup. A subdomain and its parent domain
    also link to each other once, as one owner runs both.
    """
    marked = pages.select(F.col("host").alias("source"), F.explode(F.regexp_extract_all(
        F.coalesce("html", F.lit("")), F.lit(LINK), F.lit(1))).alias("target"))
    marked = (marked.select("source", F.translate("target", UPPER, LOWER).alias("target"))
              .groupBy("source", "target").agg(F.count("*").alias("links")))
    parent = F.regexp_extract("host", r"^[^.]+\.([^.]+\..+)$", 1)
    owned = pages.select("host", parent.alias("parent")).where("parent <> ''").distinct()
    return (marked.union(owned.select("host", "parent", F.lit(1).cast("long")))
            .union(owned.select("parent", "host", F.lit(1).cast("long")))
            .where("source <> '' and target <> '' and source <> target")
            .groupBy("source", "target").agg(F.sum("links").alias("links")))


def propagate(links: DataFrame, seeds: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """``(host, trust, distrust)`` of every host that a walk reaches.

    ``seeds`` has host, trust and distrust with each column summing to one.
    Trust follows the links, distrust goes against them. A round moves at
    most ``DAMPING`` of what the round before moved, which tells how many are
    enough for ``tolerance``; longer chains of links are followed to their end.
    """
    keep = table_writer(links.sparkSession, run_dir(links.sparkSession, "host_scores"))
    both = (links.select(F.lit("trust").alias("kind"), F.col("source").alias("node"), F.col("target").alias("peer"), "links")
            .union(links.select(F.lit("distrust"), "target", "source", "links")))
    total = both.groupBy("kind", "node").agg(F.sum("links").alias("total"))
    steps = both.join(total, ["kind", "node"]).select(
        "kind", "node", "peer", (F.lit(DAMPING) * F.col("links") / F.col("total")).alias("share"))
    steps = keep(steps)
    start = keep(seeds.select(F.lit("trust").alias("kind"), F.col("host").alias("node"), F.col("trust").alias("score"))
                 .union(seeds.select(F.lit("distrust"), "host", "distrust")).where("score > 0"))
    scores, rounds, reached, before = start, 0, start.count(), -1
    while reached > before or DAMPING ** rounds > tolerance:
        moved = scores.join(steps, ["kind", "node"]).select("kind", F.col("peer").alias("node"),
                                                           (F.col("score") * F.col("share")).alias("score"))
        kept = start.select("kind", "node", (F.col("score") * (1 - DAMPING)).alias("score"))
        scores = moved.union(kept).groupBy("kind", "node").agg(F.sum("score").alias("score"))
        rounds += 1
        if rounds % KEEP_EVERY == 0:
            scores = keep(scores)
            before, reached = reached, scores.count()
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0)).alias(kind)
    return scores.groupBy(F.col("node").alias("host")).agg(of("trust"), of("distrust"))


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, tolerance: float = TOLERANCE) -> DataFrame:
    """``pages`` (url, html and any other column) with host, path, rule and verdict.

    Also gives the host's trust and distrust. Null urls and urls without
    ``://`` have an empty host and path. Hosts that no walk reaches have no
    distrust and are allowed.
    """
    added = ("host", "path", "rule", "verdict", "trust", "distrust")
    keep = [F.col(f"`{c}`") for c in pages.columns if c not in added]
    judged = pages.select(*keep, url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = judged.withColumn("__fit", fitting_rule(F.col("host"), F.col("path"), rules))

    seeds = judged.groupBy("host").agg(
        F.count(F.when(F.col("__fit.verdict") == "allow", 1)).alias("allowed"),
        F.count(F.when(F.col("__fit.verdict") == "block", 1)).alias("blocked")).where("host <> ''")
    sums = seeds.agg(F.sum("allowed").alias("all_allowed"), F.sum("blocked").alias("all_blocked"))
    part = lambda own, whole: F.coalesce(F.try_divide(F.col(own), F.col(whole)), F.lit(0.0))
    seeds = seeds.join(F.broadcast(sums)).select("host", part("allowed", "all_allowed").alias("trust"),
                                                 part("blocked", "all_blocked").alias("distrust"))
    scores = propagate(host_links(judged.select("host", "html")), seeds, tolerance).checkpoint()
    if scores.count() <= BROADCAST_HOSTS:
        scores = F.broadcast(scores)
    zero = F.lit(0.0)
    return (judged.join(scores.withColumnRenamed("host", "__host"), F.col("host") == F.col("__host"), "left")
            .select(*keep, "host", "path", F.col("__fit.rule").alias("rule"),
                    F.coalesce("__fit.verdict", F.when(F.col("distrust") > F.col("trust"), "block").otherwise("allow"))
                    .alias("verdict"),
                    F.coalesce("trust", zero).alias("trust"), F.coalesce("distrust", zero).alias("distrust")))


def url_report(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on the url of every landed page."""
    pages = judge_urls(read_table(spark, root, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "host", "path", "rule", "verdict", "trust", "distrust")
