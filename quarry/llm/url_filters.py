"""Which pages to keep by their url: by rule where one fits, else by what links to the host.

Rules name a host, a path below it and a verdict.  Where none fits, the page's host is
judged.  The shares of its pages that the rules allow and block seed two personalised
PageRanks over the links between hosts: trust flows from a host to those it links to,
distrust from a host back to those that link to it.  Hosts with much distrust and
little trust are blocked.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

from quarry.llm.frames import Workspace, staged
from quarry.session import small

ALLOW, BLOCK = "allow", "block"
# Steps of the propagation between two written tables.
STEPS = 5
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Hosts of absolute links; links without a host stay on their own and say nothing about others.
LINKED_HOST = r"""(?i)\bhref\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s<>]+)"""


class Rule(NamedTuple):
    """A verdict on the pages of ``host`` and its subdomains whose path starts with ``path``."""
    host: str
    path: str
    verdict: str


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a url, both empty for null or where ``://`` is missing."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    part = lambda n: F.regexp_extract(rest, r"^([^/?#]*)([^?#]*)", n)
    return F.translate(part(1), UPPER, LOWER), part(2)


def ruling(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest fitting rule as (rule, verdict), null where none fits.

    Of equally long rules the one with the longer host wins, then the one that blocks.
    """
    ranked = sorted(set(rules), key=lambda r: (-len(r.host + r.path), -len(r.host), r.verdict != BLOCK, r))
    fits = lambda r: ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
    none = F.lit(None).cast("struct<rule:string,verdict:string>")
    return F.coalesce(none, *[F.when(fits(r), F.struct(F.lit(r.host + r.path).alias("rule"),
                                                       F.lit(r.verdict).alias("verdict"))) for r in ranked])


def host_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``source``, ``target`` and the number of ``links`` from pages of one host to another host."""
    found = pages.select(url_parts(F.col(url))[0].alias("source"),
                         F.explode(F.regexp_extract_all(F.col(html), F.lit(LINKED_HOST), 1)).alias("target"))
    found = found.withColumn("target", F.translate("target", UPPER, LOWER)).where("source != target AND source != ''")
    return found.groupBy("source", "target").agg(F.count("*").alias("links"))


def propagated(seeds: DataFrame, flows: DataFrame, *, damping: float = 0.85, tolerance: float = 0.005) -> DataFrame:
    """Personalised PageRank (``score``) of each ``kind`` and ``host`` from ``seeds`` with a ``score`` each.

    ``flows`` pass ``share`` of a score from host ``source`` to host ``target``.  A step
    passes on only what came with the one before (``news``), until no host gets more than
    ``tolerance``.  What is passed on shrinks by ``damping`` a step, so the steps end.
    """
    with Workspace(seeds.sparkSession, "ranks") as work:
        seeds = work.staged(seeds.select("kind", "host", (F.col("score") * (1 - damping)).alias("score")))
        hosts = seeds.select("kind", "host").unionByName(flows.select("kind", F.col("source").alias("host"))).unionByName(
            flows.select("kind", F.col("target").alias("host"))).distinct()
        # Every host also keeps its score, so that one join makes a step.
        moves = work.staged(flows.select("kind", F.col("source").alias("host"), "target", "share").unionByName(
            hosts.select("kind", "host", F.col("host").alias("target"), F.lit(None).cast("double").alias("share"))))
        scores = seeds.withColumn("news", F.col("score"))
        passed = F.col("news") * F.col("share") * damping
        while (scores.agg(F.max("news")).first()[0] or 0) > tolerance:
            for _ in range(STEPS):
                scores = scores.join(moves, ["kind", "host"]).groupBy("kind", F.col("target").alias("host")).agg(
                    F.sum(F.coalesce(passed, "score")).alias("score"), F.sum(F.coalesce(passed, F.lit(0.0))).alias("news"))
            scores = work.staged(scores)
        return staged(scores.select("kind", "host", "score"), "host-scores")


def distrusted_hosts(pages: DataFrame, rules: list[Rule], *, links: DataFrame | None = None, url: str = "url",
                     html: str = "html", least: float = 0.5, ratio: float = 3.0, damping: float = 0.85) -> DataFrame:
    """Hosts that their own blocked pages and the hosts they link to speak against.

    These have ``ratio`` times as much distrust as trust, and at least as much as a host
    without links has if the rules block the share ``least`` of its pages.
    """
    host, path = url_parts(F.col(url))
    judged = pages.select(host.alias("host"), path.alias("path")).where("host != ''").select(
        "host", ruling(F.col("host"), F.col("path"), rules)["verdict"].alias("verdict"))
    shares = judged.groupBy("host").agg(*[F.avg((F.coalesce("verdict", F.lit("")) == v).cast("double")).alias(v)
                                          for v in (ALLOW, BLOCK)])
    seeds = shares.select("host", F.explode(F.create_map(F.lit(ALLOW), ALLOW, F.lit(BLOCK), BLOCK)).alias("kind", "score"))
    with Workspace(pages.sparkSession, "host-links") as work:
        found = host_links(pages, url, html)
        if links is not None:
            found = found.unionByName(links).where("source != target").groupBy("source", "target").agg(
                F.sum("links").alias("links"))
        links = work.staged(found)
        sent = links.groupBy("source").agg(F.sum("links").alias("all"))
        got = links.groupBy("target").agg(F.sum("links").alias("all"))
        share = (F.col("links") / F.col("all")).alias("share")
        flows = links.join(sent, "source").select(F.lit(ALLOW).alias("kind"), "source", "target", share).unionByName(
            links.join(got, "target").select(F.lit(BLOCK).alias("kind"), F.col("target").alias("source"),
                                             F.col("source").alias("target"), share))
        scores = propagated(seeds.where("score > 0"), flows, damping=damping)
    sums = [F.sum(F.when(F.col("kind") == v, F.col("score")).otherwise(0.0)).alias(v) for v in (ALLOW, BLOCK)]
    return scores.groupBy("host").agg(*sums).where(
        (F.col(BLOCK) >= least * (1 - damping)) & (F.col(BLOCK) > ratio * F.col(ALLOW))).select("host")


def judged_pages(pages: DataFrame, rules: list[Rule], *, links: DataFrame | None = None, url: str = "url",
                 html: str = "html", **options: float) -> DataFrame:
    """``pages`` with ``host``, ``path``, the ``rule`` that fits (or null) and the ``verdict``.

    ``links`` may add links between hosts (``source``, ``target``, ``links``) to those in the
    pages, such as a crawl's host graph.

    Columns of these names are replaced.  Repeated rows are judged alike and all stay.
    Pages whose url is null or has no host are allowed, unless a rule fits; a null text has
    no links.  An empty table gives an empty one.
    """
    bad = small(distrusted_hosts(pages, rules, links=links, url=url, html=html, **options).select(
        F.col("host").alias("_distrusted")))
    host, path = url_parts(F.col(url))
    kept = [c for c in pages.columns if c not in {"host", "path", "rule", "verdict"}]
    rows = pages.select(*kept, host.alias("host"), path.alias("path")).withColumn(
        "_ruling", ruling(F.col("host"), F.col("path"), rules))
    # Pages that a rule decides need no look at their host.
    asked = F.when(F.col("_ruling").isNull(), F.col("host"))
    other = F.when(F.col("_distrusted").isNotNull(), BLOCK).otherwise(ALLOW)
    return rows.join(bad, asked == F.col("_distrusted"), "left").select(
        *kept, "host", "path", F.col("_ruling.rule").alias("rule"),
        F.coalesce("_ruling.verdict", other).alias("verdict"))
