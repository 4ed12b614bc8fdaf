"""URL verdicts by rules and, where none fits, by trust spread over the link graph.

Personalised PageRank flows from trusted hosts along links.  Distrust flows from
blocked hosts against them, to those that link there.  A host that gathers more
distrust than trust is blocked.  Distrust stops at trusted hosts, so none is
blamed for linking to them.  The distrust a host starts with doesn't count
against its own other pages; only links can condemn those.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.session import materialize
from lakeshape.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINKS = r"""(?i)<a\s[^>]*?href\s*=\s*["']?([^"'\s>]+)"""
#: Share of its rank that a host passes on along its links.
FOLLOW = 0.85
#: Ranks are final when none changes by a larger share of itself.
TOLERANCE = 1e-5


@dataclass(frozen=True)
class Rule:
    """``text`` is a host and a path, such as ``example.com/en/``; it fits the host's subdomains too."""

    text: str
    allow: bool

    @property
    def host(self) -> str:
        return self.text.partition("/")[0]

    @property
    def path(self) -> str:
        return "/" + self.text.partition("/")[2]


#: Site languages and domains that the pages are chosen by.
RULES = (
    Rule("com/", True),
    Rule("example.com/en/", False),
    Rule("www.example.com/en/", True),
    Rule("net/es/", False),
    Rule("net/fr/", False),
)


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """After the host up to ``?`` or ``#``; else empty."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """Text of the longest rule that fits, or null."""
    fits = lambda r: ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
    longest_first = sorted(rules, key=lambda r: -len(r.text))
    return F.coalesce(*(F.when(fits(r), r.text) for r in longest_first), F.lit(None).cast("string"))


def host_links(pages: DataFrame) -> DataFrame:
    """``source, target, links`` between different hosts, from the pages' anchors."""
    links = pages.select(url_host(F.col("url")).alias("source"), F.explode(F.regexp_extract_all("html", F.lit(LINKS), 1)).alias("link"))
    # relative links stay on their host; those without a scheme borrow the page's
    target = F.when(F.col("link").startswith("//"), F.concat(F.lit("http:"), "link")).otherwise(F.col("link"))
    links = links.where(F.col("link").contains("//")).select("source", url_host(target).alias("target"))
    return links.where("source <> '' and target <> '' and source <> target").groupBy("source", "target").agg(F.count("*").alias("links"))


def spread(seeds: DataFrame, edges: DataFrame, rounds: int | None = None, follow: float = FOLLOW) -> DataFrame:
    """Personalised PageRank: ``kind, host, rank, start`` of the hosts reached.

    ``seeds`` has ``kind, host`` and may have a ``weight`` up to 1, ``edges`` has
    ``kind, source, target, links``; each kind is a walk of its own that restarts
    at its seeds.  ``start`` is what a seed starts with: its weight by the number
    of seeds.  What reaches a host without links ends there.  The walks go on until
    no host is new and no rank changes by more than ``TOLERANCE`` of itself, or for
    ``rounds`` if given.
    """
    total = edges.groupBy("kind", "source").agg(F.sum("links").alias("total"))
    edges = materialize(edges.join(total, ["kind", "source"]).select("kind", "source", "target", (F.col("links") / F.col("total")).alias("share")))
    sizes = seeds.groupBy("kind").agg(F.count("*").alias("n"))
    weight = F.col("weight") if "weight" in seeds.columns else F.lit(1.0)
    start = materialize(seeds.join(sizes, "kind").select("kind", "host", (weight / F.col("n")).alias("start")))
    back = start.select("kind", "host", (F.col("start") * (1 - follow)).alias("rank"), "start")
    if edges.isEmpty():
        return back
    ranks = start.select("kind", "host", F.col("start").alias("rank"))
    for _ in count() if rounds is None else range(rounds):
        moved = ranks.withColumnRenamed("host", "source").join(edges, ["kind", "source"])
        moved = moved.select("kind", F.col("target").alias("host"), (F.col("rank") * F.col("share") * follow).alias("rank"))
        before = ranks.select("kind", "host", F.col("rank").alias("before"))
        parts = back.unionByName(moved, allowMissingColumns=True).unionByName(before, allowMissingColumns=True)
        total = lambda name: F.coalesce(F.sum(name), F.lit(0.0)).alias(name)
        ranks = materialize(parts.groupBy("kind", "host").agg(total("rank"), total("start"), total("before")))
        if rounds is None and not ranks.where(F.abs(F.col("rank") - F.col("before")) > TOLERANCE * F.col("rank")).limit(1).count():
            break
    return ranks.select("kind", "host", "rank", "start")


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, threshold: float = 0.0) -> DataFrame:
    """``page_id, host, path, rule, verdict, trust, distrust`` for every page.

    The verdict is that of the longest rule that fits.  Other pages are
    allowed unless their host's distrust exceeds its trust by more than
    ``threshold`` and the most that its own start can leave there; so hosts that
    no link reaches, and urls without a host, are allowed.  Seeds are the hosts
    with pages that a rule allows or blocks, weighted by the share of such pages;
    a host with both is no seed.
    """
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    urls = urls.fillna("", ["host", "path"])
    urls = urls.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    allowed = F.col("rule").isin([r.text for r in rules if r.allow])
    seeds = urls.where("rule is not null").groupBy("host").agg(F.min(allowed).alias("low"), F.max(allowed).alias("high"), F.count("*").alias("ruled"))
    seeds = seeds.where("low = high").join(urls.groupBy("host").agg(F.count("*").alias("pages")), "host")
    seeds = seeds.select(F.when(F.col("low"), "trust").otherwise("distrust").alias("kind"), "host", (F.col("ruled") / F.col("pages")).alias("weight"))
    links = materialize(host_links(pages))
    trusted = seeds.where("kind = 'trust'").select(F.col("host").alias("target"))
    blaming = links.join(trusted, "target", "left_anti")
    edges = links.select(F.lit("trust").alias("kind"), "source", "target", "links").unionByName(
        blaming.select(F.lit("distrust").alias("kind"), F.col("target").alias("source"), F.col("source").alias("target"), "links")
    )
    value = lambda kind, column="rank": F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col(column))), F.lit(0.0))
    # no host links to itself, so its own start is back every other step at most: 1 - f of it, times 1 + f^2 + f^4 ...
    own = value("distrust", "start") * (1 + TOLERANCE) / (1 + FOLLOW)
    scores = spread(seeds, edges).groupBy("host").agg(value("trust").alias("trust"), value("distrust").alias("distrust"), own.alias("own"))
    judged = urls.join(scores, "host", "left").fillna(0.0, ["trust", "distrust", "own"])
    by_graph = F.when(F.col("distrust") - F.col("trust") > F.col("own") + threshold, "block").otherwise("allow")
    verdict = F.when(F.col("rule").isNull(), by_graph).when(allowed, "allow").otherwise("block")
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "trust", "distrust")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts on all pages' urls."""
    return judge_urls(read_table(spark, root, "pages"))
