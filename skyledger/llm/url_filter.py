"""Judge urls by rules, and hosts without a rule by trust that flows over links.

Rules judge the pages they fit. Hosts with allowed pages are seeds of trust, which
flows along links; hosts with blocked pages are seeds of distrust, which flows back
to the hosts that link to them. Both are personalised PageRanks over the host graph.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.workspace import Workspace, join_small
from skyledger.sources.tables import read_table


class Rule(NamedTuple):
    """Applies to ``host`` and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str


RULES = (Rule("org", "/", "allow"), Rule("example.org", "/es/", "block"), Rule("example.org", "/en/1", "block"),
         Rule("com", "/fr/", "allow"), Rule("com", "/de/", "block"))
#: Share of a score that flows on in each round. Rounds end when no score grows by more
#: than ``TOLERANCE`` of itself; scores that differ by less than ``MARGIN`` are equal.
DAMPING, TOLERANCE, MARGIN = 0.7, 1e-6, 1e-5
#: No score that reaches a host is less, however long and branched its way.
LEAST = 1e-290
_LINK = r"""(?i)(?:href|src)\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""


def _lower(host: Column) -> Column:
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """The lower-cased part between the first ``://`` and ``/``, ``?``, ``#`` or the end."""
    return _lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def longest_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """Struct (rule, verdict) of the longest fitting rule, or null."""
    first = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        first = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"),
                                      F.lit(rule.verdict).alias("verdict"))).otherwise(first)
    return first


def host_links(pages: DataFrame) -> DataFrame:
    """Distinct links (src, dst) between hosts: those of the pages' markup, and one
    each way between a host and the domain above it that has two labels or more."""
    links = pages.select("host", F.explode(F.array_distinct(
        F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(_LINK), F.lit(1)))).alias("dst")).select(
        F.col("host").alias("src"), _lower(F.col("dst")).alias("dst"))
    up = (pages.select("host").distinct().where("host like '%.%.%'")
          .select(F.col("host").alias("src"), F.expr("substring(host, instr(host, '.') + 1)").alias("dst")))
    return links.union(up).union(up.select("dst", "src")).where("src <> dst and src <> '' and dst <> ''").distinct()


def host_scores(seeds: DataFrame, links: DataFrame, ws: Workspace) -> DataFrame:
    """``host``, ``trust`` and ``distrust`` of every host that a seed reaches.

    ``seeds`` has ``host``, ``good`` and ``bad``: its shares of all trust and distrust.
    Takes as many rounds as the longest way from a seed to a host has links, and then
    until the scores have settled.
    """
    out = links.groupBy("src").agg((F.lit(DAMPING) / F.count("*")).alias("down"))
    back = links.groupBy("dst").agg((F.lit(DAMPING) / F.count("*")).alias("up"))
    flows = ws.stage(links.join(out, "src").join(back, "dst"), "flows")
    start = ws.stage(seeds.select("host", (F.col("good") * (1 - DAMPING)).alias("trust"),
                                  (F.col("bad") * (1 - DAMPING)).alias("distrust")), "scores-0")
    scores, zero, step, growth = start, F.lit(0.0), 0, 1.0
    while growth > TOLERANCE:
        step += 1
        forward = flows.join(scores.withColumnRenamed("host", "src"), "src").select(
            F.col("dst").alias("host"), F.col("trust") * F.col("down"), zero, zero, zero)
        reverse = flows.join(scores.withColumnRenamed("host", "dst"), "dst").select(
            F.col("src").alias("host"), zero, F.col("distrust") * F.col("up"), zero, zero)
        summed = (start.select("*", zero.alias("trust_before"), zero.alias("distrust_before"))
                  .union(forward).union(reverse)
                  .union(scores.select("host", zero, zero, "trust", "distrust")).groupBy("host"))
        names = ("trust", "distrust")
        scores = ws.stage(
            summed.agg(*[F.sum(n).alias(n) for n in (*names, "trust_before", "distrust_before")])
            .withColumns({n: F.when(F.col(n) > 0, F.greatest(n, F.lit(LEAST))).otherwise(0.0) for n in names})
            .select("host", *names, F.greatest(*[
                F.when(F.col(n) > 0, 1 - F.col(f"{n}_before") / F.col(n)).otherwise(0.0) for n in names]).alias("growth")),
            f"scores-{step}")
        growth = scores.agg(F.max("growth")).first()[0] or 0.0
        scores = scores.drop("growth")
        if step > 1:
            ws.drop(f"scores-{step - 1}")
    return scores


def filter_urls(pages: DataFrame, rules: Sequence[Rule] = RULES, id_col: str = "page_id",
                url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: id, ``host``, ``path``, ``rule``, ``verdict``.

    The longest fitting rule decides. Without one, a page is blocked when more
    distrust than trust reaches its host, and allowed otherwise, as are pages without
    a host. A null url or one without ``://`` has an empty host and path.
    """
    ws = Workspace(pages.sparkSession, "url-filter")
    parsed = pages.select(F.col(id_col), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"),
                          F.col(html_col).alias("html"))
    links = ws.stage(host_links(parsed), "links")
    judged = parsed.drop("html").withColumn("found", longest_rule(rules, F.col("host"), F.col("path")))
    counts = ws.stage(judged.where("host <> ''").groupBy("host").agg(
        F.count_if(F.col("found.verdict") == "allow").alias("good"),
        F.count_if(F.col("found.verdict") == "block").alias("bad")).where("good + bad > 0"), "seeds")
    good, bad = counts.agg(F.sum("good"), F.sum("bad")).first()
    seeds = counts.select("host", (F.col("good") / F.lit(good or 1)).alias("good"),
                          (F.col("bad") / F.lit(bad or 1)).alias("bad"))
    blocked = host_scores(seeds, links, ws).where(F.col("distrust") > F.col("trust") * (1 + MARGIN)).select(
        "host", F.lit("block").alias("spread"))
    return (join_small(judged, ws.stage(blocked, "blocked"), "host", "left")
            .select(id_col, "host", "path", F.col("found.rule").alias("rule"),
                    F.coalesce("found.verdict", "spread", F.lit("allow")).alias("verdict")))


def run_url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every crawled page."""
    return filter_urls(read_table(spark, data_dir, "pages"))
