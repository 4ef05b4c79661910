"""URL filtering by rules, and by trust that flows over the link graph where no rule applies.

Hosts are trusted seeds by the share of their pages that rules allow:
personalised PageRank carries their trust along links. They are distrusted seeds
by the share that rules block: the same walk over reversed links carries
distrust to those who link to them. A host is blocked when its distrust exceeds
its trust by a threshold.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracemetrics.llm.tables import written

DAMPING = 0.85
TOLERANCE = 1e-6
#: Steps whose scores are added up in one go.
STEPS_AT_ONCE = 25

Rule = tuple[str, str]  # "host/path" and "allow" or "block"


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule whose host is the url's or a parent of it, and whose path begins the url's; else null."""
    def fits(rule: str) -> Column:
        domain, _, prefix = rule.partition("/")
        return ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{prefix}")

    ordered = sorted((rule for rule, _ in rules), key=len, reverse=True)
    return reduce(lambda chain, rule: chain.when(fits(rule), rule), ordered, F.when(F.lit(False), "")) if ordered else F.lit(None).cast("string")


def host_links(pages: DataFrame) -> DataFrame:
    """Distinct links between different hosts: (source, target), from absolute links in the html of (host, html)."""
    links = F.regexp_extract_all("html", F.lit(r"""(?i)\shref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""), F.lit(1))
    return (pages.where("host <> ''").select(F.col("host").alias("source"), F.explode(F.array_distinct(links)).alias("target"))
            .select("source", _lower(F.col("target")).alias("target")).where("source <> target").distinct())


def _walk(links: DataFrame, seeds: DataFrame, source: str, target: str) -> DataFrame:
    """Personalised PageRank of (host, seed) over the links, from source to target: (host, score).

    Scores are in units of a seed's own share, so that a host without links scores its seed.
    """
    degree = links.groupBy(F.col(source).alias("source")).agg(F.count("*").alias("degree"))
    steps = written(links.select(F.col(source).alias("source"), F.col(target).alias("target")).join(degree, "source")
                    .select("source", "target", (F.lit(DAMPING) / F.col("degree")).alias("share")), "steps")
    start = seeds.where("seed > 0").select("host", F.col("seed").alias("score"))
    total = moving = written(start, "walk")
    step = 0
    # Only what moved in the last step moves on, less by the damping each time; the sum over all steps is the PageRank.
    while (moving.agg(F.max("score")).first()[0] or 0) >= TOLERANCE:
        moving = written(moving.join(steps, F.col("host") == F.col("source")).groupBy(F.col("target").alias("host"))
                         .agg(F.sum(F.col("score") * F.col("share")).alias("score")), "walk")
        total, step = total.union(moving), step + 1
        if step % STEPS_AT_ONCE == 0:
            total = written(total.groupBy("host").agg(F.sum("score").alias("score")), "walk")
    return total.groupBy("host").agg(F.sum("score").alias("score"))


def judged_urls(pages: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                threshold: float = 0.5) -> DataFrame:
    """A verdict for every url: page_id, host, path, rule, verdict, trust and distrust of its host.

    The longest fitting rule decides. Without one, the url is blocked if its
    host's distrust exceeds its trust by ``threshold``, and allowed otherwise, so a host that no seed reaches is allowed. Null urls and urls
    without ``://`` have an empty host and path and are allowed; rows repeat as
    given; null html has no links. An empty table gives an empty table.
    """
    host = host_of(F.col(url_col))
    named = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path_of(F.col(url_col)).alias("path"))
    ruled = named.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    kind = reduce(lambda chain, rule: chain.when(F.col("rule") == rule[0], rule[1]), rules, F.when(F.lit(False), ""))
    ruled = ruled.withColumn("by_rule", kind)
    share = lambda verdict: F.avg(F.when(F.col("by_rule") == verdict, 1.0).otherwise(0.0))
    seeds = written(ruled.where("host <> ''").groupBy("host").agg(share("allow").alias("trusted"), share("block").alias("blocked")), "seeds")
    links = written(host_links(pages.select(host.alias("host"), F.col(html_col).alias("html"))), "links")
    trust = _walk(links, seeds.select("host", F.col("trusted").alias("seed")), "source", "target").withColumnRenamed("score", "trust")
    distrust = _walk(links, seeds.select("host", F.col("blocked").alias("seed")), "target", "source").withColumnRenamed("score", "distrust")
    scores = trust.join(distrust, "host", "full").na.fill(0.0)
    spread = F.col("distrust") - F.col("trust") > threshold
    return (ruled.join(scores, "host", "left").na.fill(0.0, ["trust", "distrust"])
            .select("page_id", "host", "path", "rule", F.coalesce("by_rule", F.when(spread, "block").otherwise("allow")).alias("verdict"), "trust", "distrust"))
