"""URL filtering by rules, and by trust that spreads over links between hosts.

The longest fitting rule decides a page.  For the rest, hosts that the rules
mostly allow are seeds of trust, and those they mostly block seeds of
distrust.  Trust follows links forwards (personalised PageRank: a trusted site
vouches for what it links to), distrust follows them backwards (linking to a
blocked site counts against a host).  A host with more distrust than trust is
blocked.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.llm.common import Scratch, broadcast_if_small
from newsloom.sources.tables import read_table

# Host (with its subdomains), path prefix and verdict.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
DAMPING = 0.85
STEPS = 12
MAX_DISTRUST = 1.0
LINK = r"""(?i)\b(?:href|src)\s{0,9}=\s{0,9}["']?(?:https?:)?//([^\s"'<>/?#]+)"""


def _lower(column: Column) -> Column:
    return F.translate(column, string.ascii_uppercase, string.ascii_lowercase)


def split_url(url: str) -> tuple[Column, Column]:
    """Host and path of a URL column; both are empty for null or without ``://``."""
    rest = F.expr(f"if(instr({url}, '://') > 0, substring({url}, instr({url}, '://') + 3), '')")
    rest = F.coalesce(rest, F.lit(""))
    return (_lower(F.regexp_extract(rest, r"^[^/?#]*", 0)),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def fitting_rule(host: Column, path: Column, rules=RULES) -> Column:
    """``rule, verdict`` of the longest rule for a page, or null."""
    fitting = F.lit(None).cast("struct<rule:string,verdict:string>")
    for name, prefix, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(prefix)
        fitting = F.when(fits, F.struct(F.lit(name + prefix).alias("rule"), F.lit(verdict).alias("verdict"))) \
            .otherwise(fitting)
    return fitting


def spread_trust(edges: DataFrame, seeds: DataFrame, scratch: Scratch, steps: int = STEPS,
                 damping: float = DAMPING) -> DataFrame:
    """``host, trust, distrust`` from ``edges`` (``src, dst, n``) and ``seeds`` (``host, trusted``).

    A score of ``1 - damping`` is what a seed has by itself.
    """
    both = edges.select(F.lit(True).alias("trusted"), "src", "dst", "n").union(
        edges.select(F.lit(False), F.col("dst"), F.col("src"), "n"))
    totals = both.groupBy("trusted", "src").agg(F.sum("n").alias("total"))
    shares = scratch.store(both.join(totals, ["trusted", "src"]).select(
        "trusted", F.col("src").alias("host"), "dst", (F.col("n") / F.col("total")).alias("share")))
    base = seeds.select("trusted", "host", F.lit(1 - damping).alias("score"))
    scores = scratch.store(base)
    if not shares.isEmpty():
        for _ in range(steps):
            moved = scores.join(shares, ["trusted", "host"]).select(
                "trusted", F.col("dst").alias("host"), (F.col("score") * F.col("share") * damping).alias("score"))
            following = scratch.store(moved.union(base).groupBy("trusted", "host")
                                      .agg(F.sum("score").alias("score")))
            scratch.drop(scores)
            scores = following
    pick = [F.sum(F.when(F.col("trusted") == kind, F.col("score")).otherwise(0.0)).alias(name)
            for kind, name in ((True, "trust"), (False, "distrust"))]
    return scores.groupBy("host").agg(*pick)


def filter_urls(pages: DataFrame, scratch: Scratch, rules=RULES, max_distrust: float = MAX_DISTRUST) -> DataFrame:
    """``page_id, host, path, rule, verdict, trust, distrust`` for every row of ``pages``.

    ``pages``: ``page_id, url, html``.  Hosts that neither rules nor links say
    anything about are allowed, and so are pages without a host.  Null html
    has no links.
    """
    host, path = split_url("url")
    named = pages.select("page_id", host.alias("host"), path.alias("path"), "html") \
        .withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    tally = scratch.store(named.where("host <> ''").groupBy("host").agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(F.col("fit.verdict") == v).alias(v) for v in ("allow", "block")]))
    seeds = scratch.store(tally.where("2 * greatest(allow, block) >= n")
                          .select("host", (F.col("allow") >= F.col("block")).alias("trusted")))
    edges = scratch.store(
        named.where("host <> '' and html is not null")
        .select(F.col("host").alias("src"), F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("dst"))
        .withColumn("dst", _lower(F.col("dst"))).where("src <> dst").groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("n")))
    scores = scratch.store(spread_trust(edges, seeds, scratch).join(tally.select("host"), "host", "left_semi"))
    trust, distrust = (F.coalesce(F.col(c), F.lit(0.0)) for c in ("trust", "distrust"))
    return named.drop("html").join(broadcast_if_small(scores), "host", "left").select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce(F.col("fit.verdict"), F.when(distrust > max_distrust * trust, "block").otherwise("allow"))
        .alias("verdict"), trust.alias("trust"), distrust.alias("distrust"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on the URL of every stored page."""
    return filter_urls(read_table(spark, data_dir, "pages"), Scratch(spark, "urls"))
