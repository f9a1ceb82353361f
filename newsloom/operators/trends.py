"""Terms whose share of a category's posts rose most in a week."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Weeks that a week is compared with.
WEEKS_BEFORE = 4


def trending_terms(posts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` terms per category and week that rose most against the four weeks before.

    ``posts``: ``category``, ``created_utc``, ``tokens``, one row per post.  A term
    counts once per post.  Its score is the two-proportion z statistic: by how many
    standard errors its share of the week's posts exceeds its share before.  Weeks
    start on Monday 00:00 UTC; one without posts in the four before gives no rows.
    """
    # Day 0 is Thursday 1970-01-01, so shifted by three days, weeks of seven days start on Mondays.
    week = F.floor((F.floor(F.unix_seconds("created_utc") / 86400) + 3) / 7).cast("int")
    rows = posts.select("category", week.alias("_week"), F.array_distinct("tokens").alias("_terms"))

    def before(*keys: str):
        return Window.partitionBy(*keys).orderBy("_week").rangeBetween(-WEEKS_BEFORE, -1)

    sizes = rows.groupBy("category", "_week").agg(F.count(F.lit(1)).alias("n"))
    sizes = sizes.withColumn("m", F.sum("n").over(before("category"))).where("m > 0")
    counts = (rows.select("category", "_week", F.explode("_terms").alias("term"))
              .groupBy("category", "_week", "term").agg(F.count(F.lit(1)).alias("d")))
    counts = counts.withColumn("e", F.coalesce(F.sum("d").over(before("category", "term")), F.lit(0)))
    scored = (counts.join(sizes, ["category", "_week"]).where("d * m > e * n")
              .withColumn("_q", F.expr("(d + e) / (n + m)"))
              .withColumn("score", F.expr("(d / n - e / m) / sqrt(_q * (1 - _q) * (1 / n + 1 / m))")))
    best = Window.partitionBy("category", "_week").orderBy(F.col("score").desc(), "term")
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("category", F.date_from_unix_date((F.col("_week") * 7 - 3).cast("int")).alias("week"), "rank",
                    "term", F.col("d").alias("n_posts"), F.col("e").cast("bigint").alias("n_before"), "score"))
