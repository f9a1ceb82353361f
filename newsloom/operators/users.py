"""Per-user operators: recent history and category counts, for all users at once.

Posting volume is heavy-tailed (one relay account can hold a tenth of all
rows).  The history window ranks within ``user_name`` and filters
``rank <= n``, which Spark plans as a map-side ``WindowGroupLimit``: every map
task forwards at most ``n`` rows per user, so the hot user never lands whole
in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_history(submissions: DataFrame, n: int = 100) -> DataFrame:
    """Each user's ``n`` newest distinct submissions, rank 1 newest.

    Repeated rows are identical (same post_id), so they share a dense rank;
    the limit keeps the first ``n`` ranks and duplicates are then dropped
    inside the same user partition, with no second shuffle.
    """
    w = Window.partitionBy("user_name").orderBy(F.col("created_utc").desc(),
                                                F.col("post_id").asc())
    ranked = (submissions.withColumn("rank", F.dense_rank().over(w))
              .where(F.col("rank") <= n))
    return (ranked.dropDuplicates(["user_name", "post_id"])
            .select("user_name", F.col("rank").cast("int").alias("rank"), "post_id",
                    "title", "created_utc", "community"))


def tracked_category_counts(history: DataFrame, feeds: DataFrame) -> DataFrame:
    """Submissions per user and category, the category taken from the tracked feed."""
    tracked = feeds.select(F.col("feed").alias("community"), "category")
    return (history.join(tracked, "community")
            .groupBy("user_name", "category")
            .agg(F.count(F.lit(1)).alias("n")))


def dominant_by_count(counts: DataFrame, key: str, value: str, n: str = "n") -> DataFrame:
    """Per ``key``: the ``value`` with the largest count, ties to the smallest value.

    Also returns that count and the key's total.  ``min_by`` over
    ``(-n, value)`` picks the winner inside one aggregation, with partial
    aggregation before the shuffle.
    """
    order = F.struct((-F.col(n)).alias("neg"), F.col(value).alias("v"))
    return (counts.groupBy(key).agg(
        F.min_by(F.struct(F.col(value).alias("v"), F.col(n).alias("c")), order).alias("_w"),
        F.sum(n).alias("total"))
        .select(key, F.col("_w.v").alias(value), F.col("_w.c").alias(n), "total"))
