"""Interest detection and post recommendation for all users in one job.

A user's interest is the category they post in most (ties to the smaller
name), then their most frequent topic among their posts in that category
(ties to the smaller topic) -- not the most frequent (category, topic) pair.

Recommendation draws, per user, up to ``n`` distinct posts uniformly from
the pool of their (category, topic).  Joining every user to every pool post
would be users x posts on a handful of keys, so instead:

1. every post of each pool gets a position 1..m in a seeded random order.
   A topic is cut into intervals of its random key, each about
   ``bucket_rows`` posts; posts are numbered inside their interval and
   shifted by the sizes of the intervals before it.  That gives the same
   numbers as one sort of the whole topic, without sending a huge topic to
   one task, and no post is left out of the pool;
2. each user gets a seeded random offset into their pool and takes the
   ``n`` positions from there on, wrapping around; a join on
   (category, topic, position) finds the picked ids, and only then do the
   posts' display columns join in, so the wide rows cross one shuffle.

Over seeds, a uniformly random order read from any fixed positions is a
uniformly random subset, so every user's draw is uniform without
replacement; users of one topic share the pool's order within a run, but
start at independent offsets, so a large pool spreads over its users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsloom.functions.sampling import seeded_uniform
from newsloom.operators.users import dominant_by_count

# Target posts per numbering interval: bounds the rows one window task sorts.
DEFAULT_BUCKET_ROWS = 1_000_000


def user_interests(rows: DataFrame) -> DataFrame:
    """``rows``: ``user_name, category, topic`` per classified post."""
    classified = rows.where(F.col("category").isNotNull())
    cat_counts = classified.groupBy("user_name", "category").agg(F.count(F.lit(1)).alias("n"))
    top_cat = dominant_by_count(cat_counts, "user_name", "category").select(
        "user_name", "category", F.col("n").alias("n_category"))
    in_top = classified.join(top_cat.select("user_name", "category"),
                             ["user_name", "category"], "left_semi")
    topic_counts = (in_top.where(F.col("topic").isNotNull())
                    .groupBy("user_name", "topic").agg(F.count(F.lit(1)).alias("n")))
    top_topic = dominant_by_count(topic_counts, "user_name", "topic").select(
        "user_name", "topic", F.col("n").alias("n_topic"))
    return (top_cat.join(top_topic, "user_name", "left")
            .select("user_name", "category", "n_category", "topic", "n_topic"))


def backtest(past: DataFrame, future: DataFrame) -> DataFrame:
    """How well interests found from ``past`` posts foretell ``future`` ones; both as in ``user_interests``.

    One row per interest category, over the users who have posts on both sides:
    their number, their future posts, those in the category, and those of them on
    the user's topic.  ``hit_share`` is the second by the first; ``base_share`` is
    what a user of any interest posts in that category.
    """
    interests = user_interests(past).select("user_name", F.col("category").alias("_interest"),
                                            F.col("topic").alias("_topic"))
    rows = future.join(interests, "user_name")
    per_user = rows.groupBy("user_name", "_interest").agg(
        F.count(F.lit(1)).alias("n_future"),
        F.count_if(F.col("category") == F.col("_interest")).alias("n_category"),
        F.count_if((F.col("category") == F.col("_interest")) & (F.col("topic") == F.col("_topic"))).alias("n_topic"))
    found = per_user.groupBy(F.col("_interest").alias("category")).agg(
        F.count(F.lit(1)).alias("users"), *[F.sum(c).alias(c) for c in ("n_future", "n_category", "n_topic")])
    base = rows.groupBy("category").agg(F.count(F.lit(1)).alias("_n"))
    total = F.sum("n_future").over(Window.partitionBy())  # one row for each category
    return (found.withColumn("_total", total).join(base, "category", "left")
            .select("category", "users", "n_future", "n_category", "n_topic",
                    (F.col("n_category") / F.col("n_future")).alias("hit_share"),
                    (F.coalesce("_n", F.lit(0)) / F.col("_total")).alias("base_share")))


def newest_per_topic(posts: DataFrame, n: int) -> DataFrame:
    """The ``n`` newest posts of each (category, topic), ``rank`` 1 newest, ties by ``post_id``."""
    newest = Window.partitionBy("category", "topic").orderBy(F.col("created_utc").desc(), "post_id")
    return posts.withColumn("rank", F.row_number().over(newest)).where(F.col("rank") <= n)


def pool_sizes(pool: DataFrame) -> DataFrame:
    """``category, topic, m``: posts per pool (partial counts, one row per topic)."""
    return pool.groupBy("category", "topic").agg(F.count(F.lit(1)).alias("m"))


def ranked_pools(pool: DataFrame, seed: int, sizes: DataFrame | None = None,
                 bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Every post of each (category, topic) pool numbered in seeded random order.

    The order is ``(u, id)`` with ``u = seeded_uniform(seed, id)``.  Adds
    ``pos`` (1..m, no gaps, no post left out).  ``sizes`` and the interval
    table are one row per topic and per interval, bounded by the topic count
    plus pool size / ``bucket_rows``, so both are broadcast.
    """
    if sizes is None:
        sizes = pool_sizes(pool)
    intervals = sizes.select(
        "category", "topic",
        F.greatest(F.lit(1), F.ceil(F.col("m") / F.lit(bucket_rows))).cast("int").alias("_nb"))
    keyed = (pool.withColumn("_u", seeded_uniform(seed, F.col("id")))
             .join(F.broadcast(intervals), ["category", "topic"])
             .withColumn("_b", F.least(F.floor(F.col("_u") * F.col("_nb")).cast("int"),
                                       F.col("_nb") - 1))
             .drop("_nb"))
    before = Window.partitionBy("category", "topic").orderBy("_b") \
        .rowsBetween(Window.unboundedPreceding, -1)
    starts = (keyed.groupBy("category", "topic", "_b").agg(F.count(F.lit(1)).alias("_c"))
              .select("category", "topic", "_b",
                      F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_start")))
    inside = Window.partitionBy("category", "topic", "_b").orderBy("_u", "id")
    return (keyed.withColumn("_r", F.row_number().over(inside))
            .join(F.broadcast(starts), ["category", "topic", "_b"])
            .withColumn("pos", (F.col("_start") + F.col("_r")).cast("int"))
            .drop("_u", "_b", "_r", "_start"))


def recommend(interests: DataFrame, pool: DataFrame, n: int = 5, seed: int = 11,
              bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Up to ``n`` picks per user from the pool of their (category, topic).

    ``pool``: distinct posts with ``id, category, topic`` and display columns.
    Returns the pool columns plus ``user_name`` and ``rank`` (1..n).
    """
    # The narrow pool keys are materialised once: sizes, interval counts and
    # numbering all read them instead of rebuilding the pool three times.
    keys = ["id", "category", "topic"]
    pool_keys = pool.select(*keys).checkpoint(eager=True)
    sizes = pool_sizes(pool_keys).checkpoint(eager=True)
    users = (interests.where(F.col("topic").isNotNull())
             .select("user_name", "category", "topic")
             .join(F.broadcast(sizes), ["category", "topic"]))
    offset = F.floor(seeded_uniform(seed, F.col("user_name"), salt=":user") * F.col("m"))
    picks = (users.withColumn("_off", offset)
             .select("user_name", "category", "topic", "m", "_off",
                     F.explode(F.sequence(F.lit(0), F.least(F.lit(n), F.col("m")) - 1))
                     .alias("_j"))
             .select("user_name", "category", "topic",
                     (F.col("_j") + 1).cast("int").alias("rank"),
                     (F.pmod(F.col("_off") + F.col("_j"), F.col("m")) + 1).cast("int")
                     .alias("pos")))
    # Only the narrow keys are numbered and matched; the display columns join
    # back once, for the picked posts only.
    numbered = ranked_pools(pool_keys, seed, sizes, bucket_rows)
    chosen = picks.join(numbered, ["category", "topic", "pos"]).drop("pos")
    return chosen.join(pool, keys)
