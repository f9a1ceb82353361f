"""Which stretches of time a feed's landed listings cover, and what the gaps between them may have cost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _running_max(value: Column) -> Column:
    """The largest ``value`` among the rows before this one in its feed and hour."""
    return F.max(value).over(Window.partitionBy("feed", "_hour").orderBy("starts_at")
                             .rowsBetween(Window.unboundedPreceding, -1))


def _with_earlier_hours(spans: DataFrame, column: str, name: str) -> DataFrame:
    """Adds ``name``: the largest ``column`` in the feed's hours before the row's own."""
    hours = spans.groupBy("feed", "_hour").agg(F.max(column).alias("_top"))
    before = Window.partitionBy("feed").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    return spans.join(hours.select("feed", "_hour", F.max("_top").over(before).alias(name)), ["feed", "_hour"])


def covered_stretches(listings: DataFrame) -> DataFrame:
    """Joins overlapping or touching times per feed.

    ``listings``: ``feed``, ``starts_at``, ``ends_at`` (not before ``starts_at``).
    Returns ``feed``, ``starts_at`` and ``stretch``, the start of the stretch that
    holds it, with ``ends_at`` and ``n_listings`` of the listings that start there.

    A stretch begins where a time starts after all earlier ones have ended.
    Times are compared within an hour, then with the earlier hours' extremes, so a
    busy feed's listings are never ordered in one task.
    """
    spans = (listings.groupBy("feed", "starts_at")
             .agg(F.max("ends_at").alias("ends_at"), F.count(F.lit(1)).alias("n_listings"))
             .withColumn("_hour", F.floor(F.unix_seconds("starts_at") / 3600)))
    spans = _with_earlier_hours(spans, "ends_at", "_before")
    reached = F.greatest("_before", _running_max(F.col("ends_at")))
    spans = spans.withColumn("_reached", reached).withColumn(
        "_begins", F.when(F.col("_reached").isNull() | (F.col("_reached") < F.col("starts_at")), F.col("starts_at")))
    spans = _with_earlier_hours(spans, "_begins", "_open")
    stretch = F.greatest("_begins", "_open", _running_max(F.col("_begins")))
    return spans.select("feed", "starts_at", "ends_at", "n_listings", stretch.alias("stretch"))


def feed_coverage(elements: DataFrame) -> DataFrame:
    """One row per feed and stretch of covered time, with the posts to expect in the gap after it.

    ``elements`` are flattened listing elements with ``fetched_at``.  A listing
    covers the time from its oldest post to its fetch.  One without times, or with
    its oldest post after the fetch, covers nothing.
    """
    listings = (elements.groupBy("feed", "listing_id", "fetched_at")
                .agg(F.min("created_utc").alias("starts_at"), F.collect_set("post_id").alias("posts"))
                .where("starts_at <= fetched_at")
                .select("feed", "starts_at", F.col("fetched_at").alias("ends_at"), "posts")
                .checkpoint(eager=True))
    spans = covered_stretches(listings.drop("posts")).checkpoint(eager=True)
    seen = (listings.select("feed", "starts_at", F.explode("posts").alias("post_id"))
            .join(spans.select("feed", "starts_at", "stretch"), ["feed", "starts_at"])
            .select("feed", "stretch", "post_id").distinct())
    in_stretch = seen.groupBy("feed", "stretch").agg(F.count(F.lit(1)).alias("n_posts"))
    in_feed = (listings.select("feed", F.explode("posts").alias("post_id")).distinct()
               .groupBy("feed").agg(F.count(F.lit(1)).alias("_feed_posts")))
    stretches = (spans.groupBy("feed", "stretch")
                 .agg(F.max("ends_at").alias("ends_at"), F.sum("n_listings").alias("n_listings")))

    def seconds(start: Column, end: Column) -> Column:
        return (F.unix_micros(end) - F.unix_micros(start)) / 1e6

    following = F.lead("stretch").over(Window.partitionBy("feed").orderBy("stretch"))
    covered = F.sum(F.unix_micros("ends_at") - F.unix_micros("stretch")).over(Window.partitionBy("feed")) / 1e6
    return (stretches.join(in_stretch, ["feed", "stretch"], "left").join(in_feed, "feed", "left")
            .withColumn("gap_seconds", seconds(F.col("ends_at"), following)).withColumn("_covered", covered)
            .select("feed", F.col("stretch").alias("starts_at"), "ends_at", "n_listings",
                    F.coalesce("n_posts", F.lit(0)).cast("bigint").alias("n_posts"), "gap_seconds",
                    F.try_divide(F.col("gap_seconds") * F.coalesce("_feed_posts", F.lit(0)), F.col("_covered"))
                    .alias("missed_posts")))
