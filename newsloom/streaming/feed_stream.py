"""Continuous feed ingest with Structured Streaming.

Landed listing files are read as a stream with a fixed schema.  Each
micro-batch is one ``foreachBatch`` call that:

1. quarantines the batch's unreadable listings;
2. takes the marks from the sink's cursor log and applies the stream rule:
   a listing only accepts posts later than its feed's mark raised by every
   earlier listing of that feed, so the result does not depend on how the
   listings are cut into batches;
3. appends new posts (skipping those the sink already holds), then
4. appends the advanced cursors.

Steps 3 and 4 are idempotent, and the query's checkpoint records finished
batches, so a stop and restart at any point neither loses nor repeats rows.

A micro-batch doesn't read the whole catalogue.  Stored posts are looked up in
the range of post ids that the batch lists, and the largest id above the last
one on record.  The files' statistics let Spark skip what lies outside both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

from newsloom.operators import ingest as ing
from newsloom.sources import listings as lst
from newsloom.session import path_exists

# The landed listing table, read with this schema and never inferred.
LANDED_LISTING_SCHEMA = StructType([
    StructField("listing_id", LongType(), True),
    StructField("feed", StringType(), True),
    StructField("fetched_at", TimestampType(), True),
    StructField("http_status", IntegerType(), True),
    StructField("body", StringType(), True),
])


class FeedStreamSink:
    """Where a feed stream writes: catalogue, cursor log and quarantine tables."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.posts = f"{self.root}/posts"
        self.cursors = f"{self.root}/cursor_log"
        self.quarantine = f"{self.root}/quarantine"
        self.last_ids = f"{self.root}/last_ids"
        self.checkpoint = f"{self.root}/_checkpoint"

    def seed(self, spark: SparkSession, posts: DataFrame, cursor_log: DataFrame) -> None:
        """Start the sink from the stored catalogue and cursor log (first run only)."""
        if not path_exists(spark, self.posts):
            # Sorted files have narrow ranges of post ids, so a lookup skips most of them.
            posts.sortWithinPartitions("post_id").write.mode("overwrite").parquet(self.posts)
        if not path_exists(spark, self.cursors):
            cursor_log.write.mode("overwrite").parquet(self.cursors)


    def last_id(self, spark: SparkSession) -> int:
        """The largest id in the catalogue, also if a run stopped before recording it."""
        noted = 0
        if path_exists(spark, self.last_ids):
            noted = spark.read.schema("id long").parquet(self.last_ids).agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
        later = spark.read.parquet(self.posts).where(F.col("id") > noted)
        return later.agg(F.coalesce(F.max("id"), F.lit(noted))).first()[0]


def _append_new(spark: SparkSession, df: DataFrame, path: str, keys: list[str]) -> DataFrame:
    if path_exists(spark, path):
        df = df.join(spark.read.parquet(path).select(*keys).distinct(), keys, "left_anti")
    df = df.checkpoint(eager=True)
    df.write.mode("append").parquet(path)
    return df


def process_batch(spark: SparkSession, batch: DataFrame, feeds: DataFrame,
                  sink: FeedStreamSink) -> None:
    """Ingest one micro-batch of landed listings into ``sink``."""
    batch = batch.checkpoint(eager=True)
    _append_new(spark, lst.quarantine(batch), sink.quarantine, ["listing_id"])
    log = spark.read.parquet(sink.cursors)
    cursors = ing.current_cursors(feeds, log)
    elements = lst.flatten(batch, keep=["fetched_at"]).checkpoint(eager=True)
    lowest, highest = elements.agg(F.min("post_id"), F.max("post_id")).first()
    listed = spark.read.parquet(sink.posts).where(F.col("post_id").between(F.lit(lowest), F.lit(highest)))
    last_id = sink.last_id(spark)
    plan = ing.RunPlan(elements, feeds, cursors, listed, stream=True, last_id=last_id)
    fresh = plan.new_posts.checkpoint(eager=True)
    if not fresh.isEmpty():
        fresh.write.mode("append").parquet(sink.posts)
    spark.createDataFrame([(last_id + fresh.count(),)], "id long").write.mode("append").parquet(sink.last_ids)
    marks = plan.cursor_update().checkpoint(eager=True)
    next_run = (log.agg(F.coalesce(F.max("run_id"), F.lit(0)).alias("m")).first()["m"]) + 1
    (marks.select(F.lit(next_run).cast("bigint").alias("run_id"), "feed", "last_time",
                  F.current_timestamp().alias("recorded_at"))
     .write.mode("append").parquet(sink.cursors))


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts for ``path``.

    The source watches folders.  A single landed file is named through a
    one-name glob (``folder/{name}``), which matches exactly that file.
    """
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        folder, name = path.rstrip("/").rsplit("/", 1)
        return f"{folder}/{{{name}}}"
    return path


def start_feed_stream(spark: SparkSession, landing_path: str, feeds: DataFrame,
                      sink: FeedStreamSink, available_now: bool = True,
                      max_files_per_trigger: int | None = None):
    """Start the stream over ``landing_path``; returns the StreamingQuery."""
    reader = spark.readStream.schema(LANDED_LISTING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(stream_source_path(spark, landing_path))
    feeds = feeds.checkpoint(eager=True)

    def each(batch: DataFrame, batch_id: int) -> None:
        process_batch(spark, batch, feeds, sink)

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", sink.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_feed_stream(spark: SparkSession, landing_path: str, feeds: DataFrame,
                    posts: DataFrame, cursor_log: DataFrame, sink: FeedStreamSink,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Seed the sink, process everything landed so far, return all appended posts."""
    sink.seed(spark, posts, cursor_log)
    query = start_feed_stream(spark, landing_path, feeds, sink,
                              max_files_per_trigger=max_files_per_trigger)
    query.awaitTermination()
    # Appended posts have ids above all seeded ones.  Read from the one table that
    # holds them, the result doesn't depend on where an earlier run was stopped.
    seeded = posts.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    return spark.read.parquet(sink.posts).where(F.col("id") > seeded).select(*ing.POST_COLUMNS)
