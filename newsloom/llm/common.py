"""Helpers shared by the corpus operators: stored intermediates, word hashes, components."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsloom.session import ensure_checkpoint_dir

# A join side of at most this many rows of a few numbers each is broadcast.
BROADCAST_ROWS = 1_000_000


BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def small_batches(spark: SparkSession) -> None:
    """Let Python workers get 8 MB of rows at once, unless the session asks for less than Spark's 64 MB itself.

    A worker holds a batch in several forms, so whole documents would otherwise take a multiple of 64 MB.
    """
    if spark.conf.get(BATCH_BYTES) == "67108864b":
        spark.conf.set(BATCH_BYTES, "8m")


class Scratch:
    """Intermediate tables of one job, in the cluster's checkpoint folder.

    A stored table cuts lineage, survives the loss of executors, and tells the
    planner its true size.  ``drop`` deletes a table this object wrote.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        small_batches(spark)
        self.root = f"{ensure_checkpoint_dir(spark).rstrip('/')}/{job}-{uuid.uuid4().hex}"
        self._n = 0
        self._paths: dict[int, str] = {}

    def store(self, df: DataFrame) -> DataFrame:
        self._n += 1
        path = f"{self.root}/t{self._n}"
        df.write.parquet(path)
        stored = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(stored)] = path
        return stored

    def drop(self, *tables: DataFrame) -> None:
        for table in tables:
            path = self._paths.pop(id(table), None)
            if path:
                hpath = self.spark._jvm.org.apache.hadoop.fs.Path(path)
                hpath.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(hpath, True)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df``, marked for broadcast only if a count shows that it is small.

    For narrow stored tables; a larger one is joined by a shuffle, with the
    same result.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def numbered(rows: DataFrame, scratch: Scratch, groups: list[str], order: list[str],
             spread: bool = True) -> DataFrame:
    """``rows`` plus ``place`` (from 0, gapless in each group, by ``order``) and ``siblings`` (rows of the group).

    Rows are sorted in ranges, or only inside their present partitions if not
    ``spread`` (for any order).  A large group is divided over many partitions;
    their few sizes tell where each continues.
    """
    if spread:
        rows = rows.repartitionByRange(*groups, *order)
    ranked = scratch.store(rows.sortWithinPartitions(*groups, *order)
                           .withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", 33).alias("_part")  # the upper bits number the partition
    runs = ranked.groupBy(*groups, part).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = scratch.store(runs.select(
        *groups, "_part", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_n").over(Window.partitionBy(*groups)).alias("siblings")))
    return (ranked.withColumn("_part", part).join(broadcast_if_small(starts), [*groups, "_part"])
            .withColumn("place", F.col("_at") + F.col("_shift")).drop("_at", "_part", "_shift"))


def lowest(rows: DataFrame, order: Column, n: int) -> DataFrame:
    """The ``n`` rows whose hashes ``order`` are lowest.

    A plain ``orderBy().limit(n)`` lets every partition send ``n`` rows to the
    driver.  Rows with hashes that can't be among the lowest are left out first.
    """
    share = 2 * n / max(1, rows.count())
    if share < 1:
        few = rows.where(order < int(share * 2**64) - 2**63)
        if few.limit(n).count() == n:
            rows = few
    return rows.orderBy(order).limit(n)


def utf8(text: str | None) -> bytes:
    """The text's bytes; null is empty."""
    return text.encode("utf-8", "surrogatepass") if text else b""


# What a remembered short result takes besides its argument, about.
ENTRY_BYTES = 200


class Remembered(dict):
    """A function's results by argument (text or bytes), emptied whenever they take more than ``limit`` bytes."""

    def __init__(self, function, limit: int = 32_000_000):
        super().__init__()
        self.function, self.limit, self.held = function, limit, 0

    def __missing__(self, key):
        value = self.function(key)
        size = ENTRY_BYTES + len(key)
        if self.held + size > self.limit:
            self.clear()
            self.held = 0
        if size <= self.limit:
            self[key] = value
            self.held += size
        return value


class WordHashes(Remembered):
    """64-bit hashes of words (bytes)."""

    def __init__(self):
        super().__init__(xxhash.xxh3_64_intdigest)

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


_MIX = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(32)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` word hashes (none if there are fewer)."""
    n = len(words) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(width):
        out = (out ^ words[i:i + n]) * _MIX
        out ^= out >> _SHIFT
    return out


def connected_components(scratch: Scratch, edges: DataFrame) -> DataFrame:
    """``id, component`` for every vertex of ``edges`` (``a, b`` longs); component = smallest id.

    Alternates two star contractions (every larger neighbour of a vertex moves
    to the vertex's smallest neighbour, then every smaller one) until nothing
    changes.  Both are a minimum per vertex joined back, so no neighbour list
    is gathered and a vertex with very many links is no special case.
    """
    def canonical(df: DataFrame) -> DataFrame:
        return (df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                .where("a > b").distinct())

    def mark(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first())

    current = scratch.store(canonical(edges))
    seen = mark(current)
    while seen[0]:
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = canonical(both.join(low, "a").where("b > a").select(F.col("b").alias("a"),
                                                                    F.col("m").alias("b")))
        large = scratch.store(large)
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(low, "a").select("b", "m").where("b > m")
                 .select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(low.select("a", F.col("m").alias("b"))))
        following = scratch.store(canonical(small))
        now = mark(following)
        scratch.drop(current, large)
        current = following
        if now == seen:
            break
        seen = now
    return (current.select(F.col("a").alias("id"), F.col("b").alias("component"))
            .union(current.select(F.col("b").alias("id"), F.col("b").alias("component")))
            .distinct())


# A space before a visible character always starts a new pre-token of byte-level BPE.
_BEFORE_WORD = re.compile(r" (?=\S)")


class TextCoder:
    """Encodes texts word by word, each new word once.

    ``encode_new`` takes many strings at once and returns their ids as bytes.
    Short words are remembered between calls, in about ``limit`` bytes.
    """

    def __init__(self, encode_new, limit: int = 48_000_000):
        self.encode_new, self.limit = encode_new, limit
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        at = 0
        while at < len(texts):
            words, chars = [], 0
            while at < len(texts) and chars < 4_000_000:
                words.append(_BEFORE_WORD.split(texts[at] or ""))
                chars += len(texts[at] or "")
                at += 1
            if len(self.known) * ENTRY_BYTES > self.limit:
                self.known.clear()
            firsts = [w.pop(0) for w in words]
            new = list(set().union(*words) - self.known.keys())
            coded = self.encode_new(firsts + [" " + w for w in new])
            self.known.update(zip(new, coded[len(firsts):]))
            for first, rest in zip(coded, words):
                yield first + b"".join(map(self.known.__getitem__, rest))
            for word in new:
                if len(word) > 60:
                    del self.known[word]
