"""Sharding by size: groups of equal texts stay whole, and shards get near-equal sizes.

Groups enter by falling size, each into the shard where it leaves the least
room (best-fit decreasing).  The capacity is the least at which the wanted
number of shards is enough, so all shards end up almost full.

The number of groups grows with the corpus, the plan does not: only groups
above a share of a shard are placed one by one, and there can't be many of
those.  All smaller ones are bundled by a hash of their text, and each bundle
is placed as one.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.llm.common import Scratch, numbered
from newsloom.sources.tables import read_table

SHARDS = 40
# A group of more than 1 / PARTS of a shard's fair share is placed by itself.
PARTS = 256
# Bytes that a row takes besides its text.
ROW_BYTES = 16


class Rooms:
    """Bins ordered by free room, in a treap: a search tree that random priorities keep balanced."""

    def __init__(self):
        self._root = None
        self._random = random.Random(0)

    def _split(self, node, key):
        """The parts of a tree below ``key``, and from it on."""
        if node is None:
            return None, None
        if node[0] < key:
            node[2], rest = self._split(node[2], key)
            return node, rest
        rest, node[1] = self._split(node[1], key)
        return rest, node

    def _merge(self, low, high):
        if low is None or high is None:
            return low or high
        if low[3] > high[3]:
            low[2] = self._merge(low[2], high)
            return low
        high[1] = self._merge(low, high[1])
        return high

    def add(self, room: int, which: int) -> None:
        low, high = self._split(self._root, (room, which))
        self._root = self._merge(self._merge(low, [(room, which), None, None, self._random.random()]), high)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return ``room, bin`` of the bin with the least room for ``size``."""
        low, high = self._split(self._root, (size, -1))
        parent, node = None, high
        while node is not None and node[1] is not None:
            parent, node = node, node[1]
        if parent is not None:
            parent[1] = node[2]
        elif node is not None:
            high = node[2]
        self._root = self._merge(low, high)
        return node and node[0]


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """A bin for each of ``sizes``, which fall and don't exceed ``capacity``; bins are opened as needed."""
    rooms, bins, opened = Rooms(), [], 0
    for size in sizes:
        room, which = rooms.take_tightest(size) or (capacity, opened)
        opened += which == opened
        bins.append(which)
        rooms.add(room - size, which)
    return bins


def plan_shards(sizes: list[int], shards: int) -> list[int]:
    """A shard for each of ``sizes`` (falling), with the largest shard as small as best fit gets it.

    A size above the fair share of what is left gets a shard to itself.
    """
    left, alone = sum(sizes), 0
    while alone < min(len(sizes), shards - 1) and sizes[alone] * (shards - alone) > left:
        left -= sizes[alone]
        alone += 1
    rest, bins = sizes[alone:], shards - alone
    if not rest:
        return list(range(alone))
    low = max(rest[0], -(-left // bins))
    # With this capacity a piece always fits: shards can't all be above their mean.
    high = low + rest[0]
    best = best_fit_decreasing(rest, high)
    while high - low > left // bins // 10_000:
        middle = (low + high) // 2
        found = best_fit_decreasing(rest, middle)
        if max(found) < bins:
            best, high = found, middle
        else:
            low = middle + 1
    return list(range(alone)) + [alone + b for b in best]


def shard_documents(docs: DataFrame, scratch: Scratch, shards: int = SHARDS, parts: int = PARTS) -> DataFrame:
    """The shard of every row of ``docs`` (``doc_id, text``; other columns are ignored).

    Returns ``doc_id, size, text_crc32, shard, slot``: shards from 0, and in each
    shard slots from 0 without gaps.  ``size`` is the text's bytes plus 16.  Equal
    texts share a shard; one text that has more than a shard's share of all bytes
    fills a shard by itself, and the others divide the rest.  A null text counts
    as empty.  A table with fewer texts than shards leaves shards empty.
    """
    text = F.coalesce("text", F.lit(""))
    rows = scratch.store(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("group")))
    groups = scratch.store(rows.groupBy("group").agg(F.sum("size").alias("bytes")))
    total = groups.agg(F.coalesce(F.sum("bytes"), F.lit(0))).first()[0]
    # At most shards * parts groups are larger than this, and as many bundles hold the others.
    large = F.col("bytes") > total / (shards * parts)
    bundle = F.pmod(F.xxhash64("group"), F.lit(shards * parts))
    units = sorted([(-r.bytes, "group", r.group) for r in groups.where(large).collect()]
                   + [(-r.bytes, "bundle", r.bundle) for r in groups.where(~large).groupBy(bundle.alias("bundle"))
                      .agg(F.sum("bytes").alias("bytes")).collect()])
    places = [(*u[1:], s) for u, s in zip(units, plan_shards([-u[0] for u in units], shards))]
    plan = docs.sparkSession.createDataFrame(places, "kind string, key long, shard int")
    alone = plan.where("kind = 'group'").select(F.col("key").alias("group"), F.col("shard").alias("_own"))
    bundled = plan.where("kind = 'bundle'").select(F.col("key").alias("_bundle"), F.col("shard").alias("_with"))
    # The plan has at most two rows for each part of a shard.
    placed = (rows.join(F.broadcast(alone), "group", "left")
              .join(F.broadcast(bundled), bundle == F.col("_bundle"), "left")
              .select("doc_id", "size", "text_crc32", F.coalesce("_own", "_with").alias("shard")))
    return numbered(placed, scratch, ["shard"], [], spread=False).select(
        "doc_id", "size", "text_crc32", "shard", F.col("place").alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored documents in 40 shards of near-equal bytes."""
    rows = shard_documents(read_table(spark, data_dir, "documents"), Scratch(spark, "sharding"))
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                       F.lit(None).cast("int").alias("grown_shard"))
