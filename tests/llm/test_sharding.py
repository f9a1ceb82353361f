"""Shards stay near-equal in size, keep equal texts together and number their rows (all texts are made up)."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import pytest

from newsloom.llm import sharding
from newsloom.llm.common import Scratch


def test_best_fit_takes_the_tightest_bin():
    rng = random.Random(2)
    for _ in range(100):
        sizes = sorted((rng.randrange(1, 60) for _ in range(rng.randrange(80))), reverse=True)
        rooms, expected = [], []
        for size in sizes:
            fits = [(room, i) for i, room in enumerate(rooms) if room >= size]
            which = min(fits)[1] if fits else len(rooms)
            if not fits:
                rooms.append(60)
            rooms[which] -= size
            expected.append(which)
        assert sharding.best_fit_decreasing(sizes, 60) == expected


def test_a_size_above_its_share_stands_alone():
    sizes = [900] + [7] * 300
    loads = Counter()
    for size, shard in zip(sizes, sharding.plan_shards(sizes, 4)):
        loads[shard] += size
    assert sorted(loads.values()) == [700, 700, 700, 900]
    assert sharding.plan_shards([], 4) == [] and sharding.plan_shards([5, 5], 4) == [0, 1]


@pytest.mark.parametrize("parts", [2, 256])
def test_shards_of_a_table(spark, parts):
    rng = random.Random(8)
    texts = ["".join(rng.choice("abcé \n") for _ in range(rng.randrange(300))) for _ in range(1500)]
    texts += [texts[0] + "copy"] * 400 + ["", None, None, "é" * 20_000]
    docs = spark.createDataFrame([(i // 2 if i < 50 else i, t, 3) for i, t in enumerate(texts)],
                                 "doc_id long, text string, size int").repartition(6)
    rows = sharding.shard_documents(docs, Scratch(spark, "test"), shards=8, parts=parts).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == Counter(
        (i // 2 if i < 50 else i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in enumerate(texts))
    shards, slots, loads = defaultdict(set), defaultdict(list), Counter()
    for r in rows:
        shards[r.text_crc32].add(r.shard)
        slots[r.shard].append(r.slot)
        loads[r.shard] += r.size
    assert all(len(s) == 1 for s in shards.values()) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    groups = Counter()
    for r in rows:
        groups[r.text_crc32] += r.size
    rest = sorted(loads.values())[:-sum(n > sum(loads.values()) / 8 for n in groups.values()) or None]
    assert set(loads) == set(range(8)) and max(rest) <= 1.01 * min(rest) if parts > 2 else max(rest) < 2 * min(rest)
    assert sharding.shard_documents(docs.limit(0), Scratch(spark, "test")).count() == 0
