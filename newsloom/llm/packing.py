"""Packing documents into fixed-length token sequences.

How full sequences can get depends only on how many pieces there are of each
length.  That is a table of at most ``capacity`` numbers at any corpus size,
so one global packing is planned on it:

1. Martello-Toth reduction: going down the lengths, a set of at most three
   pieces that provably does at least as well as any other set holding the
   longest piece is fixed as a sequence for good, as often as it can be made;
2. the remainder is packed best-fit, longest first.

The plan is a list of fillings and how often each is used.  Spark numbers the
pieces of each length and looks up the place of each number.
"""

from __future__ import annotations

import json
import os
import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from newsloom.llm.common import Scratch
from newsloom.sources.tables import read_table

CAPACITY = 2048
TOKENIZER_FILE = "byte_bpe_50k.json"
NUMBERED_ROWS = 10_000
BYTE_LEVEL_SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                    r"|\s+(?!\S)|\s+")


def _dominating(counts: dict[int, int], sizes: list[int], item: int, room: int) -> tuple | None:
    """The pieces that may be fixed beside ``item``, or None if nothing is proven.

    ``sizes``: ascending lengths still left, ``item`` itself taken off ``counts``.
    """
    left = [s for s in sizes if counts[s] and s <= room]
    if not left:
        return ()
    best = left[-1]
    smallest = [s for s in left[:3] for _ in range(min(3, counts[s]))][:3]
    if best == room or len(smallest) < 2 or smallest[0] + smallest[1] > room:
        return (best,)
    if len(smallest) == 3 and sum(smallest) <= room:
        return None
    # At most two more fit.  The longest with its longest partner dominates if no
    # fitting pair has a second piece longer than that partner.
    top, second, low, high = 0, 0, 0, len(left) - 1
    while low <= high:
        a, b = left[low], left[high]
        if a + b > room:
            high -= 1
            continue
        if a < b or counts[a] > 1:
            top, second = max(top, a + b), a
        low += 1
    if best >= top:
        return (best,)
    partner = room - best
    at = bisect_left(left, partner + 1) - 1
    while at >= 0 and left[at] == best and counts[best] < 2:
        at -= 1
    if at >= 0 and left[at] >= second:
        return (best, left[at])
    return None


def plan_fillings(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """Fillings (piece lengths) and how many sequences use each, for pieces by length."""
    counts = {size: n for size, n in counts.items() if n}
    plan = []
    for item in sorted(counts, reverse=True):
        while counts[item]:
            sizes = sorted(s for s in counts if counts[s])
            counts[item] -= 1
            partners = _dominating(counts, sizes, item, capacity - item)
            counts[item] += 1
            if partners is None:
                break
            filling = (item, *partners)
            used = Counter(filling).items()
            times = min(counts[s] // k for s, k in used)
            if len(filling) == 3 or (len(filling) == 2 and sum(filling) < capacity):
                # The proof asks which lengths are left, and of the shortest whether there are three.
                # It holds again as long as four pieces of each length in use are there.
                times = max(1, min((counts[s] - 4) // k + 1 for s, k in used))
            plan.append((filling, times))
            for s in filling:
                counts[s] -= times
    # Best fit: open sequences by free room; equal ones are handled together.
    rooms: list[int] = []
    opened: dict[int, list[list]] = {}
    for size in sorted((s for s in counts if counts[s]), reverse=True):
        n = counts[size]
        while n:
            at = bisect_left(rooms, size)
            if at < len(rooms):
                room = rooms[at]
                filling, times = opened[room].pop()
                if not opened[room]:
                    del opened[room]
                    rooms.pop(at)
            else:
                room, filling, times = capacity, (), n
            each = min(room // size, n)
            used = min(times, n // each)
            if times > used and room < capacity:
                if room not in opened:
                    insort(rooms, room)
                opened.setdefault(room, []).append([filling, times - used])
            n -= used * each
            room -= each * size
            if room not in opened:
                insort(rooms, room)
            opened.setdefault(room, []).append([filling + (size,) * each, used])
    return plan + [(tuple(f), t) for group in opened.values() for f, t in group]


def _places(plan: list[tuple[tuple[int, ...], int]]) -> list[tuple]:
    """For each length, which numbers go where: ``length, low, high, base, each, start``."""
    rows, taken, base = [], Counter(), 0
    for filling, times in plan:
        start = 0
        for size, each in sorted(Counter(filling).items(), reverse=True):
            rows.append((size, taken[size], taken[size] + each * times, base, each, start))
            taken[size] += each * times
            start += each * size
        base += times
    return rows


def pack(pieces: DataFrame, scratch: Scratch, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (with ``length``, 1 to ``capacity``) plus ``sequence_id`` and ``offset``.

    Places are gapless from 0 in each sequence.  Rows may repeat; each gets its
    own place.  No pieces give no rows.
    """
    keys = [F.xxhash64(*[c for c in pieces.columns])]
    counted = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}
    groups = max(1, -(-max(counted.values(), default=1) // NUMBERED_ROWS))
    keyed = pieces.withColumn("_part", F.pmod(keys[0], F.lit(groups)))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = scratch.store(keyed.groupBy("length", "_part").count().select(
        "length", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")))
    inside = Window.partitionBy("length", "_part").orderBy(keys[0])
    numbered = (keyed.withColumn("_n", F.row_number().over(inside) - 1).join(starts, ["length", "_part"])
                .withColumn("_n", F.col("_n") + F.col("_start")))
    places = pieces.sparkSession.createDataFrame(
        _places(plan_fillings(counted, capacity)),
        "length long, _low long, _high long, _base long, _each long, _at long")
    # A few entries for each length, whatever the corpus size.
    return (numbered.join(F.broadcast(places), "length").where("_n >= _low and _n < _high")
            .select(*pieces.columns,
                    F.expr("_base + (_n - _low) div _each").alias("sequence_id"),
                    F.expr("_at + (_n - _low) % _each * length").alias("offset")))


def text_encoder(tokenizer_json: str):
    """A function from texts to the ids that the tokenizer file gives, as unsigned 32-bit bytes.

    Where the file is plain byte-level BPE with ids in merge order, merging by
    id gives the same ids several times faster, so that is used.
    """
    model = json.loads(tokenizer_json)
    vocab, merges = model["model"].get("vocab", {}), model["model"].get("merges", [])
    joined = ["".join(m if isinstance(m, list) else m.split(" ")) for m in merges]
    plain = (model["model"].get("type") == "BPE" and model.get("normalizer") is None
             and (model.get("pre_tokenizer") or {}) == {"type": "ByteLevel", "add_prefix_space": False,
                                                        "trim_offsets": True, "use_regex": True}
             and len({vocab[t] for t in vocab if len(t) == 1} & set(range(256))) == 256
             and all(vocab[t] == 256 + i for i, t in enumerate(joined)))
    if not plain:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True
        return lambda texts: (np.array(tokenizer.encode(t or "", add_special_tokens=False).ids,
                                       np.uint32).tobytes() for t in texts)
    # Byte-level files write bytes that have no visible form as letters from 256 on.
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    letters = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    ranks = {bytes(letters[c] for c in t): vocab[t] for t in
             [*(t for t in vocab if len(t) == 1), *joined]}
    coder = tiktoken.Encoding("file", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})

    return lambda texts: (np.array(coder.encode_ordinary(t or ""), np.uint32).tobytes() for t in texts)


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32``: each document's tokens and an end token.

    Only a document longer than ``capacity`` is cut.  Its first piece takes the
    remainder, so all others fill a sequence.  A null text is empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = text_encoder(shared.value)
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"], encode(batch["text"].tolist())):
                ids += end
                n = len(ids) // 4
                bounds = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                rows += [(doc_id, k, a, b - a, zlib.crc32(ids[4 * a:4 * b]))
                         for k, (a, b) in enumerate(zip(bounds, bounds[1:]))]
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield out.astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, scratch: Scratch, tokenizer_json: str,
                   capacity: int = CAPACITY) -> DataFrame:
    """The place of every document's tokens in sequences of ``capacity`` tokens."""
    return pack(scratch.store(token_pieces(docs, tokenizer_json, capacity)), scratch, capacity)


def read_tokenizer(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """The tokenizer file in ``folder`` (default: the environment's TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored documents packed into sequences of at most 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), Scratch(spark, "packing"),
                          read_tokenizer())
