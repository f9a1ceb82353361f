"""Byte-level BPE encoding and decoding with a hierarchical-bitmap rank queue.

Pre-tokens start as linked lists of single bytes.  Every neighbouring pair
that is a known token waits in the bucket of its merge rank.  A two-level
bitmap marks the buckets in use, so find-first-set gives the next rank at a
constant cost, however long a pre-token is; entries whose pair has changed
meanwhile are skipped.  A bucket merges all its pairs at once, so a run of
100,000 letters is no special case, and many words share one pass.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.llm.common import TextCoder
from newsloom.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
         r"|\s+(?!\S)|\s+")
WORD_BITS = 256


def load_ranks(lines: list[str]) -> dict[bytes, int]:
    """Token bytes to rank, from the lines of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines if x)}


class Merges:
    """Which two tokens join into which, from a table of token bytes and ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.size = max(ranks.values()) + 1
        self.bytes = np.array([ranks.get(bytes([b]), -1) for b in range(256)], np.int64)
        pairs = []
        #: Tokens inside a token of a lower rank: merging one may make a more urgent pair.
        self.urgent = np.zeros(self.size, bool)
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and left > rank:
                    self.urgent[left] = True
                if right is not None and right > rank:
                    self.urgent[right] = True
                if left is not None and right is not None:
                    pairs.append((left * self.size + right, rank))
        pairs.sort()
        self.keys = np.array([k for k, _ in pairs] + [2**62], np.int64)
        self.joined = np.array([r for _, r in pairs] + [-1], np.int64)

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or -1."""
        key = left * self.size + right
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.joined[at], -1)


def merge_pieces(pieces: list[bytes], merges: Merges) -> tuple[np.ndarray, np.ndarray]:
    """All pieces' token ids in a row, and how many each piece has.

    Per piece the lowest rank merges first, and the leftmost of equals.  Pieces
    don't touch, so one queue serves them all and a bucket merges at once.
    """
    lengths = np.array([len(p) for p in pieces], np.int64)
    token = merges.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
    n = len(token)
    owner = np.repeat(np.arange(len(pieces)), lengths)
    after, before = np.arange(1, n + 2), np.arange(-1, n)
    ends = np.cumsum(lengths)[lengths > 0]
    after[ends - 1] = n          # position n stands for "nothing follows"
    before[ends[:-1]] = -1
    token = np.append(token, merges.size * merges.size)
    waiting = np.append(merges.of(token[:-1], token[after[:-1]]), -1)

    buckets: dict[int, list[int]] = {}
    words: dict[int, int] = {}
    top = 0

    def offer(ranks: list[int], positions: list[int]) -> None:
        nonlocal top
        for rank, position in zip(ranks, positions):
            if rank in buckets:
                buckets[rank].append(position)
            else:
                buckets[rank] = [position]
                high = rank // WORD_BITS
                words[high] = words.get(high, 0) | 1 << rank % WORD_BITS
                top |= 1 << high

    ranked = np.argsort(waiting[:-1], kind="stable")
    used, starts = np.unique(waiting[ranked], return_index=True)
    for rank, start, end in zip(used.tolist(), starts.tolist(), [*starts[1:].tolist(), n]):
        if rank >= 0:
            offer([rank], [int(ranked[start])])
            buckets[rank] += ranked[start + 1:end].tolist()
    while top:
        high = (top & -top).bit_length() - 1
        word = words[high]
        rank = high * WORD_BITS + (word & -word).bit_length() - 1
        at = np.array(buckets.pop(rank))
        words[high] = word & word - 1
        if not words[high]:
            top &= top - 1
        at = at[waiting[at] == rank]
        if len(at) > 1:
            at = np.unique(at)
            if merges.urgent[rank]:
                # One merge for each piece, then look again for the lowest rank.
                first = np.append(True, owner[at[1:]] != owner[at[:-1]])
                later = at[~first]
                at = at[first]
                offer([rank] * len(later), later.tolist())
            else:
                # In a chain of overlapping pairs every second one is taken.
                order = np.arange(len(at))
                starts = np.append(True, after[at[:-1]] != at[1:])
                at = at[(order - np.maximum.accumulate(np.where(starts, order, 0))) % 2 == 0]
        if not len(at):
            continue
        gone = after[at]
        follow = after[gone]
        token[at] = rank
        after[at] = follow
        before[follow] = at
        waiting[gone] = -1
        token[gone] = -1
        changed = np.concatenate([at, before[at]])
        changed = changed[changed >= 0]
        ranks = merges.of(token[changed], token[after[changed]])
        waiting[changed] = ranks
        open_pairs = ranks >= 0
        offer(ranks[open_pairs].tolist(), changed[open_pairs].tolist())
    alive = token[:-1] >= 0
    return token[:-1][alive], np.bincount(owner[alive], minlength=len(pieces))


class Codec:
    """Text to token ids and back, for one table of ranks."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        self.merges, self.split = Merges(ranks), regex.compile(split)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.encode = TextCoder(self._encode_new).encode

    def _encode_new(self, texts: list[str]) -> list[bytes]:
        found = [self.split.findall(text) for text in texts]
        pieces = [p.encode("utf-8") for pieces in found for p in pieces]
        whole = [self.merges.ranks.get(p) for p in pieces]
        ids, counts = merge_pieces([b"" if w is not None else p for p, w in zip(pieces, whole)],
                                   self.merges)
        ids = ids.astype(np.int32).tobytes()
        ends = np.append(0, np.cumsum(counts) * 4).tolist()
        coded = iter([ids[a:b] if w is None else w.to_bytes(4, "little")
                      for a, b, w in zip(ends, ends[1:], whole)])
        return [b"".join(islice(coded, len(pieces))) for pieces in found]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], split: str = SPLIT) -> DataFrame:
    """``doc_id, ids, decoded`` for every row of ``docs`` (``doc_id, text``).

    ``decoded`` holds the bytes that the ids stand for.  A null or empty text
    has no ids.  Rows are independent, so repeated or missing ids do no harm.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(shared.value, split)
        for batch in batches:
            texts = codec.encode(batch.column(1).to_pylist())
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                coded = list(islice(texts, 512))
                flat = np.frombuffer(b"".join(coded), np.int32)
                ends = np.cumsum([0] + [len(c) // 4 for c in coded]).astype(np.int32)
                decoded = [codec.decode(np.frombuffer(c, np.int32)) for c in coded]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
                     pa.array(decoded, pa.binary())], ["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, ids array<int>, decoded binary")


def read_ranks(folder: str | None = None, name: str = RANK_FILE) -> dict[bytes, int]:
    """The rank table in ``folder`` (default: the environment's TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name)) as lines:
        return load_ranks(lines.read().split("\n"))


def document_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded bytes, for every stored document."""
    coded = encode_documents(read_table(spark, data_dir, "documents"), read_ranks())
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
