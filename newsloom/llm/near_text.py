"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its 5-word shingles.  Documents with equal sets are
one class; the join then works on one representative per class:

1. several independent trees branch the representatives by minwise tokens.
   A tree's root sends a document to the node of its smallest shingle under
   the tree's hash; a node with too many members picks minwise coordinates of
   its own and branches again;
2. small nodes are compared exhaustively, on sketches of 128 minwise values.
   A node only reports a spanning forest of its look-alikes, never all pairs;
3. look-alikes meet once, with their texts, and links are confirmed on the
   full sets.

A pair at the similarity limit shares one root node with probability equal to
its similarity, so ``trees`` independent trees miss it with probability
``(1 - similarity) ** trees``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.llm.common import (Scratch, WordHashes, broadcast_if_small, connected_components,
                                 utf8, window_hashes)
from newsloom.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.75
TREES = 12
COORDINATES = 128
NODE_ROWS = 4096
MAX_DEPTH = 12
# Sketches must agree this far below the limit for a pair to be dropped unseen:
# four standard deviations of the estimate from 128 coordinates.
SKETCH_SLACK = 0.15
# Shingles of one confirming task; a larger group is confirmed in several blocks.
BLOCK_SHINGLES = 4_000_000
HUBS = 16


def shingle_set(text: str | None, words: WordHashes) -> np.ndarray:
    """Sorted distinct shingle hashes; fewer than five words make one shingle."""
    tokens = utf8(text).lower().split()
    hashes = words.of(tokens)
    return np.unique(window_hashes(hashes, min(SHINGLE_WORDS, max(1, len(tokens)))))


def _sketcher(trees: int):
    rng = np.random.default_rng(20240521)
    odd64 = rng.integers(1, 2**63, trees, np.uint64) | np.uint64(1)
    odd32 = rng.integers(1, 2**31, COORDINATES, np.uint32) | np.uint32(1)
    add32 = rng.integers(0, 2**32, COORDINATES, np.uint32)

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordHashes()
        for batch in batches:
            rows = []
            for key, text, text_hash in zip(batch["id"], batch["text"], batch["text_hash"]):
                s = shingle_set(text, words)
                if not len(s):
                    rows.append((key, text_hash, 0, None, None, None))
                    continue
                roots = np.array([(s * a).min() ^ a for a in odd64])
                low = s.astype(np.uint32)
                mins = np.full(COORDINATES, 2**32 - 1, np.uint32)
                for i in range(0, len(low), 2048):
                    part = low[None, i:i + 2048] * odd32[:, None] + add32[:, None]
                    np.minimum(mins, part.min(axis=1), out=mins)
                rows.append((key, text_hash, len(s), xxhash.xxh3_128_digest(s.tobytes()),
                             roots.view(np.int64), mins.astype(np.uint16).tobytes()))
            out = pd.DataFrame(rows, columns=["id", "text_hash", "n_shingles", "digest", "roots", "sketch"])
            out["id"] = out["id"].astype("Int64")
            yield out

    return sketch


def _runs(batches: Iterator[pd.DataFrame], key: str) -> Iterator[list[tuple]]:
    """The rows of each key, from batches sorted by it; the key itself is left out."""
    current, rows = None, []
    for batch in batches:
        keys = batch.pop(key)
        for k, row in zip(keys, batch.itertuples(index=False, name=None)):
            if k != current and rows:
                yield rows
                rows = []
            current = k
            rows.append(row)
    if rows:
        yield rows


def _spanning(ids: list[int], similar) -> Iterator[tuple[int, int]]:
    """Edges of a spanning forest; ``similar(i, others)`` tells which others i links to."""
    rest = np.arange(len(ids))
    while len(rest) > 1:
        stack, rest = [rest[0]], rest[1:]
        first = ids[stack[0]]
        while stack and len(rest):
            hit = similar(stack.pop(), rest)
            stack += list(rest[hit])
            for j in rest[hit]:
                yield first, ids[j]
            rest = rest[~hit]


def _edge_frames(pairs: Iterator[tuple[int, int]], size: int = 50_000) -> Iterator[pd.DataFrame]:
    rows = []
    for pair in pairs:
        rows.append(pair)
        if len(rows) == size:
            yield pd.DataFrame(rows, columns=["a", "b"])
            rows = []
    yield pd.DataFrame(rows, columns=["a", "b"], dtype="int64")


def _lookalikes(least: int):
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def pairs():
            for rows in _runs(batches, "node"):
                if len(rows) < 2:
                    continue
                m = np.frombuffer(b"".join(r[1] for r in rows), np.uint16).reshape(len(rows), -1)
                yield from _spanning([r[0] for r in rows],
                                     lambda i, rest: (m[rest] == m[i]).sum(axis=1) >= least)
        yield from _edge_frames(pairs())
    return compare


def _confirmed(percent: int):
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordHashes()

        def pairs():
            for rows in _runs(batches, "task"):
                if len(rows) < 2:
                    continue
                sets = [shingle_set(r[1], words) for r in rows]
                sizes = np.array([len(s) for s in sets])
                starts = np.concatenate([[0], np.cumsum(sizes)])
                known, flat = np.unique(np.concatenate(sets), return_inverse=True)
                mark = np.zeros(len(known), bool)

                def similar(i, rest):
                    own = flat[starts[i]:starts[i + 1]]
                    mark[own] = True
                    if len(rest) * 4 > len(sizes):
                        common = np.add.reduceat(mark[flat], starts[:-1], dtype=np.int64)[rest]
                    else:
                        common = np.array([mark[flat[starts[j]:starts[j + 1]]].sum() for j in rest])
                    mark[own] = False
                    return 100 * common >= percent * (sizes[i] + sizes[rest] - common)

                yield from _spanning([r[0] for r in rows], similar)
        yield from _edge_frames(pairs())
    return compare


def _nodes(scratch: Scratch, reps: DataFrame, node_rows: int) -> DataFrame:
    """``node, id``: the small nodes of all trees, each of two members or more."""
    small = None
    frontier = reps.select("id", F.explode("roots").alias("node"))
    for depth in range(MAX_DEPTH + 1):
        sizes = frontier.groupBy("node").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        sized = scratch.store(frontier.join(sizes, "node"))
        large = sized.where(F.col("n") > node_rows)
        done = sized.where(F.col("n") <= node_rows).select("node", "id")
        last = depth == MAX_DEPTH
        if last:
            # Members this alike can't be told apart by further tokens.  They meet in
            # parts, which differ from tree to tree, so the parts hang together.
            part = F.pmod(F.xxhash64("id", "node"), F.ceil(F.col("n") / node_rows))
            done = done.union(large.select(F.xxhash64("node", part), "id"))
        small = done if small is None else small.union(done)
        if last or large.isEmpty():
            return small
        # A node picks one coordinate of its members, and every third a second one.
        own = [F.xxhash64("node", F.lit(k)) for k in (1, 2)]
        child = [F.xxhash64("node", F.lit(k), F.expr(
            f"substring(sketch, int(pmod(xxhash64(node, {k}), {COORDINATES})) * 2 + 1, 2)"))
            for k in (1, 2)]
        frontier = scratch.store(
            large.join(reps.select("id", "sketch"), "id")
            .select("id", F.explode(F.when(F.pmod(own[0], F.lit(3)) == 0, F.array(*child))
                                    .otherwise(F.array(child[0]))).alias("node")))


def near_duplicates(docs: DataFrame, scratch: Scratch, similarity: float = SIMILARITY,
                    trees: int = TREES, node_rows: int = NODE_ROWS,
                    block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Each row's group of near duplicates.

    ``docs``: ``doc_id`` (integer) and ``text``; other columns are ignored.
    Returns, per row, ``doc_id, n_shingles, component_id, kept, text_hash``; the
    component is the smallest id that links reach, and its document is kept.
    Null and empty texts have no shingles and link with nothing.  Rows that
    repeat an id each get a row.  A row without an id takes the component of
    its exact copies and is kept only if no copy has an id.
    """
    percent = round(100 * similarity)
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    known = scratch.store(texts.withColumn("text_hash", F.xxhash64("text")).mapInPandas(
        _sketcher(trees),
        "id long, text_hash long, n_shingles long, digest binary, roots array<long>, sketch binary"))
    full = known.where("n_shingles > 0")
    classes = scratch.store(full.groupBy("digest").agg(F.min("id").alias("rep")))
    reps = scratch.store(full.join(classes.select(F.col("rep").alias("id"), "digest"),
                                   ["id", "digest"])
                         .dropDuplicates(["id"]).select("id", "n_shingles", "roots", "sketch"))

    members = (_nodes(scratch, reps, node_rows)
               .join(reps.select("id", "sketch"), "id").select("node", "id", "sketch"))
    least = int(COORDINATES * (similarity - SKETCH_SLACK))
    alike = connected_components(scratch, members.repartition("node").sortWithinPartitions("node")
                                 .mapInPandas(_lookalikes(least), "a long, b long"))
    alike = scratch.store(alike.join(reps.select("id", "n_shingles"), "id"))
    sizes = scratch.store(alike.groupBy("component").agg(
        F.ceil(F.sum("n_shingles") / block_shingles).alias("blocks")))
    alike = scratch.store(alike.join(sizes, "component").withColumn(
        "block", F.pmod(F.xxhash64("id"), F.col("blocks"))))

    def confirm(tasks: DataFrame) -> DataFrame:
        """True links inside each task (``task, id``)."""
        rows = (texts.join(broadcast_if_small(tasks), "id").dropDuplicates(["task", "id"])
                if repeats else texts.join(broadcast_if_small(tasks), "id"))
        return scratch.store(rows.select("task", "id", "text").repartition("task")
                             .sortWithinPartitions("task")
                             .mapInPandas(_confirmed(percent), "a long, b long"))

    repeats = not known.groupBy("id").count().where("count > 1").isEmpty()
    task = F.xxhash64("component", "block")
    wide = alike.where("blocks > 1")
    if wide.isEmpty():
        links = confirm(scratch.store(alike.select(task.alias("task"), "id")))
    else:
        # Groups too large for one task: every block also holds the same few hubs.
        each = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
        hubs = (wide.groupBy("component", "blocks", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(HUBS)))
                .agg(F.min("id").alias("id")).select("component", "id", each))
        links = confirm(scratch.store(alike.select("component", "id", "block").union(hubs)
                                      .select(task.alias("task"), "id").distinct()))
        # Members outside their group's main component then meet every block.
        found = connected_components(scratch, links)
        state = scratch.store(wide.join(found, "id", "left").select(
            "id", "n_shingles", wide["component"], "blocks", "block",
            F.coalesce(found["component"], "id").alias("part")))
        main = (state.groupBy("component", "part").agg(F.count(F.lit(1)).alias("n"))
                .groupBy("component").agg(F.max_by("part", F.struct("n", "part")).alias("main")))
        apart = scratch.store(state.join(main, "component").where("part <> main"))
        loads = apart.groupBy("component").agg(
            F.ceil(F.sum("n_shingles") / block_shingles).alias("loads"))
        load = F.explode(F.sequence(F.lit(0), F.col("loads") - 1)).alias("load")
        spread = (state.join(loads, "component").select("component", "id", "block", load)
                  .union(apart.join(loads, "component")
                         .select("component", "id", each,
                                 F.pmod(F.xxhash64("id", F.lit(2)), F.col("loads")))))
        links = links.union(confirm(scratch.store(
            spread.select(F.xxhash64("component", "block", "load").alias("task"), "id").distinct())))

    groups = connected_components(scratch, links)
    leaders = scratch.store(classes.join(groups.withColumnRenamed("id", "rep"), "rep", "left")
                            .select("digest", F.coalesce("component", "rep").alias("component_id")))
    linked = known.where("n_shingles > 0").join(leaders, "digest", "left")
    alone = known.where("n_shingles = 0").withColumn("component_id", F.col("id"))
    columns = [F.col("id").alias("doc_id"), "n_shingles", "component_id",
               F.coalesce(F.col("id") == F.col("component_id"), F.col("component_id").isNull())
               .alias("kept"), "text_hash"]
    return linked.select(*columns).union(alone.select(*columns))


def drop_near_duplicates(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, and equal rows once."""
    groups = scratch.store(near_duplicates(docs, scratch))
    gone = groups.where(~F.col("kept")).select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    rest = docs.join(broadcast_if_small(gone), F.col("doc_id").eqNullSafe(F.col("_id"))
                     & (F.xxhash64("text") == F.col("_hash")), "left_anti")
    repeated = groups.where("kept").groupBy("doc_id", "text_hash").count().where("count > 1")
    return rest if repeated.isEmpty() else rest.dropDuplicates(["doc_id", "text"])


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the stored documents: five words, similarity 0.75."""
    return near_duplicates(read_table(spark, data_dir, "documents"),
                           Scratch(spark, "near-text"))
