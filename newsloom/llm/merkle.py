"""Merkle manifest of a table, with a witness for every row.

Each row is a leaf; the leaves of a group form a tree, and the group roots one
more tree above them.  A row's witness holds the digests that stand beside its
path, so anyone who has the row, its witness and the root can check the row
without the rest of the table.

Trees grow by appending: a new node joins the open subtrees of its own height,
and each such join completes a sibling, whose root extends the witnesses that
the leaves of the other side already have.  A task grows one aligned block of
leaves this way.  The roots of the blocks are then appended in the same manner,
block by block, until one root is left, so no task ever holds a whole tree.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from newsloom.llm.common import Scratch, broadcast_if_small, numbered

# Nodes that one task call appends; a power of two, so that blocks are whole subtrees.
BLOCK_NODES = 4096
RECORD = ("doc_id", "source", "lang", "n_chars", "text")
# Rows with a witness take about a kilobyte; more of them than this are not broadcast.
WIDE_ROWS = 50_000
LEFT, RIGHT, ALONE = "<", ">", ""


def record_digest(*values: Column) -> Column:
    """Hex SHA-256 of a record: each value as its byte count, a colon and itself; null as ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def grow(leaves: list[str], height: int = 0) -> tuple[str, list[list[str]]]:
    """The root over ``leaves`` and each leaf's witness, bottom up.

    A witness entry is a sibling's digest after the side where it stands, or
    ``ALONE`` where a node has no sibling and is hashed by itself.  The tree gets
    at least ``height`` levels above the leaves.
    """
    witnesses: list[list[str]] = [[] for _ in leaves]
    opened: list[tuple[int, str, int, int]] = []  # level, root, first leaf, end of its leaves

    def join_siblings(level: int, root: str, start: int, end: int) -> tuple[int, str, int, int]:
        while opened and opened[-1][0] == level:
            _, other, first, _ = opened.pop()
            for i in range(first, start):
                witnesses[i].append(RIGHT + root)
            for i in range(start, end):
                witnesses[i].append(LEFT + other)
            level, root, start = level + 1, _digest(other, root), first
        return level, root, start, end

    for i, leaf in enumerate(leaves):
        opened.append(join_siblings(0, leaf, i, i + 1))
    level, root, start, end = opened.pop()
    while opened or level < height:
        for i in range(start, end):
            witnesses[i].append(ALONE)
        level, root, start, end = join_siblings(level + 1, _digest(root), start, end)
    return root, witnesses


def _grow_block(block_nodes: int):
    def task(nodes: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("place")
        more = nodes["siblings"][0].as_py() > block_nodes
        root, witnesses = grow(nodes["digest"].to_pylist(), block_nodes.bit_length() - 1 if more else 0)
        return (nodes.append_column("witness", pa.array(witnesses, pa.list_(pa.string())))
                .append_column("root", pa.array([root] + [None] * (len(nodes) - 1), pa.string())))
    return task


def _grow_trees(nodes: DataFrame, scratch: Scratch, block_nodes: int) -> DataFrame:
    """``nodes`` (``tree, place, siblings, digest``) with each tree's ``root`` and their ``witness`` to it."""
    block = F.floor(F.col("place") / block_nodes)
    schema = StructType([*nodes.schema, StructField("block", LongType()),
                         StructField("witness", ArrayType(StringType())), StructField("root", StringType())])
    grown = scratch.store(nodes.withColumn("block", block).groupBy("tree", "block")
                          .applyInArrow(_grow_block(block_nodes), schema))
    roots = grown.where("root is not null").select(
        "tree", F.col("block").alias("place"), F.ceil(F.col("siblings") / block_nodes).alias("siblings"),
        F.col("root").alias("digest"))
    if not roots.where("siblings > 1").isEmpty():
        above = scratch.store(_grow_trees(roots, scratch, block_nodes).select(
            "tree", F.col("place").alias("block"), F.col("witness").alias("_more"), F.col("root").alias("_top")))
        joined = grown.drop("root").join(broadcast_if_small(above, WIDE_ROWS), ["tree", "block"])
        return joined.withColumns({"witness": F.concat("witness", "_more"), "root": F.col("_top")}).drop(
            "block", "_more", "_top")
    tops = scratch.store(roots.select("tree", F.col("digest").alias("_top")))
    return grown.drop("root", "block").join(broadcast_if_small(tops), "tree").withColumnRenamed("_top", "root")


def fold(digest: Column, witness: Column) -> Column:
    """The root that ``digest`` leads to along ``witness``; it is the tree's root only for an unchanged row."""
    def step(node: Column, entry: Column) -> Column:
        side, other = F.substring(entry, 1, 1), F.substring(entry, 2, 64)
        return F.sha2(F.when(side == LEFT, F.concat(other, node)).when(side == RIGHT, F.concat(node, other))
                      .otherwise(node), 256)
    return F.reduce(witness, digest, step)


def siblings_digest(witness: Column) -> Column:
    """Hex SHA-256 of all sibling digests of a witness, bottom up."""
    return F.sha2(F.array_join(F.transform(witness, lambda entry: F.substring(entry, 2, 64)), ""), 256)


def manifest(docs: DataFrame, scratch: Scratch, carry: tuple[str, ...] = (),
             block_nodes: int = BLOCK_NODES) -> DataFrame:
    """A Merkle tree over ``docs``, one subtree for each ``lang``, one leaf for each row.

    ``docs`` has the columns of ``RECORD``.  Returns, per row, ``doc_id, leaf,
    subroot, root, witness`` and the columns named in ``carry``; other columns are
    ignored.  Rows ascend by ``doc_id`` in their language, a null first, and by
    leaf where ids repeat.  A null language is a group of its own, before all
    others.  An empty table gives no rows.
    """
    # A prefix keeps a null language apart from every other, and before them.
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit(""))
    leaves = scratch.store(docs.select(
        tree.alias("tree"), F.col("doc_id").cast("long").alias("doc_id"),
        record_digest(*[F.col(c) for c in RECORD]).alias("digest"), *[F.col(c).alias(f"_carry_{c}") for c in carry]))
    grown = _grow_trees(numbered(leaves, scratch, ["tree"], ["doc_id", "digest"]), scratch, block_nodes)
    grown = scratch.store(grown.withColumnRenamed("root", "subroot"))
    groups = scratch.store(grown.groupBy("tree").agg(F.any_value("subroot").alias("digest")))
    above = numbered(groups.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest"), scratch,
                     ["tree"], ["group"])
    above = scratch.store(_grow_trees(above, scratch, block_nodes).select(
        F.col("group").alias("tree"), "root", F.col("witness").alias("_more")))
    return grown.join(broadcast_if_small(above, WIDE_ROWS), "tree").select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.concat("witness", "_more").alias("witness"),
        *[F.col(f"_carry_{c}").alias(c) for c in carry])


def document_manifest(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The manifest of ``docs``, each row checked against the root by the digest in its column ``claimed``."""
    rows = manifest(docs, Scratch(spark, "merkle"), carry=("claimed",))
    folded = fold(F.col("claimed"), F.col("witness"))
    return (rows.select("doc_id", "leaf", "subroot", "root", siblings_digest(F.col("witness")).alias("proof_sha256"),
                        folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
