"""The manifest against a plain recomputation of whole trees (all rows are made up)."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from newsloom.llm import merkle
from newsloom.llm.common import Scratch

DOCS = "doc_id long, source string, lang string, n_chars int, text string, tree int, place string, root string"


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def _tree(nodes):
    """The root, and the digests beside each node's path, level by level."""
    beside, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        pairs = [nodes[i:i + 2] for i in range(0, len(nodes), 2)]
        for i, spot in enumerate(at):
            beside[i] += [d for j, d in enumerate(pairs[spot // 2]) if j != spot % 2]
        nodes, at = [_hash(*p) for p in pairs], [spot // 2 for spot in at]
    return nodes[0], beside


def _expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append(row)
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = []
    for lang in order:
        members = sorted(((-1 if r[0] is None else r[0]), _leaf(r)) for r in groups[lang])
        trees.append((members, *_tree([leaf for _, leaf in members])))
    root, above = _tree([subroot for _, subroot, _ in trees])
    return sorted((i, leaf, subroot, root, _hash(*path, *more)) for (members, subroot, beside), more in zip(trees, above)
                  for (i, leaf), path in zip(members, beside))


@pytest.fixture(scope="module")
def rows():
    sizes = {"en": 37, "de": 16, "fr": 1, None: 5, "é": 3, "": 2}
    rows = [(len(str(lang)) * 100 + i, "site" if i % 3 else None, lang, i, f"text {i} ü") for lang, n in sizes.items()
            for i in range(n)]
    return rows + [(None, None, "en", None, None), (7, "a", "en", 1, ""), (7, "a", "en", 1, ""), (7, "b", "en", 1, "")]


@pytest.mark.parametrize("block", [2, 4, 16, 4096])
def test_manifest_equals_plain_trees(spark, rows, block):
    docs = spark.createDataFrame([(*r, 1, "x", "y") for r in rows], DOCS).repartition(5)
    found = merkle.manifest(docs, Scratch(spark, "test"), carry=("place",), block_nodes=block).select(
        F.coalesce("doc_id", F.lit(-1)), "leaf", "subroot", "root", merkle.siblings_digest(F.col("witness")), "place",
        merkle.fold(F.col("leaf"), F.col("witness"))).collect()
    assert sorted(tuple(r)[:5] for r in found) == _expected(rows)
    assert all(r.root == r[6] and r.place == "x" for r in found)


def test_only_changed_rows_fail(spark, rows):
    docs = spark.createDataFrame([(*r, 1, "x", "y") for r in rows], DOCS)
    claimed = merkle.record_digest(*[F.col(c) if c != "text" else F.when(F.col("doc_id") % 2 == 0, F.col("text"))
                                     .otherwise(F.concat("text", F.lit("!"))) for c in merkle.RECORD])
    found = merkle.document_manifest(spark, docs.withColumn("claimed", claimed)).where("doc_id is not null").collect()
    assert len(found) == len(rows) - 1 and all(r.verified == (r.doc_id % 2 == 0) for r in found)


def test_one_row_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a", "en", 4, "text", 1, "x", "y")], DOCS)
    row = merkle.manifest(docs, Scratch(spark, "test")).first()
    assert row.leaf == row.subroot == row.root == _leaf((1, "a", "en", 4, "text")) and row.witness == []
    assert merkle.manifest(docs.limit(0), Scratch(spark, "test")).count() == 0
