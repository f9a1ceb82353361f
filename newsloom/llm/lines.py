"""Repeated lines across documents, found by a segment-partition edit join.

Two lines are the same if they are equal or one character edit apart.  A line
is split into two segments (one more than the edits allowed), so of any such
pair at least one segment is intact: the head of both lines, or their tail.
Distinct lines meet in buckets keyed by line length and intact segment; a
line also probes the buckets of lines one character shorter.  A crowded bucket
is never paired out.  The segment that may hold the edit is split again, up to
eight ways, until its lines differ in one character at most.  Candidates are
confirmed with a banded bit-parallel edit distance.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.llm.common import Scratch, broadcast_if_small, connected_components
from newsloom.sources.tables import read_table

MIN_CHARS = 20
PARTS = 8


def edit_distance_within(a: str, b: str, most: int) -> Column:
    """Edit distance of columns ``a`` and ``b``, or ``most + 1`` if it is larger.

    A band of ``2 * most + 1`` diagonals is kept as bits of two longs (where
    the distance rises and falls down the band), and each character of ``b``
    moves it one step with a few word operations.
    """
    width = 2 * most + 1
    full = (1 << width) - 1
    hits = " | ".join(f"if(get(p.a, i + {k - most}) = get(p.b, i), {1 << k}L, 0L)"
                      for k in range(width))
    step = f"""
        transform(array(named_struct('s', s, 'x', {hits})), v ->
        transform(array(named_struct('s', v.s, 'd',
            ((((v.x & v.s.vp) + v.s.vp) ^ v.s.vp) | v.x | v.s.vn) & {full}L)), v ->
        transform(array(named_struct('s', v.s, 'd', v.d,
            'hp', (v.s.vn | ~(v.d | v.s.vp)) & {full}L, 'hn', v.d & v.s.vp)), v ->
        named_struct(
            'vp', (v.hn | ~(shiftright(v.d, 1) | v.hp)) & {full}L,
            'vn', shiftright(v.d, 1) & v.hp,
            'e', v.s.e + if(i < size(p.a) - {most}, 1 - int(shiftright(v.d, {2 * most}) & 1L),
                 int(shiftright(v.hp, size(p.a) - 1 - i + {most}) & 1L)
                 - int(shiftright(v.hn, size(p.a) - 1 - i + {most}) & 1L))))[0])[0])[0]"""
    start = f"named_struct('vp', {full & ~((1 << most) - 1)}L, 'vn', 0L, 'e', {most})"
    walk = f"aggregate(sequence(0, size(p.b) - 1), {start}, (s, i) -> {step}, s -> s.e)"
    return F.expr(f"""
        case when abs(length({a}) - length({b})) > {most} then {most + 1}
             when least(length({a}), length({b})) <= {most} then least({most + 1}, levenshtein({a}, {b}))
             else least({most + 1}, transform(array(named_struct('a', split({a}, ''), 'b', split({b}, ''))),
                                              p -> {walk})[0]) end""")


def _key(text: str, ref: str, lo: str, hi: str) -> Column:
    """The bucket of a line whose edit lies in ``[lo, hi)`` of a line of length ``ref``."""
    return F.expr(f"xxhash64({ref}, {lo}, {hi}, substring({text}, 1, {lo}),"
                  f" if({ref} > {hi}, substring({text}, ({hi}) - ({ref})), ''))")


def _close_pairs(scratch: Scratch, lines: DataFrame, buckets: DataFrame) -> DataFrame:
    """``a, b``: line pairs that may be one edit apart, from ``bucket, own, line, ref, lo, hi``.

    ``own`` is 1 for lines of the bucket's length and 0 for longer ones.
    """
    pairs = []
    while True:
        groups = scratch.store(
            buckets.groupBy("bucket").agg(
                F.count(F.lit(1)).alias("n"), F.sum("own").alias("owns"),
                F.min("line").alias("a"), F.max("line").alias("b"),
                F.min(F.when(F.col("own") == 1, F.col("line"))).alias("first"))
            .where("n > 1 and owns > 0"))
        pairs.append(groups.where("n = 2").select("a", "b"))
        crowded = groups.where("n > 2")
        if crowded.isEmpty():
            return reduce(DataFrame.union, pairs).distinct()
        members = scratch.store(buckets.join(crowded.select("bucket", "first"), "bucket"))
        # All lines of one length that differ in one place link to the first of them.
        # With no place left to differ there is one such line, and the longer ones link to it.
        pairs.append(members.where("line <> first and (hi = lo or (hi = lo + 1 and own = 1))")
                     .select(F.col("first").alias("a"), F.col("line").alias("b")))
        split = F.expr(f"""
            case when hi = lo + 1 then array(named_struct('lo', lo, 'hi', lo), named_struct('lo', hi, 'hi', hi))
                 else transform(sequence(0, least({PARTS}, hi - lo) - 1), k -> named_struct(
                     'lo', lo + int(k * (hi - lo) / least({PARTS}, hi - lo)),
                     'hi', lo + int((k + 1) * (hi - lo) / least({PARTS}, hi - lo)))) end""")
        buckets = scratch.store(
            members.where("hi > lo").join(lines, "line")
            .select("line", "text", "own", "ref", F.inline(split))
            .select(_key("text", "ref", "lo", "hi").alias("bucket"), "own", "line", "ref", "lo", "hi"))


def drop_repeated_lines(docs: DataFrame, scratch: Scratch, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` without the lines that an earlier document, or an earlier line, already has.

    Lines of ``min_chars`` characters or more count as repeated if they are
    equal or one edit apart; the first of a group, by ``doc_id`` and position,
    stays.  A document that has half or more of its text, and of the other's, in
    common with one earlier document is a copy of that rather than a text with
    boilerplate.  It is left whole, for the removal of near-duplicate documents
    to decide, and so is one of which every line stands in one earlier document.

    Returns the columns of ``docs`` with the new ``text``, and ``n_lines``,
    ``n_repeated`` and ``n_dropped``.  Null texts stay null.  Rows without a
    ``doc_id`` are left as they are and repeat nothing.  Equal rows get equal
    results.
    """
    source = docs.select("doc_id", "text", F.xxhash64("text").alias("body"), F.length("text").alias("size"))
    spread = (source.where("doc_id is not null and text is not null")
              .select("doc_id", "body", "size", F.posexplode(F.split("text", "\n")).alias("pos", "text"))
              .withColumn("chars", F.length("text")).where(F.col("chars") >= min_chars)
              .withColumn("line", F.xxhash64("text", "chars")))
    half, shorter = "int(chars / 2)", "int((chars - 1) / 2)"
    keys = [_key("text", "chars", "0", half).alias("own_tail"),
            _key("text", "chars", half, "chars").alias("own_head"),
            _key("text", "chars - 1", "0", shorter).alias("long_tail"),
            _key("text", "chars - 1", shorter, "chars - 1").alias("long_head")]
    seen = scratch.store(spread.select("doc_id", "body", "pos", "size", "chars", "line", *keys))
    names = ["own_tail", "own_head", "long_tail", "long_head"]
    distinct = scratch.store(seen.groupBy("line").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "body", "pos", "size")).alias("first"),
        F.any_value("chars").alias("chars"), *[F.any_value(k).alias(k) for k in names]))
    buckets = distinct.select("line", F.expr(f"""inline(array(
        named_struct('bucket', own_tail, 'own', 1, 'ref', chars, 'lo', 0, 'hi', {half}),
        named_struct('bucket', own_head, 'own', 1, 'ref', chars, 'lo', {half}, 'hi', chars),
        named_struct('bucket', long_tail, 'own', 0, 'ref', chars - 1, 'lo', 0, 'hi', {shorter}),
        named_struct('bucket', long_head, 'own', 0, 'ref', chars - 1, 'lo', {shorter}, 'hi', chars - 1)))"""))
    shared = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.sum("own").alias("owns")) \
        .where("n > 1 and owns > 0").select("bucket")
    buckets = scratch.store(buckets.join(shared, "bucket", "left_semi"))
    wanted = scratch.store(buckets.select("line").distinct())
    texts = scratch.store(spread.select("line", "text").join(broadcast_if_small(wanted), "line")
                          .groupBy("line").agg(F.any_value("text").alias("text")))
    pairs = _close_pairs(scratch, texts, buckets)
    links = (pairs.join(texts.select(F.col("line").alias("a"), F.col("text").alias("ta")), "a")
             .join(texts.select(F.col("line").alias("b"), F.col("text").alias("tb")), "b")
             .where(edit_distance_within("ta", "tb", 1) <= 1).select("a", "b"))
    groups = connected_components(scratch, links).withColumnRenamed("id", "line")
    owners = scratch.store(distinct.join(groups, "line", "left")
                           .where("n > 1 or component is not null")
                           .select("line", "n", "first", F.coalesce("component", "line").alias("group")))
    firsts = owners.groupBy("group").agg(F.min("first").alias("kept"))
    repeated = scratch.store(owners.join(firsts, "group").select("line", "kept"))
    # By the document that has the lines first: is this one a copy of that, or does it lie whole in it?
    again = scratch.store(
        seen.join(broadcast_if_small(repeated), "line")
        .where("struct(doc_id, body, pos, size) <> kept")
        .groupBy("doc_id", "body", "size", F.struct("kept.doc_id", "kept.body", "kept.size").alias("source"))
        .agg(F.collect_set(F.struct("pos", "chars")).alias("lines"))
        .withColumn("shared", F.expr("aggregate(lines.chars, 0L, (total, n) -> total + n)"))
        .withColumn("copied", F.expr("""source <> struct(doc_id, body, size) and 2 * shared >= size
            and (2 * shared >= source.size or shared + size(lines) - 1 = size)"""))
        .groupBy("doc_id", "body").agg(F.flatten(F.collect_list("lines.pos")).alias("_lines"),
                                       F.max("copied").alias("_copied")))
    few = again.agg(F.coalesce(F.sum(F.size("_lines")), F.lit(0))).first()[0] <= 1_000_000
    again = again.withColumnsRenamed({"doc_id": "_doc", "body": "_body"})
    joined = docs.join(F.broadcast(again) if few else again,
                       (F.col("doc_id") == F.col("_doc")) & (F.xxhash64("text") == F.col("_body")), "left")
    copy = F.col("_copied")
    cleaned = F.expr("""transform(array(split(text, '\n')), p -> array_join(transform(
        array_except(sequence(0, size(p) - 1), _lines), i -> get(p, i)), '\n'))[0]""")
    found = F.coalesce(F.size("_lines"), F.lit(0))
    return joined.select(
        *[F.when(F.col("_lines").isNull() | copy, F.col("text")).otherwise(cleaned).alias("text")
          if c == "text" else F.col(f"`{c}`") for c in docs.columns
          if c not in ("n_lines", "n_repeated", "n_dropped")],
        F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"),
        found.alias("n_repeated"),
        F.when(F.coalesce(copy, F.lit(True)), 0).otherwise(found).alias("n_dropped"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored document without lines that repeat within one edit."""
    return drop_repeated_lines(read_table(spark, data_dir, "documents"), Scratch(spark, "lines"))
