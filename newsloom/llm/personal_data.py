"""Personal data in texts: fixed formats, and identifiers found by their context.

E-mail and IP addresses, card and phone numbers are found by format.  These
seeds then teach which words stand around such data: the words before and after
form patterns, patterns and values form a graph, and scores go back and forth
between the two.  A pattern that nearly always surrounds one kind of data
vouches for values of no known format, such as a card number with a digit
missing.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.llm.common import Scratch, broadcast_if_small
from newsloom.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
# Possessive, and started only where a run starts, so that long runs take linear time.
FORMATS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# A word with a digit or @, and the digit groups that follow it.
CANDIDATE = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+(?: [^\sA-Za-z0-9]*+[0-9][^\sA-Za-z]*+(?!\S))*+"
MIN_DIGITS = 6
ROUNDS = 3
MIN_SEEDS = 3
MIN_SCORE = 0.8


def matches(text: str, pattern: str) -> Column:
    """``start, end, value, before, after`` of each match: offsets in characters, and the text between.

    Splitting by the pattern gives what lies between matches, so offsets are
    running sums of widths.  They are taken in stretches of 64 matches, as
    appending to one long array would copy it each time.
    """
    quoted = pattern.replace("\\", "\\\\").replace("'", "\\'")
    empty = "cast(array() as array<struct<start:int,end:int,value:string,before:string,after:string>>)"
    return F.expr(f"""
        transform(array(named_struct('gaps', split({text}, '{quoted}'),
                                     'hits', regexp_extract_all({text}, '{quoted}', 0))), v ->
        if(size(v.hits) = 0, {empty},
        transform(array(transform(v.hits, (h, i) -> length(v.gaps[i]) + length(h))), w ->
        flatten(transform(
            aggregate(sequence(0, (size(w) - 1) div 64),
                named_struct('at', 0, 'out', cast(array() as array<int>)),
                (s, c) -> named_struct(
                    'at', s.at + aggregate(slice(w, int(c * 64 + 1), 64), 0, (a, x) -> a + x),
                    'out', array_append(s.out, s.at)),
                s -> s.out),
            (first, c) -> aggregate(sequence(c * 64, least(c * 64 + 63, size(w) - 1)),
                named_struct('at', first, 'out', {empty}),
                (s, i) -> named_struct('at', s.at + w[i], 'out', array_append(s.out, named_struct(
                    'start', s.at + length(v.gaps[i]), 'end', s.at + w[i], 'value', v.hits[i],
                    'before', right(v.gaps[i], 80), 'after', left(v.gaps[i + 1], 80)))),
                s -> s.out))))[0]))[0]""")


def known_formats(text: str) -> Column:
    """Spans ``start, rank, end`` of data in fixed formats; ``rank`` is the place of its kind."""
    none = F.array().cast("array<struct<start:int,rank:int,end:int>>")

    def spans(rank: int, kind: str) -> Column:
        hits = F.filter(matches(text, FORMATS[kind]), lambda m: _passes(kind, m["value"]))
        found = F.transform(hits, lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"),
                                                     m["end"].alias("end")))
        return F.when(F.expr(text).rlike(FORMATS[kind]), found).otherwise(none)

    return F.concat(*[spans(rank, kind) for rank, kind in enumerate(KINDS)])


def _passes(kind: str, value: Column) -> Column:
    if kind == "email":
        return F.lit(True)
    if kind == "card":
        return F.call_function("luhn_check", F.translate(value, " -", ""))
    if kind == "phone":
        return F.length(F.regexp_replace(value, "[^0-9]", "")).between(10, 15)
    small = lambda part: F.regexp_replace(part, "^0+", "")
    return F.forall(F.split(value, r"\."), lambda p: (F.length(small(p)) < 3) | (
        (F.length(small(p)) == 3) & (small(p) <= "255")))


def contextual_spans(docs: DataFrame, scratch: Scratch, rounds: int = ROUNDS, min_seeds: int = MIN_SEEDS,
                     min_score: float = MIN_SCORE) -> DataFrame:
    """``key, more``: spans that only their context gives away, for ``docs`` (``key, text``)."""
    word = r"[\p{L}\p{N}]+"
    cells = (docs.where(F.col("text").rlike("[0-9@]"))
             .select("key", F.explode(matches("text", CANDIDATE)).alias("m")).select("key", "m.*")
             .withColumn("core", F.regexp_extract("value", r"[+(]?[\p{L}\p{N}](?:.*[\p{L}\p{N}])?", 0))
             .where(F.col("core").contains("@")
                    | (F.length(F.regexp_replace("core", "[^0-9]", "")) >= MIN_DIGITS)))
    kind = F.lit(None).cast("int")
    for rank, name in reversed(list(enumerate(KINDS))):
        hit = F.regexp_extract("core", FORMATS[name], 0)
        kind = F.when((hit != "") & _passes(name, hit), rank).otherwise(kind)
    after = F.slice(F.regexp_extract_all(F.lower("after"), F.lit(word), F.lit(0)), 1, 2)
    cells = scratch.store(cells.select(
        "key", (F.col("start") + F.expr("instr(value, core)") - 1).alias("start"), "core", kind.alias("known"),
        _last_two("before", word).alias("left"), after.alias("right")))
    # Two words before; two words after; or one on either side.
    patterns = F.array(
        F.when(F.size("left") == 2, F.concat_ws(" ", F.col("left"), F.lit("_"))),
        F.when(F.size("right") == 2, F.concat_ws(" ", F.lit("_"), F.col("right"))),
        F.when((F.size("left") > 0) & (F.size("right") > 0),
               F.concat_ws(" ", F.element_at("left", -1), F.lit("_"), F.element_at("right", 1))))
    edges = scratch.store(cells.select("core", "known", F.explode(F.array_compact(patterns)).alias("pattern"))
                          .distinct())
    # Patterns without enough seeds of one kind can't vouch for anything.
    strong = edges.where("known is not null").groupBy("pattern", F.col("known").alias("kind")) \
        .agg(F.count_distinct("core").alias("n")).where(F.col("n") >= min_seeds).select("pattern", "kind")
    edges = scratch.store(edges.join(scratch.store(strong), "pattern"))
    found = scratch.store(edges.where("known = kind").select("core", "kind", F.lit(1.0).alias("score")).distinct())
    if edges.where("known is null").isEmpty():
        rounds = 0
    for _ in range(rounds):
        trust = (edges.join(found, ["core", "kind"], "left").groupBy("pattern", "kind")
                 .agg((F.sum(F.coalesce("score", F.lit(0.0))) / (F.count(F.lit(1)) + 0.5)).alias("trust")))
        values = (edges.join(trust, ["pattern", "kind"]).groupBy("core", "kind")
                  .agg(F.max(F.when(F.col("known") == F.col("kind"), 1.0).when(F.col("known").isNull(), F.col("trust"))
                             .otherwise(0.0)).alias("score")))
        following = scratch.store(values)
        scratch.drop(found)
        found = following
    new = scratch.store(edges.where("known is null").select("core", "kind").distinct()
                        .join(found.where(F.col("score") >= min_score), ["core", "kind"])
                        .groupBy("core").agg(F.max_by("kind", F.struct("score", -F.col("kind"))).alias("kind")))
    return (cells.where("known is null").join(broadcast_if_small(new), "core").groupBy("key")
            .agg(F.collect_set(F.struct("start", F.col("kind").alias("rank"),
                                        (F.col("start") + F.length("core")).alias("end"))).alias("more")))


def _last_two(column: str, word: str) -> Column:
    """The last two words of a column, or fewer."""
    words = F.regexp_extract_all(F.lower(column), F.lit(word), F.lit(0))
    return F.filter(F.array(F.get(F.reverse(words), F.lit(1)), F.get(F.reverse(words), F.lit(0))),
                    lambda w: w.isNotNull())


def find_personal_data(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """``docs`` (``doc_id, text`` and others) plus ``base`` and ``spans``.

    Both are arrays of ``start, rank, end``, sorted: the data in fixed formats,
    and these with what the context adds.  Offsets count characters, the end
    excluded.  A null text is empty.  Columns named ``base`` or ``spans`` are
    replaced; equal rows get equal results.
    """
    key = F.xxhash64("doc_id", "text")
    more = scratch.store(contextual_spans(docs.select(key.alias("key"), "text"), scratch))
    more = more.withColumnsRenamed({"key": "_key", "more": "_more"})
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("base", "spans")]
    found = docs.select(*kept, F.array_sort(known_formats("coalesce(text, '')")).alias("base"))
    empty = F.array().cast("array<struct<start:int,rank:int,end:int>>")
    return (found.join(broadcast_if_small(more), key == F.col("_key"), "left")
            .withColumn("spans", F.array_sort(F.concat("base", F.coalesce("_more", empty)))).drop("_key", "_more"))


def mask_personal_data(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind, as in ``<email>``."""
    names = "array(" + ", ".join(f"'<{k}>'" for k in KINDS) + ")"
    masked = F.expr(f"""aggregate(spans, named_struct('at', 0, 'out', ''), (s, x) ->
        if(x.start < s.at, s, named_struct('at', x.end, 'out',
            concat(s.out, substring(text, s.at + 1, x.start - s.at), {names}[x.rank]))),
        s -> concat(s.out, substring(text, s.at + 1)))""")
    return find_personal_data(docs, scratch).select(
        *[F.when(F.size("spans") > 0, masked).otherwise(F.col("text")).alias("text") if c == "text"
          else F.col(f"`{c}`") for c in docs.columns])


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and spans of personal data in every stored document."""
    found = find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                               Scratch(spark, "personal"))
    names = "array(" + ", ".join(f"'{k}'" for k in KINDS) + ")"
    written = "array_join(transform({0}, s -> concat_ws(':', {1}[s.rank], s.start, s.end)), ',')"
    return found.select(
        F.col("doc_id").cast("long"),
        *[F.expr(f"cast(size(filter(base, s -> s.rank = {rank})) as long)").alias(f"n_{kind}")
          for rank, kind in enumerate(KINDS)],
        F.sha2(F.expr(written.format("base", names)), 256).alias("base_sha256"),
        F.expr(written.format("spans", names)).alias("spans"))
