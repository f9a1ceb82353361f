"""Feature tables: bag-of-words rows, vocabularies, hashed counts, TF-IDF, splits.

These are the tabular forms of what the classifier and the topic models
consume.  Counting is ``explode`` + ``groupBy`` (partial aggregation before
the shuffle); ranking a vocabulary splits the work by count value and term
prefix so that no single task has to sort a whole category's vocabulary.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsloom.functions.sampling import seeded_uniform

DEFAULT_NUM_FEATURES = 262144
DEFAULT_MIN_DOC_FREQ = 100
DEFAULT_VOCAB_SIZE = 262144


def term_counts(tokens: DataFrame, key: str, extra: list[str] | None = None,
                tokens_col: str = "tokens") -> DataFrame:
    """One row per ``key`` and distinct term: ``n`` occurrences of it."""
    extra = extra or []
    exploded = tokens.select(key, *extra, F.explode(tokens_col).alias("term"))
    return exploded.groupBy(key, *extra, "term").agg(F.count(F.lit(1)).alias("n"))


def vocabulary(counts: DataFrame, group: str, key: str, vocab_size: int,
               prefix_chars: int = 2) -> DataFrame:
    """Per ``group``: terms ranked by total count desc, then term; index = rank - 1.

    A term's rank is the number of terms of its group that come before it:
    those with a larger total, then those with the same total and a smaller
    term.  Both parts come from small tables of counts (per distinct total,
    and per term prefix within a total), because prefix order agrees with
    term order.  Only terms sharing a total and a ``prefix_chars`` prefix
    are sorted together, so the most common total (terms seen once, often
    most of a vocabulary) never lands in one task.
    """
    stats = (counts.groupBy(group, "term").agg(
        F.sum("n").alias("total"), F.count(F.lit(1)).alias("docs"))
        .withColumn("_prefix", F.substring("term", 1, prefix_chars)))
    per_total = stats.groupBy(group, "total").agg(F.count(F.lit(1)).alias("_terms"))
    above = Window.partitionBy(group).orderBy(F.col("total").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    total_offsets = per_total.select(
        group, "total", F.coalesce(F.sum("_terms").over(above), F.lit(0)).alias("_t_off"))
    per_prefix = stats.groupBy(group, "total", "_prefix").agg(F.count(F.lit(1)).alias("_terms"))
    before = Window.partitionBy(group, "total").orderBy("_prefix").rowsBetween(
        Window.unboundedPreceding, -1)
    prefix_offsets = per_prefix.select(
        group, "total", "_prefix", F.coalesce(F.sum("_terms").over(before), F.lit(0)).alias("_p_off"))
    within = Window.partitionBy(group, "total", "_prefix").orderBy(F.col("term").asc())
    ranked = (stats.join(total_offsets, [group, "total"])
              .join(prefix_offsets, [group, "total", "_prefix"])
              .withColumn("term_index", (F.col("_t_off") + F.col("_p_off")
                                         + F.row_number().over(within) - 1).cast("int")))
    return (ranked.where(F.col("term_index") < vocab_size)
            .select(group, "term_index", "term", "total", "docs"))


def hashed_counts(tokens: DataFrame, key: str, num_features: int,
                  tokens_col: str = "tokens") -> DataFrame:
    """One row per row of ``tokens`` and bucket hit: ``n`` tokens landing in it.

    ``key`` is unique.  The buckets are those of the classifier's feature
    vectors.  Each row's tokens are counted where they stand, so none is shuffled.
    """
    hashing = HashingTF(inputCol="_terms", outputCol="_counts", numFeatures=num_features)
    vectors = hashing.transform(tokens.select(key, F.coalesce(tokens_col, F.array()).alias("_terms")))
    hits = (vectors.select(key, F.unwrap_udt("_counts").alias("_v"))
            .select(key, F.explode(F.arrays_zip("_v.indices", "_v.values")).alias("_hit")))
    return hits.select(key, F.col("_hit.indices").alias("bucket"), F.col("_hit.values").cast("bigint").alias("n"))


def idf_table(hashed: DataFrame, key: str, n_docs: int, min_doc_freq: int) -> DataFrame:
    """``idf = ln((N+1)/(df+1))`` per bucket, 0 below the document-frequency floor."""
    df = hashed.groupBy("bucket").agg(F.count_distinct(key).alias("df"))
    idf = F.when(F.col("df") >= min_doc_freq,
                 F.log((F.lit(float(n_docs)) + 1.0) / (F.col("df") + 1.0))).otherwise(0.0)
    return df.select("bucket", idf.alias("idf"))


def tfidf(hashed: DataFrame, key: str, n_docs: int, min_doc_freq: int) -> DataFrame:
    """Hashed counts weighted by inverse document frequency.

    The IDF table has at most one row per bucket, so its size is bounded by
    the feature width, not by the corpus.
    """
    idf = idf_table(hashed, key, n_docs, min_doc_freq)
    return (hashed.join(idf, "bucket")
            .select(key, "bucket", F.col("n").cast("double").alias("tf"), "idf",
                    (F.col("n").cast("double") * F.col("idf")).alias("weight")))


def split_sides(df: DataFrame, key: str, seed: int, test_share: float = 0.2) -> DataFrame:
    """Adds ``side``: 'test' for a seeded ``test_share`` of keys, else 'train'."""
    u = seeded_uniform(seed, F.col(key))
    return df.withColumn("side", F.when(u < test_share, "test").otherwise("train"))


def _cut(counts: DataFrame, value: str, wanted: int) -> tuple:
    """The ``value`` at which the ``n`` rows of the largest values reach ``wanted``, and how many are due from it."""
    so_far = F.sum("n").over(Window.orderBy(F.col(value).desc()))
    row = counts.select(value, (F.col("n") - so_far + wanted).alias("due"), so_far.alias("sum")) \
        .where(F.col("sum") >= wanted).orderBy(F.col(value).desc()).first()
    return row[value], row["due"]


def mark_newest(rows: DataFrame, one_in: int = 5) -> DataFrame:
    """Adds boolean ``newest``: true for one row in ``one_in`` (rounded down), the last by ``created_utc``, then ``id``.

    The cut is found from counts per day, then per time in its day, so the rows
    are never sorted as a whole.
    """
    wanted = rows.count() // one_in
    if not wanted:
        return rows.withColumn("newest", F.lit(False))
    times = rows.select("id", F.unix_micros("created_utc").alias("_time"))
    times = times.withColumn("_day", F.floor(F.col("_time") / 86_400_000_000))
    day, due = _cut(times.groupBy("_day").agg(F.count(F.lit(1)).alias("n")), "_day", wanted)
    in_day = times.where(F.col("_day") == day)
    time, due = _cut(in_day.groupBy("_time").agg(F.count(F.lit(1)).alias("n")), "_time", due)
    first = in_day.where(F.col("_time") == time).orderBy(F.col("id").desc()).limit(due).agg(F.min("id")).first()[0]
    at = F.unix_micros("created_utc")
    return rows.withColumn("newest", (at > time) | ((at == time) & (F.col("id") >= first)))


def assign_folds(df: DataFrame, key: str, seed: int, folds: int = 5) -> DataFrame:
    """Adds an int ``fold`` in [0, folds), a seeded function of the key alone."""
    u = seeded_uniform(seed, F.col(key), salt=":fold")
    return df.withColumn("fold", F.floor(u * folds).cast("int"))


def split_tolerance(n: int, share: float = 0.2) -> float:
    """Allowed deviation of an observed split share from ``share`` for ``n`` rows."""
    return 4 * math.sqrt(share * (1 - share) / max(n, 1))
