"""Text quality by compression bands.

Repetitive text compresses far better than prose of its length, and random
characters hardly at all.  How well prose compresses depends on its length, so
each length class has limits of its own.  They come from the corpus itself: the
median ratio of the class and four standard deviations to either side, both
measured so that unusual texts don't move them.  The limits hold for the whole
document and for its fixed-size chunks: a long clean text can't hide a
repetitive part.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.llm.common import WordHashes, small_batches, utf8, window_hashes
from newsloom.sources.tables import read_table

WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
CHUNK_BYTES = 4096
MAX_BAD_CHUNKS = 0.25
# Texts below this are too short to judge.
MIN_BYTES = 256
CLASSES_PER_DOUBLING = 2
DEVIATIONS = 4.0
# With fewer distinct texts a class takes these limits, which no prose comes near.
MIN_TEXTS = 50
WIDE_BAND = (1.05, 8.0)
# Ratios are counted in steps of this size.
RATIO_STEP = 0.005
SPACES = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"

RESULT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
          "n_repeat_words long, ratio double, bad_chunks double, base_failed boolean, kept boolean")


Bands = dict[int, tuple[float, float]]


def length_class(size: int) -> int:
    return math.floor(CLASSES_PER_DOUBLING * math.log2(size))


def in_band(size: int, ratio: float, bands: Bands) -> bool:
    """Whether text of ``size`` bytes may compress by ``ratio``."""
    if size < MIN_BYTES:
        return True
    low, high = bands.get(length_class(size), WIDE_BAND)
    return low <= ratio <= high


def limits(counts: dict[int, dict[float, int]]) -> Bands:
    """The lowest and highest ratio for each length class, from how many texts have each ratio."""
    def median(weighted: dict[float, int]) -> float:
        values = sorted(weighted)
        ends = np.cumsum([weighted[v] for v in values])
        return values[int(np.searchsorted(ends, ends[-1] / 2))]

    known = {k: c for k, c in counts.items() if sum(c.values()) >= MIN_TEXTS}
    middles = {k: median(c) for k, c in known.items()}
    spreads = {}
    for k, ratios in known.items():
        away: dict[float, int] = {}
        for ratio, n in ratios.items():
            away[abs(ratio - middles[k])] = away.get(abs(ratio - middles[k]), 0) + n
        spreads[k] = 1.4826 * median(away)  # the standard deviation, if ratios are normally distributed
    # Many texts from one template bring a class's own spread close to nothing.
    usual = float(np.median(list(spreads.values()))) if spreads else 0.0
    return {k: (m - DEVIATIONS * max(spreads[k], usual), m + DEVIATIONS * max(spreads[k], usual))
            for k, m in middles.items()}


def learn_bands(docs: DataFrame) -> Bands:
    """The limits that the ``text`` column of ``docs`` sets; equal texts count once."""
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        packer = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            yield pd.Series([compression_ratio(utf8(value), packer) for value in batch], dtype=float)

    size = F.octet_length("text")
    step = F.round(F.pandas_udf(measure, "double")(F.col("text")) / RATIO_STEP).cast("int").alias("step")
    kind = F.floor(CLASSES_PER_DOUBLING * F.log2(size)).cast("int").alias("class")
    # One row for each class and step: a few thousand for any corpus.
    rows = (docs.where(size >= MIN_BYTES).select(kind, step, F.xxhash64("text").alias("hash"))
            .groupBy("class", "step").agg(F.count_distinct("hash").alias("n")).collect())
    counts: dict[int, dict[float, int]] = {}
    for row in rows:
        counts.setdefault(row["class"], {})[row["step"] * RATIO_STEP] = row["n"]
    return limits(counts)


def compression_ratio(data: bytes, packer: zstandard.ZstdCompressor) -> float:
    return len(data) / len(packer.compress(data))


def repeated_words(words: np.ndarray) -> int:
    """Words inside 5-word windows that the text has twice or more."""
    windows = window_hashes(words, WINDOW_WORDS)
    if len(windows) < 2:
        return 0
    _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
    twice = np.flatnonzero(counts[which] > 1)
    edges = np.bincount(twice, minlength=len(words) + 1)[:len(words) + 1]
    edges = edges - np.bincount(twice + WINDOW_WORDS, minlength=len(words) + 1)[:len(words) + 1]
    return int(np.count_nonzero(np.cumsum(edges)))


def quality(text: Column, bands: Bands) -> Column:
    """Counts, compression ratios and verdict of a text column, as one struct.

    ``base_failed``: fewer than 10 words, or over 20 % of the words in repeated
    5-word windows.  ``kept`` also asks that the document, and three quarters of
    its chunks, lie in their bands.  The last chunk ends with the text and may
    overlap the one before.  A null text is empty and fails.
    """
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hashes, packer = WordHashes(), zstandard.ZstdCompressor(level=3)
        for batch in batches:
            rows = []
            for value in batch:
                data = utf8(value)
                words = data.split()
                lines = [x for x in data.split(b"\n") if x.strip(SPACES)]
                repeats = repeated_words(hashes.of(words))
                failed = len(words) < MIN_WORDS or 100 * repeats > MAX_REPEATED_PERCENT * len(words)
                whole = compression_ratio(data, packer)
                starts = [*range(0, len(data) - CHUNK_BYTES, CHUNK_BYTES), len(data) - CHUNK_BYTES]
                chunks = [data[i:i + CHUNK_BYTES] for i in starts if i >= 0]
                outside = [not in_band(len(c), compression_ratio(c, packer), bands) for c in chunks]
                bad = sum(outside) / max(1, len(chunks))
                rows.append((len(words), len(value or "") - len(data) + len(data.translate(None, SPACES)),
                             len(data) - len(data.translate(None, SYMBOLS)),
                             len(lines) - len(set(lines)), repeats, whole, bad, failed,
                             not failed and in_band(len(data), whole, bands) and bad <= MAX_BAD_CHUNKS))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in RESULT.split(", ")])

    return F.pandas_udf(measure, RESULT)(text)


def keep_acceptable(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``text`` is kept, judged against all of them."""
    small_batches(docs.sparkSession)
    return docs.where(quality(F.col("text"), learn_bands(docs))["kept"])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every stored document."""
    docs = read_table(spark, data_dir, "documents")
    found = quality(F.col("text"), learn_bands(docs))
    return docs.select(F.col("doc_id").cast("long"), found.alias("q")).select("doc_id", "q.*")
