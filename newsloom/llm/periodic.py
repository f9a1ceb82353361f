"""Periodic runs of words: stretches that repeat one block three times or more.

A stretch has period ``q`` when words ``q`` apart are equal, which is a
diagonal of matches at lag ``q``.  The text is read once, word by word: the
nearest earlier occurrence of what ends there tells the lag, which makes that
diagonal one word longer or ends it.  A diagonal that ends long enough is a run,
and is reported at once.

Single words recur too often for that, so occurrences are those of windows.  In
a run of period ``q`` the nearest earlier occurrence of any window of at least
``q`` words lies exactly ``q`` back, and such a window fits the matches of a run.
Windows of 16, 32, 64 ... words therefore find every run once, with its least
period, and each word has one active diagonal for each window length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.llm.common import utf8

MIN_WORDS = 24
MIN_PERIODS = 3
# In the shortest runs at least this many words match the word one period before.
FIRST_WINDOW = 16

RESULT = "runs array<struct<start:long,length:long,period:long>>, collapsed string"


def _ended_diagonals(names: list[int], width: int) -> Iterator[tuple[int, int, int]]:
    """``start, length, lag`` of every diagonal, from the names of all windows of ``width`` words."""
    seen: dict[int, int] = {}
    lag = matched = 0
    for i, name in enumerate(names):
        back = i - seen.get(name, i)
        seen[name] = i
        if back == lag:
            matched += 1
            continue
        if lag:
            yield i - matched - lag, matched - 1 + width + lag, lag
        lag, matched = back, 1
    if lag:
        yield len(names) - matched - lag, matched - 1 + width + lag, lag


def find_runs(words: list) -> list[tuple[int, int, int]]:
    """``start, length, period`` of every run, by start, then period.

    A run has its least period ``q``, at least ``max(24, 3 * q)`` words, and no
    neighbouring word that continues the period.
    """
    known: dict = {}
    names = np.array([known.setdefault(w, len(known)) for w in words], np.int64)
    runs, width = [], 1
    # Periods over half a window belong to it, so longer windows end where no run can hold them.
    while len(words) >= MIN_WORDS and (width < FIRST_WINDOW or MIN_PERIODS * (width + 1) <= len(words)):
        # Two windows are equal when both their halves are: equal windows get one name.
        pairs = names[:-width] * len(words) + names[width:]
        distinct, names = np.unique(pairs, return_inverse=True)
        width *= 2
        if len(distinct) == len(pairs):
            break
        if width >= FIRST_WINDOW:
            least = 0 if width == FIRST_WINDOW else width // 2
            runs += [run for run in _ended_diagonals(names.tolist(), width)
                     if least < run[2] <= width and run[1] >= max(MIN_WORDS, MIN_PERIODS * run[2])]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse(words: list, runs: list[tuple[int, int, int]]) -> list:
    """``words`` without those that repeat the first period of a run."""
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return [words[i] for i in np.flatnonzero(keep)]


def periodic_runs(text: Column) -> Column:
    """A struct of the text's ``runs`` and its ``collapsed`` words, joined by single spaces.

    Words are stretches without ASCII white space.  Null, empty and short texts
    have no runs; a null text collapses to an empty one.
    """
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            runs, texts = [], []
            for value in batch:
                words = utf8(value).split()
                found = find_runs(words)
                runs.append([{"start": s, "length": n, "period": q} for s, n, q in found])
                texts.append(b" ".join(collapse(words, found) if found else words).decode())
            yield pd.DataFrame({"runs": runs, "collapsed": texts})

    return F.pandas_udf(search, RESULT)(text)


def summary(runs: Column) -> Column:
    """A struct of the number of runs and the run that holds the most periods.

    Ties go to the first run, then to the shorter period.  ``exponent_milli`` is
    the number of periods in thousandths.  Without runs all but the number is null.
    """
    def better(best: Column, run: Column) -> Column:
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    empty = F.lit(None).cast("struct<start:long,length:long,period:long>")
    most = F.reduce(runs, empty, better)
    return F.struct(F.size(runs).cast("long").alias("n_runs"), most["start"].alias("start"),
                    most["length"].alias("length"), most["period"].alias("period"),
                    F.floor(1000 * most["length"] / most["period"]).alias("exponent_milli"))


def document_runs(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id, text``), its longest run and digests of all runs and of the collapsed text."""
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), periodic_runs(F.col("text")).alias("found"))
    lines = F.transform("found.runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (found.withColumns({"best": summary(F.col("found.runs"))})
            .select("doc_id", "best.*", F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                    F.sha2("found.collapsed", 256).alias("collapsed_sha256")))
