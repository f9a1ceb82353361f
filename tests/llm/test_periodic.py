"""Periodic runs against a search of all stretches and periods (all texts are made up)."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from newsloom.llm import periodic


def _all_runs(words):
    n, runs, taken = len(words), [], set()
    for q in range(1, n // 3 + 1):
        i = q
        while i < n:
            start = i
            while i < n and words[i] == words[i - q]:
                i += 1
            place = (start - q, i - start + q)
            # A stretch found with a smaller period has that as its least one.
            if place[1] >= max(24, 3 * q) and place not in taken:
                taken.add(place)
                runs.append((*place, q))
            i += 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def _texts():
    rng = random.Random(9)
    for letters in (1, 2, 3, 8):
        for _ in range(250):
            words = []
            while len(words) < rng.choice([20, 60, 200]):
                block = [rng.randrange(letters) for _ in range(rng.choice([1, 2, 5, 8, 17, 33, 50]))]
                words += (block * rng.randrange(1, 7))[:rng.randrange(1, 200)]
            yield words


def test_runs_equal_a_search_of_all_periods():
    found = 0
    for words in _texts():
        runs = periodic.find_runs(words)
        assert runs == _all_runs(words), words
        found += len(runs)
    assert found > 500


def test_runs_of_texts_in_a_table(spark):
    verse = "row row row your boat gently down the stream"
    texts = [None, "", " \n", "word " * 20_000, "a b c " * 8 + " x\ty", f"start {' '.join([verse] * 4)} end", "one two"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    found = docs.select("doc_id", periodic.periodic_runs(F.col("text")).alias("found"))
    rows = found.select("doc_id", "found.*", periodic.summary(F.col("found.runs")).alias("best")).orderBy("doc_id").collect()
    assert [r.collapsed for r in rows] == ["", "", "", "word", "a b c  x y", f"start {verse} end", "one two"]
    assert [tuple(r.best) for r in rows] == [
        *[(0, None, None, None, None)] * 3, (1, 0, 20_000, 1, 20_000_000), (1, 0, 24, 3, 8000), (1, 1, 36, 9, 4000),
        (0, None, None, None, None)]
    assert periodic.document_runs(docs.limit(0)).count() == 0


def test_the_run_with_most_periods_is_the_first_of_equals(spark):
    row = spark.sql("""select array(named_struct('start', 0L, 'length', 25L, 'period', 8L),
        named_struct('start', 9L, 'length', 64L, 'period', 16L), named_struct('start', 30L, 'length', 32L, 'period', 8L))
        as runs""").select(periodic.summary(F.col("runs")).alias("best")).first().best
    assert tuple(row) == (3, 9, 64, 16, 4000)
