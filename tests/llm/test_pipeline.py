"""All pipeline stages in a row, on made-up documents and on odd rows."""

from __future__ import annotations

import random

import corpus_pipeline
from newsloom.llm.common import Scratch

DOCS = "doc_id long, text string, lang string, source string, n_chars int"


def _stages(spark, docs):
    scratch, results = Scratch(spark, "test"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = scratch.store(stage(spark, docs, "unused"))
    return results


def test_each_stage_takes_effect(spark):
    rng = random.Random(3)
    words = ["".join(rng.choice("etaoinshrdlu") for _ in range(rng.randrange(2, 9))) for _ in range(2000)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    notice = "This notice stands below several of the texts, word for word."
    texts = [prose(200) + "\n" + prose(60) for _ in range(30)]
    texts[1] += f"\n{notice}"
    texts[2] += f"\n{notice}"
    texts.append(texts[3].replace(words[0], words[1]) + " more")  # 30: a near copy of 3
    texts[4] += " write to someone@example.org today"
    texts += ["too short", " ".join([prose(6)] * 40), "", None]
    docs = spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in enumerate(texts)], DOCS)
    found = _stages(spark, docs)
    rows = {name: {r.doc_id: r for r in df.collect()} for name, df in found.items()}
    assert all(found[name].dtypes == docs.dtypes for name in list(found)[:-1])
    assert set(rows["quality"]) == set(range(31))
    assert notice in rows["lines"][1].text and notice not in rows["lines"][2].text
    assert set(rows["near_duplicates"]) == set(range(30))
    masked = rows["personal_data"][4]
    assert masked.text == texts[4].replace("someone@example.org", "<email>") and masked.n_chars == len(masked.text)
    assert set(rows["packing"]) == set(range(30))


def test_odd_rows_pass_through(spark):
    long = " ".join(str(i * i) for i in range(9000))
    odd = [(1, None), (2, ""), (3, " \n\t"), (4, long), (4, long), (None, long + " x"), (5, "é" * 50_000)]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in odd], DOCS)
    # A row without an id is compared with exact copies only.
    assert {r.doc_id for r in _stages(spark, docs)["packing"].collect()} == {4, None}
    assert _stages(spark, docs.limit(0))["packing"].count() == 0
