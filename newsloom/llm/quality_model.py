"""Text quality scores from a linear model on naive Bayes features.

A text is the set of its word and word-shape n-grams, hashed to a fixed width.
Each indicator is scaled by its log-count ratio between good and bad texts,
counted over all labelled rows, and a linear hinge-loss model is fitted on the
scaled indicators by dual coordinate descent.  Shapes ("Aa,", "A!", "a|", "="
for a repeated word) carry over to words never seen in training.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.llm.common import Remembered, Scratch, broadcast_if_small, lowest, utf8, window_hashes
from newsloom.sources.tables import read_table

WIDTH = 1 << 18
# The hinge-loss fit takes this many labelled rows at most, chosen by a hash of the id.
FIT_ROWS = 20_000
THRESHOLD = 0.3
_CLASSES = bytes(65 if 65 <= b <= 90 else 97 if b >= 128 or 97 <= b <= 122 else 48 if 48 <= b <= 57 else b
                 for b in range(256))
_RUN = re.compile(rb"(.)\1+", re.S)


def _word(word: bytes) -> tuple[int, int]:
    shape = _RUN.sub(rb"\1", word.translate(_CLASSES))[:12]
    return xxhash.xxh3_64_intdigest(word.lower()), xxhash.xxh3_64_intdigest(shape, 1)


_SAME = xxhash.xxh3_64_intdigest(b"=", 1)


def features(text: str | None, known: Remembered, width: int = WIDTH) -> np.ndarray:
    """Sorted distinct feature numbers of a text; none for an empty one."""
    tokens = utf8(text).split()
    if not tokens:
        return np.empty(0, np.uint32)
    words, shapes = np.array(list(map(known.__getitem__, tokens)), np.uint64).T
    shapes = np.where(np.append(False, words[1:] == words[:-1]), np.uint64(_SAME), shapes)
    grams = [words, *(window_hashes(shapes, n) + np.uint64(n) for n in (1, 2, 3))]
    return np.unique(np.concatenate(grams) % np.uint64(width)).astype(np.uint32)


@dataclass
class QualityModel:
    """``weights`` per feature, and the line that turns a margin into log-odds."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float
    norms: np.ndarray

    def score(self, found: np.ndarray) -> float:
        length = np.sqrt(1 + self.norms[found].sum())
        margin = (self.bias + self.weights[found].sum()) / length
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30))))


def fit_hinge(rows: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray, cost: float = 1.0,
              passes: int = 15, seed: int = 7) -> np.ndarray:
    """Weights (the last is the bias) by dual coordinate descent on unit-length rows."""
    weights, dual = np.zeros(len(ratios) + 1), np.zeros(len(rows))
    sides = np.where(labels > 0, 1.0, -1.0)
    scaled = []
    for row in rows:
        values = np.append(ratios[row], 1.0)
        scaled.append((np.append(row, len(ratios)).astype(np.int64), values / np.linalg.norm(values)))
    rng = np.random.default_rng(seed)
    for _ in range(passes):
        for i in rng.permutation(len(rows)):
            at, values = scaled[i]
            new = min(cost, max(0.0, dual[i] + 1 - sides[i] * (weights[at] @ values)))
            if new != dual[i]:
                weights[at] += (new - dual[i]) * sides[i] * values
                dual[i] = new
    return weights


def fit_line(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve from margin to label, lightly smoothed."""
    good, bad = (labels > 0).sum(), (labels <= 0).sum()
    target = np.where(labels > 0, (good + 1) / (good + 2), 1 / (bad + 2))
    x, line = np.stack([margins, np.ones(len(margins))], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2)
        line -= np.linalg.solve(hessian, x.T @ (p - target))
        line = np.clip(line, -50, 50)
    return float(line[0]), float(line[1])


def train(docs: DataFrame, labels: DataFrame, scratch: Scratch, fit_rows: int = FIT_ROWS,
          width: int = WIDTH) -> QualityModel:
    """A model from ``docs`` (``doc_id, text``) and ``labels`` (``doc_id, quality`` 0 or 1).

    An id with several labels takes the lowest.  Without labels of both kinds
    every text gets the same score.
    """
    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = Remembered(_word)
        for batch in batches:
            batch["found"] = [features(t, known, width).tobytes() for t in batch.pop("text")]
            yield batch

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((2, width), np.int64)
        for batch in batches:
            for quality, found in zip(batch["quality"], batch["found"]):
                counts[quality, np.frombuffer(found, np.uint32)] += 1
        used = np.flatnonzero(counts.any(axis=0))
        yield pd.DataFrame({"feature": used, "bad": counts[0, used], "good": counts[1, used]})

    marked = (labels.where("doc_id is not null and quality is not null")
              .groupBy("doc_id").agg(F.min(F.col("quality").cast("int")).alias("quality")))
    rows = scratch.store(
        docs.select("doc_id", "text").join(broadcast_if_small(scratch.store(marked)), "doc_id")
        .select("doc_id", "quality", "text")
        .mapInPandas(extract, "doc_id long, quality int, found binary"))
    # One row per feature at most: bounded by the width.
    counts = (rows.select("quality", "found").mapInPandas(count, "feature long, bad long, good long")
              .groupBy("feature").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).toPandas())
    bad, good = np.ones(width), np.ones(width)
    bad[counts["feature"]] += counts["bad"]
    good[counts["feature"]] += counts["good"]
    ratios = np.log(good / good.sum()) - np.log(bad / bad.sum())
    sample = lowest(rows, F.xxhash64("doc_id"), fit_rows).toPandas()
    quality = sample["quality"].to_numpy()
    norms = ratios ** 2
    if len(set(quality)) < 2:
        rate = float(quality.mean()) if len(quality) else 0.5
        return QualityModel(np.zeros(width), 0.0, 0.0, float(np.log((rate + .01) / (1.01 - rate))), norms)
    found = [np.frombuffer(f, np.uint32) for f in sample["found"]]
    # Every fifth row is left out of a first fit, to learn what its margins mean.
    apart = np.arange(len(found)) % 5 == 0
    rest = np.flatnonzero(~apart)
    first = fit_hinge([found[i] for i in rest], quality[rest], ratios)
    model = QualityModel(first[:-1] * ratios, first[-1], 1.0, 0.0, norms)
    margins = np.array([(model.bias + model.weights[found[i]].sum()) / np.sqrt(1 + norms[found[i]].sum())
                        for i in np.flatnonzero(apart)])
    model.slope, model.offset = fit_line(margins, quality[apart])
    final = fit_hinge(found, quality, ratios)
    model.weights, model.bias = final[:-1] * ratios, final[-1]
    return model


def score_documents(docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, score, predicted`` for every row; null and empty texts get the bias' score."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, fitted = Remembered(_word), shared.value
        for batch in batches:
            scores = np.array([fitted.score(features(t, known, len(fitted.weights))) for t in batch["text"]])
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "score": scores,
                                "predicted": (scores >= threshold).astype(np.int32)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        apply, "doc_id long, score double, predicted int")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all stored documents; a fifth of the ids is never trained on."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    model = train(docs, labels, Scratch(spark, "quality"))
    return score_documents(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
