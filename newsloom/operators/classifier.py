"""The news-category classifier: hashed TF-IDF features + multinomial logistic regression.

Features are Spark ML's ``HashingTF`` (MurmurHash3 buckets) and ``IDF`` with a
document-frequency floor; the model is ``LogisticRegression`` on standardised
features.  Class indices come from an explicit label table (most frequent
category first, ties by name), which is saved beside the model and used to
decode predictions, so names stay right however unbalanced the classes are.

Tuning cross-validates with a seeded fold column, so the folds are a
function of the row key and the seed alone, and fits run concurrently.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, IDFModel, VectorSlicer
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.operators.corpus import label_index
from newsloom.operators.features import (DEFAULT_MIN_DOC_FREQ, DEFAULT_NUM_FEATURES,
                                         assign_folds)

REG_GRID = (0.01, 0.1, 1.0)
ELASTIC_NET_GRID = (0.0, 0.5, 1.0)
MIN_DOC_FREQ_CANDIDATES = (100, 500, 1000, 2500, 5000, 7500, 10000, 15000, 20000)


@dataclass(frozen=True)
class ClassifierSettings:
    num_features: int = DEFAULT_NUM_FEATURES
    min_doc_freq: int = DEFAULT_MIN_DOC_FREQ
    reg_param: float = 0.1
    elastic_net_param: float = 0.1
    max_iter: int = 100

    def tag(self) -> str:
        return (f"nf{self.num_features}-mdf{self.min_doc_freq}-reg{self.reg_param}"
                f"-en{self.elastic_net_param}-it{self.max_iter}")


def hashing_stage(settings: ClassifierSettings) -> HashingTF:
    return HashingTF(inputCol="tokens", outputCol="tf", numFeatures=settings.num_features)


def idf_stage(settings: ClassifierSettings) -> IDF:
    return IDF(inputCol="tf", outputCol="features", minDocFreq=settings.min_doc_freq)


def lr_stage(settings: ClassifierSettings) -> LogisticRegression:
    return LogisticRegression(featuresCol="features", labelCol="label",
                              maxIter=settings.max_iter, regParam=settings.reg_param,
                              elasticNetParam=settings.elastic_net_param,
                              standardization=True, family="multinomial")


# Training rows per partition, at least and at most.  Every optimiser iteration
# ships one dense gradient (features x classes) per partition, so small corpora
# train in one partition and larger ones on every core.
LEAST_ROWS_PER_PARTITION = 10_000
ROWS_PER_PARTITION = 200_000


def training_partitions(n_rows: int, cores: int) -> int:
    """One partition per core, unless they would hold too few or too many rows."""
    return max(1, min(cores, n_rows // LEAST_ROWS_PER_PARTITION), -(-n_rows // ROWS_PER_PARTITION))


def sized_for_training(df: DataFrame, n_rows: int | None = None) -> DataFrame:
    """``df`` (of ``n_rows``, if known) materialised, in as many partitions as suit its rows and the cores.

    Each optimiser step waits for the largest partition, so they get equal numbers of rows.
    """
    if n_rows is None:
        df = df.checkpoint(eager=True)
        n_rows = df.count()
    parts = training_partitions(n_rows, df.sparkSession.sparkContext.defaultParallelism)
    return df.repartition(parts).checkpoint(eager=True) if parts > 1 else df.checkpoint(eager=True).coalesce(1)


def attach_labels(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Adds a double ``label`` from the label table (rows of unknown classes drop).

    The few labels go to the rows: dealt by category, most rows would meet in a few tasks.
    """
    return rows.join(F.broadcast(labels.select("category", F.col("label").cast("double").alias("label"))),
                     "category")


@dataclass
class CategoryClassifier:
    """A fitted pipeline with the label table that decodes its predictions."""

    model: PipelineModel
    labels: DataFrame

    def predict(self, rows: DataFrame) -> DataFrame:
        """Adds ``label`` (int) and ``category`` (its name) to rows with ``tokens``."""
        scored = self.model.transform(rows.drop("label", "category"))
        names = self.labels.select(F.col("label").alias("_pred"),
                                   F.col("category").alias("category"))
        out = (scored.withColumn("_pred", F.col("prediction").cast("int"))
               .join(names, "_pred", "left"))
        return out.withColumn("label", F.col("_pred")).drop(
            "_pred", "tf", "features", "active", "rawPrediction", "probability", "prediction")

    def save(self, path: str) -> None:
        self.model.write().overwrite().save(f"{path}/model")
        self.labels.write.mode("overwrite").parquet(f"{path}/labels")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CategoryClassifier":
        return cls(PipelineModel.load(f"{path}/model"), spark.read.parquet(f"{path}/labels"))


def active_slicer(idf_model: IDFModel) -> VectorSlicer:
    """Keeps only buckets whose IDF weight is non-zero.

    Below the frequency floor (or in every document) a bucket's weight is 0,
    so its standardised column is constant and its coefficient stays 0.
    Dropping those columns gives the same model with a far smaller
    coefficient matrix to ship each optimiser iteration.
    """
    weights = idf_model.idf.toArray()
    active = [int(i) for i in np.flatnonzero(weights)] or [0]
    return VectorSlicer(inputCol="features", outputCol="active", indices=active)


def least_emptying_penalty(features: DataFrame) -> float:
    """The L1 penalty from which on every coefficient of the best model is 0.

    With all coefficients 0, class ``k`` has its share ``p_k`` of the rows as its
    probability everywhere.  The loss then changes with the coefficient of
    standardised column ``j`` by ``p_k * (mean_j - mean_j of class k) / std_j``.
    The loss is convex, so no coefficient leaves 0 if the penalty is larger than all of these.
    """
    whole = features.select(Summarizer.metrics("count", "mean", "std").summary(F.col("active")).alias("s")).first()["s"]
    mean, std = whole["mean"].toArray(), whole["std"].toArray()
    varying = std > 0
    classes = features.groupBy("label").agg(
        Summarizer.metrics("count", "mean").summary(F.col("active")).alias("s")).collect()
    slopes = [r["s"]["count"] / whole["count"] * np.abs(mean - r["s"]["mean"].toArray())[varying] / std[varying]
              for r in classes]
    return max((float(s.max()) for s in slopes if s.size), default=0.0)


def fit_on_hashed(hashed: DataFrame, settings: ClassifierSettings,
                  lr_settings: list[ClassifierSettings] | None = None):
    """Fits IDF on ``hashed`` (``tf``, ``label``), then one LR per entry of
    ``lr_settings`` (default: ``settings`` itself).  Returns the feature stages
    and the fitted LR models.

    The optimiser starts from coefficients of 0 and the class shares.  Where the
    penalty keeps it there, it would search for a better step in vain, over all
    rows each time, so it is not sent to search.
    """
    idf_model = idf_stage(settings).fit(hashed)
    slicer = active_slicer(idf_model)
    features = slicer.transform(idf_model.transform(hashed)).select("active", "label")
    features = sized_for_training(features, idf_model.numDocs)
    emptying = least_emptying_penalty(features) if lr_settings else np.inf
    models = []
    for s in (lr_settings or [settings]):
        stays = s.reg_param * s.elastic_net_param > emptying
        models.append(lr_stage(replace(s, max_iter=0) if stays else s).setFeaturesCol("active").fit(features))
    return idf_model, slicer, models


def fit_classifier(rows: DataFrame, settings: ClassifierSettings = ClassifierSettings()
                   ) -> CategoryClassifier:
    """Fit on every row of ``rows`` (``category``, ``tokens``), repeats included."""
    labels = label_index(rows).checkpoint(eager=True)
    hashing = hashing_stage(settings)
    hashed = hashing.transform(attach_labels(rows.select("category", "tokens"), labels))
    hashed = hashed.select("tf", "label").checkpoint(eager=True)
    idf_model, slicer, (lr_model,) = fit_on_hashed(hashed, settings)
    return CategoryClassifier(PipelineModel(stages=[hashing, idf_model, slicer, lr_model]),
                              labels)


def accuracy(predicted: DataFrame, actual: str = "actual") -> float:
    row = predicted.agg(F.avg((F.col(actual) == F.col("category")).cast("double"))
                        .alias("a")).first()
    return float(row["a"]) if row["a"] is not None else float("nan")


def active_groups(doc_freq: np.ndarray, n_docs: int, floors: tuple[int, ...]
                  ) -> list[tuple[int, ...]]:
    """Floors grouped by the set of buckets they keep active.

    A bucket is active when its document frequency reaches the floor and its
    weight ``ln((N+1)/(df+1))`` is not 0 (df < N).  Floors with the same
    active set give identical features, so their models are fitted once.
    """
    groups: dict[tuple, list[int]] = {}
    usable = (doc_freq > 0) & (doc_freq < n_docs)
    for floor in floors:
        active = tuple(np.flatnonzero(usable & (doc_freq >= floor)).tolist())
        groups.setdefault(active, []).append(floor)
    return [tuple(v) for v in groups.values()]


def document_frequencies(hashed: DataFrame, settings: ClassifierSettings):
    model = IDF(inputCol="tf", outputCol="features", minDocFreq=0).fit(hashed)
    return np.asarray(model.docFreq), int(model.numDocs)


def _group_scores(train: DataFrame, valid: DataFrame, fold: int,
                  settings: ClassifierSettings, floors: tuple[int, ...]):
    grid = [replace(settings, min_doc_freq=floors[0], reg_param=r, elastic_net_param=e)
            for r in REG_GRID for e in ELASTIC_NET_GRID]
    idf_model, slicer, models = fit_on_hashed(train, grid[0], grid)
    valid_features = slicer.transform(idf_model.transform(valid)).checkpoint(eager=True)
    out = []
    for s, m in zip(grid, models):
        acc = (m.transform(valid_features)
               .agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("a"))
               .first()["a"])
        for floor in floors:
            out.append(((floor, s.reg_param, s.elastic_net_param), fold,
                        float(acc) if acc is not None else 0.0))
    return out


def cross_validate(train: DataFrame, settings: ClassifierSettings,
                   min_doc_freqs: tuple[int, ...], fold_seed: int, folds: int = 5,
                   parallelism: int = 8):
    """Mean held-out-fold accuracy of every grid point; IDF is fitted per fold.

    ``train`` has ``tag_id``, ``category``, ``tokens``.  Folds are a seeded
    function of ``tag_id``.  Per fold, floors that keep the same buckets
    share one set of fits; each (fold, floor group) fits the floor on the
    training folds and then every regularisation point.  Tasks run
    concurrently as separate Spark jobs.  Returns the list of
    ``((min_doc_freq, reg, en), cv_accuracy)`` and the labels used.
    """
    labels = label_index(train).checkpoint(eager=True)
    hashed = hashing_stage(settings).transform(
        assign_folds(attach_labels(train.select("tag_id", "category", "tokens"), labels),
                     "tag_id", fold_seed, folds))
    hashed = sized_for_training(hashed.select("tf", "label", "fold"))
    splits = [(f, hashed.where(F.col("fold") != f).select("tf", "label"),
               hashed.where(F.col("fold") == f).select("tf", "label")) for f in range(folds)]

    def groups_of(split):
        fold, fold_train, _ = split
        doc_freq, n_docs = document_frequencies(fold_train, settings)
        return [(fold, g) for g in active_groups(doc_freq, n_docs, tuple(min_doc_freqs))]

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        tasks = [t for part in pool.map(groups_of, splits) for t in part]
        parts = list(pool.map(
            lambda t: _group_scores(splits[t[0]][1], splits[t[0]][2], t[0], settings, t[1]),
            tasks))
    sums: dict[tuple, float] = {}
    for part in parts:
        for key, _fold, acc in part:
            sums[key] = sums.get(key, 0.0) + acc
    keys = [(m, r, e) for m in min_doc_freqs for r in REG_GRID for e in ELASTIC_NET_GRID]
    return [(k, sums[k] / folds) for k in keys], labels


def best_point(results):
    """Highest score; ties to the smaller key tuple (floor, reg, elastic net)."""
    return min(results, key=lambda kv: (-kv[1], kv[0]))


def with_settings(settings: ClassifierSettings, mdf: int, reg: float, en: float
                  ) -> ClassifierSettings:
    return replace(settings, min_doc_freq=mdf, reg_param=reg, elastic_net_param=en)
