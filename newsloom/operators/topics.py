"""Per-category topic models: vocabulary, online LDA, mixtures, top terms.

Each news category gets its own vocabulary (terms ranked by corpus count,
ties by term, built with DataFrame aggregations) and its own latent
Dirichlet allocation model fitted on that category's cleaned titles.  Topic
ids only mean something within their category, so every key here is
``(category, topic)``.

Fitting is made repeatable: rows are range-partitioned and sorted by id
before the fit, so the same seed, rows and partition count give the same
model.  Only model-sized data (a vocabulary, a topic-term matrix) is ever
brought to the driver.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, IntegerType, StringType, StructField,
                               StructType)


# Topic counts served per category; other categories get no model.
DEFAULT_TOPIC_COUNTS = {"Business": 3, "Sci/Tech": 4, "Sports": 4, "World": 3}
DEFAULT_MAX_ITER = 100
DEFAULT_SEED = 2

# Documents per partition when fitting; small categories fit in one partition.
DOCS_PER_PARTITION = 100_000


def dominant_topic(mixture: Column) -> Column:
    """Zero-based index of the first largest weight; nulls skipped, NaN largest.

    A null, empty or all-null mixture gives null.
    """
    top = F.array_max(mixture)
    return (F.array_position(mixture, top) - 1).cast("int")


def scored_topic(mixture: Column) -> Column:
    """The dominant topic of a scored mixture; an all-zero mixture has none."""
    return F.when(F.array_max(mixture) > 0, dominant_topic(mixture))


def category_slug(category: str) -> str:
    return "".join(c if c.isalnum() else "_" for c in category)


@dataclass
class TopicModel:
    """One category's vocabulary, count vectoriser and LDA model."""

    category: str
    k: int
    n_docs: int
    vectorizer: CountVectorizerModel
    lda: LocalLDAModel

    @property
    def vocab_size(self) -> int:
        return len(self.vectorizer.vocabulary)

    def score(self, rows: DataFrame, tokens_col: str = "tokens") -> DataFrame:
        """Adds ``mixture`` (float array of length k) and ``topic``."""
        vec = self.vectorizer.copy().setInputCol(tokens_col).setOutputCol("_counts")
        lda = self.lda.copy().setFeaturesCol("_counts").setTopicDistributionCol("_dist")
        out = lda.transform(vec.transform(rows))
        return (out.withColumn("mixture", vector_to_array("_dist", "float32"))
                .withColumn("topic", scored_topic(F.col("mixture")))
                .drop("_counts", "_dist"))

    def top_terms(self, n: int = 10) -> list[tuple[int, list[str], list[float]]]:
        """Per topic: the ``n`` heaviest terms and their normalised weights.

        Ties go to the smaller term index (the ranking is a stable sort).
        """
        vocab = self.vectorizer.vocabulary
        rows = self.lda.describeTopics(maxTermsPerTopic=n).collect()
        return [(int(r["topic"]), [vocab[i] for i in r["termIndices"]],
                 [float(w) for w in r["termWeights"]]) for r in rows]

    def save(self, spark: SparkSession, path: str) -> None:
        self.vectorizer.write().overwrite().save(f"{path}/vectorizer")
        self.lda.write().overwrite().save(f"{path}/lda")
        spark.createDataFrame([(self.category, self.k, self.n_docs)],
                              "category string, k int, n_docs long") \
            .write.mode("overwrite").parquet(f"{path}/meta")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TopicModel":
        meta = spark.read.parquet(f"{path}/meta").first()
        return cls(meta["category"], int(meta["k"]), int(meta["n_docs"]),
                   CountVectorizerModel.load(f"{path}/vectorizer"),
                   LocalLDAModel.load(f"{path}/lda"))


def vocabulary_list(vocab: DataFrame, category: str) -> list[str]:
    """A category's terms in ``term_index`` order (model-sized, collected)."""
    rows = (vocab.where(F.col("category") == category)
            .select("term_index", "term").orderBy("term_index").collect())
    return [r["term"] for r in rows]


@dataclass
class FittingDocuments:
    """One category's term counts in fitting order, ready for models of any topic count."""

    category: str
    n_docs: int
    vectorizer: CountVectorizerModel
    features: DataFrame

    @classmethod
    def prepare(cls, rows: DataFrame, category: str, vocab: list[str]) -> "FittingDocuments":
        """Store the term counts of ``rows`` (``id``, ``tokens``), in ``id`` order."""
        vectorizer = CountVectorizerModel.from_vocabulary(vocab, inputCol="tokens",
                                                          outputCol="features")
        docs = rows.select("id", "tokens").checkpoint(eager=True)
        n_docs = docs.count()
        parts = max(1, -(-n_docs // DOCS_PER_PARTITION))
        ordered = (vectorizer.transform(docs.repartitionByRange(parts, "id")
                                        .sortWithinPartitions("id"))
                   .select("features").checkpoint(eager=True))
        return cls(category, n_docs, vectorizer, ordered)

    def fit(self, k: int, max_iter: int = DEFAULT_MAX_ITER, seed: int = DEFAULT_SEED) -> TopicModel:
        lda = LDA(k=k, maxIter=max_iter, seed=seed, optimizer="online", featuresCol="features")
        return TopicModel(self.category, k, self.n_docs, self.vectorizer, lda.fit(self.features))


def fit_topic_model(rows: DataFrame, category: str, vocab: list[str], k: int,
                    max_iter: int = DEFAULT_MAX_ITER, seed: int = DEFAULT_SEED) -> TopicModel:
    """Fit LDA on ``rows`` (``id``, ``tokens``) of one category."""
    return FittingDocuments.prepare(rows, category, vocab).fit(k, max_iter, seed)


def fit_models(tokens: DataFrame, vocab: DataFrame, topic_counts: dict[str, int],
               max_iter: int = DEFAULT_MAX_ITER, seed: int = DEFAULT_SEED,
               parallelism: int = 4) -> dict[str, TopicModel]:
    """One model per category of ``topic_counts``; fits run concurrently."""

    def one(item):
        category, k = item
        rows = tokens.where(F.col("category") == category)
        return category, fit_topic_model(rows, category, vocabulary_list(vocab, category), k,
                                         max_iter, seed)

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return dict(pool.map(one, sorted(topic_counts.items())))


def score_by_category(rows: DataFrame, models: dict[str, TopicModel],
                      keep: list[str], category_col: str = "category",
                      fallback: str | None = None) -> DataFrame:
    """Scores each row with its category's model.

    Rows of a category without a model drop, unless ``fallback`` names a
    modelled category: then that model scores them and they keep their own
    category.  Rows with a null category always drop.
    """
    if fallback is not None and fallback not in models:
        raise ValueError(f"fallback category {fallback!r} has no topic model")
    parts = []
    for category, model in sorted(models.items()):
        subset = rows.where(F.col(category_col) == category)
        if category == fallback:
            subset = rows.where(F.col(category_col).isNotNull()
                                & ~F.col(category_col).isin(list(models))).unionByName(subset)
        parts.append(model.score(subset).select(*keep, "mixture", "topic"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TOP_TERMS_SCHEMA = StructType([
    StructField("category", StringType(), False),
    StructField("topic", IntegerType(), False),
    StructField("terms", ArrayType(StringType()), False),
    StructField("weights", ArrayType(DoubleType()), False),
    StructField("label", StringType(), False),
])


def top_terms_table(spark: SparkSession, models: dict[str, TopicModel], n: int = 10
                    ) -> DataFrame:
    rows = []
    for category, model in sorted(models.items()):
        for topic, terms, weights in model.top_terms(n):
            rows.append((category, topic, terms, weights, ", ".join(terms)))
    return spark.createDataFrame(rows, TOP_TERMS_SCHEMA)
