"""Classifier jobs: train and save, score users' posts, holdout report, tuning."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DoubleType, IntegerType, StructField,
                               StructType)

from newsloom.operators import classifier as clf
from newsloom.operators.cleaning import TextCleaner
from newsloom.operators.corpus import label_index
from newsloom.operators.evaluation import category_drift, class_ratios
from newsloom.operators.features import split_sides
from newsloom.operators.users import latest_history
from newsloom.plans.text import labeled_tokens
from newsloom.session import Workspace, even_partitions, spread_for_cpu
from newsloom.sources.tables import read_table

SERVED = clf.ClassifierSettings()


def classifier_name(settings: clf.ClassifierSettings) -> str:
    return f"models/classifier/{settings.tag()}"


def save_classifier(ws: Workspace, model: clf.CategoryClassifier, name: str) -> None:
    """Store ``model`` as the new current version of ``name``."""
    folder = ws.next_version(name)
    model.save(folder)
    ws.mark(folder)


def served_classifier(spark: SparkSession, data_dir: str,
                      settings: clf.ClassifierSettings = SERVED) -> clf.CategoryClassifier:
    """The saved classifier for ``settings``, fitted on all labelled rows if absent."""
    ws = Workspace(spark, data_dir)
    if not ws.exists(classifier_name(settings)):
        save_classifier(ws, clf.fit_classifier(labeled_tokens(spark, data_dir), settings), classifier_name(settings))
    return clf.CategoryClassifier.load(spark, ws.current(classifier_name(settings)))


def classifier_version(spark: SparkSession, data_dir: str, settings: clf.ClassifierSettings = SERVED) -> str:
    """Names the saved classifier; a new fit has another name."""
    served_classifier(spark, data_dir, settings)
    return Workspace(spark, data_dir).current(classifier_name(settings)).rsplit("/", 1)[1]


def train_category_classifier(spark: SparkSession, data_dir: str,
                              num_features: int = SERVED.num_features,
                              min_doc_freq: int = SERVED.min_doc_freq) -> DataFrame:
    """Fit the served classifier on every labelled row, save it, return its labels."""
    settings = clf.ClassifierSettings(num_features=num_features, min_doc_freq=min_doc_freq)
    ws = Workspace(spark, data_dir)
    model = clf.fit_classifier(labeled_tokens(spark, data_dir), settings)
    save_classifier(ws, model, classifier_name(settings))
    return served_classifier(spark, data_dir, settings).labels.select("category", "label", "n")


def user_history_tokens(spark: SparkSession, data_dir: str, n: int = 100,
                        history: DataFrame | None = None) -> DataFrame:
    """Users' recent submissions (or the given ``history`` rows) with their titles cleaned once."""
    # Cleaning and scoring are CPU-heavy per row, so rows are dealt over every core first.
    if history is None:
        submissions = read_table(spark, data_dir, "user_submissions")
        history = latest_history(submissions, n).repartition(even_partitions(submissions))
    else:
        history = spread_for_cpu(history.checkpoint(eager=True))
    keyed = history.withColumn("_row", F.concat_ws("\u0000", "user_name", "post_id"))
    cleaner = TextCleaner.from_tables(spark, data_dir)
    return cleaner.clean(keyed, "title", "tokens", key="_row").drop("_row")


def predict_user_categories(spark: SparkSession, data_dir: str,
                            settings: clf.ClassifierSettings = SERVED,
                            history: DataFrame | None = None) -> DataFrame:
    """History rows with tokens plus the predicted ``category`` and ``label``."""
    model = served_classifier(spark, data_dir, settings)
    return model.predict(user_history_tokens(spark, data_dir, history=history))


def classify(spark: SparkSession, data_dir: str, texts: DataFrame | list[str],
             settings: clf.ClassifierSettings = SERVED) -> DataFrame:
    """``id, text, category`` for a caller's texts: a table with ``id`` and ``text``, or sentences.

    Uses the saved classifier, fitting it only if there is none.  A null or
    empty text has no tokens and still gets a category.
    """
    if isinstance(texts, list):
        texts = spark.createDataFrame(list(enumerate(texts)), "id bigint, text string")
    # Equal texts are cleaned and scored once, and ids may repeat.
    keyed = texts.select("id", "text", F.sha2(F.coalesce("text", F.lit("")), 256).alias("_key"))
    distinct = spread_for_cpu(keyed.groupBy("_key").agg(F.any_value(F.coalesce("text", F.lit(""))).alias("_text"))
                              .checkpoint(eager=True))
    tokens = TextCleaner.from_tables(spark, data_dir).clean(distinct, "_text", "tokens", key="_key")
    scored = served_classifier(spark, data_dir, settings).predict(tokens).select("_key", "category")
    return keyed.join(scored, "_key").select("id", "text", "category")


def classify_texts(spark: SparkSession, data_dir: str, num_features: int = SERVED.num_features,
                   min_doc_freq: int = SERVED.min_doc_freq) -> DataFrame:
    """Every catalogue title classified by the saved model, whatever category it is stored under."""
    posts = read_table(spark, data_dir, "posts").select("id", F.col("descriptions").alias("text"))
    return classify(spark, data_dir, posts,
                    clf.ClassifierSettings(num_features=num_features, min_doc_freq=min_doc_freq))


def predict_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's recent submissions classified into a news category."""
    return predict_user_categories(spark, data_dir).select(
        "user_name", "post_id", "category", "label")


def classifier_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, the served model's share of users' recent posts against
    the labelled corpus share, and its agreement with tracked-feed categories."""
    scored = predict_user_categories(spark, data_dir).select("community", "category").checkpoint(eager=True)
    return category_drift(read_table(spark, data_dir, "labeled_news"), scored,
                          read_table(spark, data_dir, "feeds"))


def _split(spark: SparkSession, data_dir: str, seed: int) -> DataFrame:
    return split_sides(labeled_tokens(spark, data_dir), "tag_id", seed)


HOLDOUT_SCHEMA = ["category", "support", "tp", "fp", "fn", "tn", "accuracy", "recall",
                  "specificity", "precision", "npv", "prevalence", "detection_rate",
                  "detection_prevalence", "balanced_accuracy"]


def holdout_report(model: clf.CategoryClassifier, test: DataFrame) -> DataFrame:
    """Per-class counts and ratios on ``test``, plus an overall accuracy row."""
    preds = model.predict(test.select("tag_id", F.col("category").alias("actual"), "tokens"))
    preds = preds.select("actual", F.col("category").alias("predicted")).checkpoint(eager=True)
    n = preds.count()
    act = preds.groupBy(F.col("actual").alias("category")).agg(
        F.count(F.lit(1)).alias("support"),
        F.sum((F.col("actual") == F.col("predicted")).cast("long")).alias("_tp"))
    pred = preds.groupBy(F.col("predicted").alias("category")).agg(
        F.count(F.lit(1)).alias("_pred"))
    classes = model.labels.select("category")
    counts = (classes.join(act, "category", "left").join(pred, "category", "left")
              .select("category",
                      F.coalesce("support", F.lit(0)).cast("bigint").alias("support"),
                      F.coalesce("_tp", F.lit(0)).alias("_tp"),
                      F.coalesce("_pred", F.lit(0)).alias("_pred")))
    per_class = counts.select(
        "category", "support", F.col("_tp").cast("bigint").alias("tp"),
        (F.col("_pred") - F.col("_tp")).cast("bigint").alias("fp"),
        (F.col("support") - F.col("_tp")).cast("bigint").alias("fn"),
        (F.lit(n) - F.col("support") - F.col("_pred") + F.col("_tp")).cast("bigint").alias("tn"))
    per_class = class_ratios(per_class).withColumn("accuracy", F.lit(None).cast("double"))
    overall = preds.agg(
        F.count(F.lit(1)).alias("support"),
        F.avg((F.col("actual") == F.col("predicted")).cast("double")).alias("accuracy"))
    overall = overall.select(F.lit(None).cast("string").alias("category"),
                             F.col("support").cast("bigint").alias("support"),
                             *[F.lit(None).cast("bigint").alias(c) for c in ("tp", "fp", "fn", "tn")],
                             "accuracy",
                             *[F.lit(None).cast("double").alias(c) for c in HOLDOUT_SCHEMA[7:]])
    return per_class.select(*HOLDOUT_SCHEMA).unionByName(overall.select(*HOLDOUT_SCHEMA))


def evaluate_classifier_holdout(spark: SparkSession, data_dir: str,
                                num_features: int = SERVED.num_features,
                                min_doc_freq: int = SERVED.min_doc_freq,
                                seed: int = 3) -> DataFrame:
    """Fit the served settings on the seeded 80% and report on the held-out 20%."""
    settings = clf.ClassifierSettings(num_features=num_features, min_doc_freq=min_doc_freq)
    sides = _split(spark, data_dir, seed)
    train = sides.where(F.col("side") == "train")
    test = sides.where(F.col("side") == "test")
    model = clf.fit_classifier(train, settings)
    return holdout_report(model, test)


GRID_SCHEMA = StructType([
    StructField("reg_param", DoubleType(), False),
    StructField("elastic_net_param", DoubleType(), False),
    StructField("cv_accuracy", DoubleType(), True),
    StructField("is_best", BooleanType(), False),
])


def classifier_grid_search(spark: SparkSession, data_dir: str,
                           min_doc_freq: int = SERVED.min_doc_freq,
                           seed: int = 2) -> DataFrame:
    """Five-fold CV accuracy of each regularisation grid point on the train side.

    The best point is refitted on the whole train side and saved.
    """
    ws = Workspace(spark, data_dir)
    train = _split(spark, data_dir, seed).where(F.col("side") == "train")
    results, _ = clf.cross_validate(train, SERVED, (min_doc_freq,), fold_seed=seed)
    (mdf, reg, en), _score = clf.best_point(results)
    best = clf.fit_classifier(train, clf.with_settings(SERVED, mdf, reg, en))
    save_classifier(ws, best, f"models/grid_best/mdf{min_doc_freq}-seed{seed}")
    rows = [(float(k[1]), float(k[2]), float(s), k == (mdf, reg, en)) for k, s in results]
    return spark.createDataFrame(rows, GRID_SCHEMA)


SWEEP_SCHEMA = StructType([
    StructField("min_doc_freq", IntegerType(), False),
    StructField("reg_param", DoubleType(), False),
    StructField("elastic_net_param", DoubleType(), False),
    StructField("cv_accuracy", DoubleType(), True),
    StructField("test_accuracy", DoubleType(), True),
    StructField("is_best", BooleanType(), False),
])


def min_doc_freq_sweep(spark: SparkSession, data_dir: str,
                       candidates: tuple[int, ...] = clf.MIN_DOC_FREQ_CANDIDATES,
                       seed: int = 2) -> DataFrame:
    """For each document-frequency floor: CV-tuned best point and its test accuracy.

    One cross-validation covers every (floor, reg, elastic net) point; the
    floor is always fitted on training folds only.  Selection uses the CV
    score; the test side is only reported.
    """
    sides = _split(spark, data_dir, seed)
    train = sides.where(F.col("side") == "train")
    test = sides.where(F.col("side") == "test").select(
        "tag_id", F.col("category").alias("actual"), "tokens").checkpoint(eager=True)
    results, _ = clf.cross_validate(train, SERVED, tuple(candidates), fold_seed=seed)
    best = {mdf: clf.best_point([kv for kv in results if kv[0][0] == mdf]) for mdf in candidates}
    # Floors that keep the same buckets on the train side and share a best
    # point give the same model, so each distinct model is fitted once.
    labels = label_index(train)
    hashed = clf.hashing_stage(SERVED).transform(
        clf.attach_labels(train.select("category", "tokens"), labels)).select("tf", "label")
    doc_freq, n_docs = clf.document_frequencies(clf.sized_for_training(hashed), SERVED)
    group_of = {mdf: group for group in clf.active_groups(doc_freq, n_docs, tuple(candidates)) for mdf in group}
    model_of = {mdf: (group_of[mdf], *best[mdf][0][1:]) for mdf in candidates}

    def test_accuracy(key: tuple) -> float:
        (mdf, *_), reg, en = key
        return clf.accuracy(clf.fit_classifier(train, clf.with_settings(SERVED, mdf, reg, en)).predict(test))

    distinct = list(dict.fromkeys(model_of.values()))
    with ThreadPoolExecutor(max_workers=4) as pool:
        accuracy_of = dict(zip(distinct, pool.map(test_accuracy, distinct)))
    rows = [[int(mdf), *map(float, model_of[mdf][1:]), float(best[mdf][1]), accuracy_of[model_of[mdf]]]
            for mdf in candidates]
    rows.sort(key=lambda r: r[0])
    best_mdf = min(rows, key=lambda r: (-r[3], r[0]))[0]
    return spark.createDataFrame([tuple(r) + (r[0] == best_mdf,) for r in rows], SWEEP_SCHEMA)
