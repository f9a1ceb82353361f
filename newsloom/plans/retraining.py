"""Would the category classifier gain from learning on the catalogue's own posts?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.operators import classifier as clf
from newsloom.operators.catalogue import dedupe_posts
from newsloom.operators.corpus import label_index
from newsloom.operators.features import mark_newest
from newsloom.plans.classifier import SERVED, save_classifier, served_classifier
from newsloom.plans.text import catalogue_tokens, labeled_tokens
from newsloom.session import Workspace
from newsloom.sources.tables import read_table


def retrained_name(settings: clf.ClassifierSettings) -> str:
    return f"models/retrained/{settings.tag()}"


def live_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, category, tokens, newest``: distinct posts of the labelled categories; the newest fifth is for testing."""
    posts = dedupe_posts(read_table(spark, data_dir, "posts").select("id", "category", "post_id", "created_utc"))
    known = label_index(labeled_tokens(spark, data_dir)).select("category")
    rows = mark_newest(posts.join(known, "category", "left_semi").checkpoint(eager=True))
    return rows.select("id", "category", "newest").join(catalogue_tokens(spark, data_dir).select("id", "tokens"), "id")


def retrain_with_live_posts(spark: SparkSession, data_dir: str, num_features: int = SERVED.num_features,
                            min_doc_freq: int = SERVED.min_doc_freq) -> DataFrame:
    """Accuracy on the newest posts, per category and in total, of the served model and of one that also learnt from posts.

    The retrained model learns from the labelled corpus and all but the newest
    fifth of the posts.  It is saved beside the served one, which stays in place.
    """
    settings = clf.ClassifierSettings(num_features=num_features, min_doc_freq=min_doc_freq)
    examples = live_examples(spark, data_dir).checkpoint(eager=True)
    learnt = labeled_tokens(spark, data_dir).select("category", "tokens").unionByName(
        examples.where(~F.col("newest")).select("category", "tokens"))
    retrained = clf.fit_classifier(learnt, settings)
    save_classifier(Workspace(spark, data_dir), retrained, retrained_name(settings))

    test = examples.where("newest").select(F.col("category").alias("actual"), "tokens")
    scored = served_classifier(spark, data_dir, settings).predict(test).withColumnRenamed("category", "_served")
    scored = retrained.predict(scored).select(
        F.col("actual").alias("category"), F.lit(True).alias("newest"),
        F.coalesce(F.col("_served") == F.col("actual"), F.lit(False)).cast("double").alias("served"),
        F.coalesce(F.col("category") == F.col("actual"), F.lit(False)).cast("double").alias("retrained"))
    trained = examples.where(~F.col("newest")).select("category", "newest", F.lit(None).cast("double").alias("served"),
                                                      F.lit(None).cast("double").alias("retrained"))
    return (trained.unionByName(scored).rollup("category")
            .agg(F.count_if(~F.col("newest")).alias("n_train"), F.count_if("newest").alias("n_test"),
                 F.avg("served").alias("served_accuracy"), F.avg("retrained").alias("retrained_accuracy"))
            .withColumn("better", F.col("retrained_accuracy") > F.col("served_accuracy")))
