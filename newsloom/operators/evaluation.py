"""Classifier evaluation: accuracy, confusion matrix, one-vs-rest counts, ratios.

All of it is computed from a table of scorings ``(group, actual, predicted)``
with aggregations only: one pass gives the confusion cells, and every
per-class count is derived from the cells and the class totals, never from
one count action per class.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_scorings(log: DataFrame) -> DataFrame:
    """One scoring per ``(tag_id, model_version)``: the latest, then highest pred_id.

    Scorings with a null actual or predicted value are dropped afterwards.
    """
    w = Window.partitionBy("tag_id", "model_version").orderBy(
        F.col("scored_at").desc(), F.col("pred_id").desc())
    return (log.withColumn("_rn", F.row_number().over(w))
            .where((F.col("_rn") == 1) & F.col("actual").isNotNull()
                   & F.col("predicted").isNotNull())
            .select("model_version", "tag_id", "actual", "predicted"))


def accuracy_by(scorings: DataFrame, group: str) -> DataFrame:
    return (scorings.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((F.col("actual") == F.col("predicted")).cast("long")).alias("correct"))
        .withColumn("accuracy", F.col("correct") / F.col("n")))


def _classes(scorings: DataFrame, group: str) -> DataFrame:
    return (scorings.select(group, F.col("actual").alias("category"))
            .union(scorings.select(group, F.col("predicted").alias("category")))
            .distinct())


def confusion_cells(scorings: DataFrame, group: str) -> DataFrame:
    """Every (actual, predicted) pair of a group's classes, zero cells included.

    A group's classes are few (the label set), so the class-by-class grid is
    small; observed counts are joined onto it.
    """
    cells = scorings.groupBy(group, "actual", "predicted").agg(F.count(F.lit(1)).alias("n"))
    classes = _classes(scorings, group)
    grid = (classes.withColumnRenamed("category", "actual")
            .join(classes.withColumnRenamed("category", "predicted"), group))
    return (grid.join(cells, [group, "actual", "predicted"], "left")
            .select(group, "actual", "predicted",
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def one_vs_rest(scorings: DataFrame, group: str) -> DataFrame:
    """tp, fp, fn and tn per group and class from class totals and the diagonal."""
    total = scorings.groupBy(group).agg(F.count(F.lit(1)).alias("_total"))
    act = (scorings.groupBy(group, F.col("actual").alias("category"))
           .agg(F.count(F.lit(1)).alias("_act"),
                F.sum((F.col("actual") == F.col("predicted")).cast("long")).alias("tp")))
    pred = (scorings.groupBy(group, F.col("predicted").alias("category"))
            .agg(F.count(F.lit(1)).alias("_pred")))
    joined = (_classes(scorings, group)
              .join(act, [group, "category"], "left")
              .join(pred, [group, "category"], "left")
              .join(total, group))
    tp = F.coalesce("tp", F.lit(0))
    act_n = F.coalesce("_act", F.lit(0))
    pred_n = F.coalesce("_pred", F.lit(0))
    return joined.select(
        group, "category",
        tp.cast("bigint").alias("tp"),
        (pred_n - tp).cast("bigint").alias("fp"),
        (act_n - tp).cast("bigint").alias("fn"),
        (F.col("_total") - act_n - pred_n + tp).cast("bigint").alias("tn"))


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def class_ratios(counts: DataFrame) -> DataFrame:
    """Adds the eight per-class ratios; a zero denominator gives null."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    recall = _ratio(tp, tp + fn)
    specificity = _ratio(tn, tn + fp)
    return counts.select(
        "*",
        recall.alias("recall"),
        specificity.alias("specificity"),
        _ratio(tp, tp + fp).alias("precision"),
        _ratio(tn, tn + fn).alias("npv"),
        _ratio(tp + fn, n).alias("prevalence"),
        _ratio(tp, n).alias("detection_rate"),
        _ratio(tp + fp, n).alias("detection_prevalence"),
        ((recall + specificity) / F.lit(2.0)).alias("balanced_accuracy"),
    )


RATIO_COLUMNS = ["recall", "specificity", "precision", "npv", "prevalence",
                 "detection_rate", "detection_prevalence", "balanced_accuracy"]


def category_drift(corpus: DataFrame, predictions: DataFrame, feeds: DataFrame) -> DataFrame:
    """Per category, live predictions against the training corpus.

    ``corpus``: labelled rows with ``category`` (null categories ignored).
    ``predictions``: scored live posts with the predicted ``category`` and the
    ``community`` they were submitted to.  ``feeds``: the registry, whose
    ``feed -> category`` gives a live label to posts in tracked feeds.

    Columns: ``corpus_rows``/``corpus_share``, ``predicted_posts``/
    ``predicted_share``, ``share_gap`` (predicted minus corpus share),
    ``tracked_posts`` (live posts in a tracked feed of the category) and
    ``tracked_agreement`` (the share of those predicted as the category; null
    when none).  A large gap or a low agreement means live posts have moved
    away from the corpus the model learnt from.  All counts are partial
    aggregates per category; only the per-category rows meet in the totals.
    """
    corpus_counts = (corpus.where(F.col("category").isNotNull())
                     .groupBy("category").agg(F.count(F.lit(1)).alias("corpus_rows")))
    predicted = predictions.groupBy("category").agg(
        F.count(F.lit(1)).alias("predicted_posts"))
    registry = feeds.select(F.col("feed").alias("community"),
                            F.col("category").alias("_feed_category"))
    tracked = (predictions.join(registry, "community")
               .groupBy(F.col("_feed_category").alias("category"))
               .agg(F.count(F.lit(1)).alias("tracked_posts"),
                    F.count(F.when(F.col("category") == F.col("_feed_category"), 1))
                    .alias("_agreeing")))
    joined = (corpus_counts.join(predicted, "category", "full")
              .join(tracked, "category", "full"))
    zero = F.lit(0).cast("long")
    corpus_rows = F.coalesce("corpus_rows", zero)
    predicted_posts = F.coalesce("predicted_posts", zero)
    everything = Window.partitionBy()
    corpus_share = F.try_divide(corpus_rows.cast("double"),
                                F.sum(corpus_rows).over(everything).cast("double"))
    predicted_share = F.try_divide(predicted_posts.cast("double"),
                                   F.sum(predicted_posts).over(everything).cast("double"))
    return (joined.select(
        "category", corpus_rows.alias("corpus_rows"), corpus_share.alias("corpus_share"),
        predicted_posts.alias("predicted_posts"), predicted_share.alias("predicted_share"),
        F.coalesce("tracked_posts", zero).alias("tracked_posts"),
        F.try_divide(F.col("_agreeing").cast("double"),
                     F.col("tracked_posts").cast("double")).alias("tracked_agreement"))
        .withColumn("share_gap", F.col("predicted_share") - F.col("corpus_share")))


def drift_by_version(scores: DataFrame, history: DataFrame, feeds: DataFrame,
                     corpus: DataFrame) -> DataFrame:
    """Per model version and category, stored predictions on live posts against the corpus.

    ``scores``: ``score_id, post_id, model_version, predicted, scored_at``; only
    the latest scoring of a post by a version counts.  ``history``: the posts
    to look at, with ``post_id`` and ``community``.  A post in a tracked feed
    also has that feed's category, which the prediction should match.

    Scorings meet their posts once and are counted by category before the
    shuffle; everything after that is a few rows per version.
    """
    latest = (scores.groupBy("post_id", "model_version")
              .agg(F.max_by("predicted", F.struct("scored_at", "score_id")).alias("predicted"))
              .where("predicted is not null"))
    registry = feeds.select(F.col("feed").alias("community"), F.col("category").alias("_tracked"))
    posts = (history.join(registry, "community", "left")
             .groupBy("post_id").agg(F.collect_set("_tracked").alias("_tracked")))
    counts = (latest.join(posts, "post_id").select("model_version", F.expr("""inline(concat(
        array(named_struct('category', predicted, 'n', 1L, 'n_tracked', 0L, 'n_agree', 0L)),
        transform(_tracked, c -> named_struct('category', c, 'n', 0L, 'n_tracked', 1L,
                                              'n_agree', if(c = predicted, 1L, 0L)))))"""))
        .groupBy("model_version", "category")
        .agg(*[F.sum(c).alias(c) for c in ("n", "n_tracked", "n_agree")]))
    labelled = corpus.where("category is not null").groupBy("category").agg(
        F.count(F.lit(1)).alias("_rows"))
    labelled = labelled.select("category", (F.col("_rows") / F.sum("_rows").over(Window.partitionBy()))
                               .alias("corpus_share"))
    # Every version also reports the corpus categories that it never predicts.
    unseen = (counts.select("model_version").distinct().crossJoin(labelled.select("category"))
              .select("*", *[F.lit(0).cast("long").alias(c) for c in ("n", "n_tracked", "n_agree")]))
    version = Window.partitionBy("model_version")
    return (counts.union(unseen).groupBy("model_version", "category")
            .agg(*[F.sum(c).alias(c) for c in ("n", "n_tracked", "n_agree")])
            .join(labelled, "category", "left").where("n > 0 or corpus_share is not null")
            .withColumn("share", F.col("n") / F.sum("n").over(version))
            .withColumn("corpus_share", F.coalesce("corpus_share", F.lit(0.0)))
            .select("model_version", "category", "n", "share", "corpus_share",
                    (F.col("share") - F.col("corpus_share")).alias("gap"), "n_tracked", "n_agree",
                    F.try_divide("n_agree", "n_tracked").alias("agreement")))
