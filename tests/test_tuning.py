"""Tuning and retraining jobs on small grids, against models fitted one by one."""

from __future__ import annotations

import datetime as dt
from statistics import mean

import pytest
from pyspark.sql import functions as F

from newsloom.operators import classifier as clf
from newsloom.operators.features import assign_folds, mark_newest, split_sides
from newsloom.plans import classifier, retraining
from newsloom.plans.text import catalogue_tokens, labeled_tokens
from newsloom.session import Workspace


def _score(model, rows) -> float:
    return clf.accuracy(model.predict(rows.withColumn("actual", F.col("category"))))


def test_grid_search_and_floor_sweep_agree_with_single_fits(spark, sf0001):
    grid = classifier.classifier_grid_search(spark, sf0001, min_doc_freq=2).collect()
    assert len({(r["reg_param"], r["elastic_net_param"]) for r in grid}) == len(grid) == 9
    order = sorted(grid, key=lambda r: (-r["cv_accuracy"], r["reg_param"], r["elastic_net_param"]))
    assert [r for r in grid if r["is_best"]] == order[:1]

    sides = split_sides(labeled_tokens(spark, sf0001), "tag_id", 2).checkpoint()
    train, test = sides.where("side = 'train'"), sides.where("side = 'test'")
    folds = assign_folds(train, "tag_id", 2).checkpoint()
    best = order[0]
    settings = clf.with_settings(classifier.SERVED, 2, best["reg_param"], best["elastic_net_param"])
    by_hand = mean(_score(clf.fit_classifier(folds.where(F.col("fold") != f), settings),
                          folds.where(F.col("fold") == f)) for f in range(5))
    assert best["cv_accuracy"] == pytest.approx(by_hand, abs=0.03)

    sweep = {r["min_doc_freq"]: r for r in classifier.min_doc_freq_sweep(spark, sf0001, (2, 1000)).collect()}
    assert sorted(sweep) == [2, 1000]
    assert (sweep[2]["reg_param"], sweep[2]["elastic_net_param"]) == (best["reg_param"], best["elastic_net_param"])
    assert sweep[2]["cv_accuracy"] == pytest.approx(best["cv_accuracy"])
    assert sweep[2]["test_accuracy"] == pytest.approx(_score(clf.fit_classifier(train, settings), test))
    top = min(sweep.values(), key=lambda r: (-r["cv_accuracy"], r["min_doc_freq"]))
    assert [r for r in sweep.values() if r["is_best"]] == [top]


def test_penalties_that_empty_the_model_are_not_searched(spark, sf0001):
    rows = labeled_tokens(spark, sf0001)
    hashed = clf.hashing_stage(classifier.SERVED).transform(
        clf.attach_labels(rows, clf.label_index(rows))).select("tf", "label").checkpoint()
    settings = clf.with_settings(classifier.SERVED, 2, 0.1, 1.0)
    idf_model, slicer, _ = clf.fit_on_hashed(hashed, settings)
    features = slicer.transform(idf_model.transform(hashed)).select("active", "label").checkpoint()
    least = clf.least_emptying_penalty(features)
    below, above = (clf.lr_stage(clf.with_settings(settings, 2, least * f, 1.0)).setFeaturesCol("active").fit(features)
                    for f in (0.95, 1.05))
    assert below.coefficientMatrix.toArray().any() and not above.coefficientMatrix.toArray().any()

    grid = [clf.with_settings(settings, 2, least * f, 1.0) for f in (0.95, 1.05)]
    _, _, (searched, empty) = clf.fit_on_hashed(hashed, settings, grid)
    assert searched.summary.totalIterations > 0 and empty.summary.totalIterations == 0
    assert searched.coefficientMatrix.toArray() == pytest.approx(below.coefficientMatrix.toArray())
    assert not empty.coefficientMatrix.toArray().any()
    assert empty.interceptVector.toArray().argmax() == above.interceptVector.toArray().argmax()


def test_newest_fifth_is_cut_by_time_then_id(spark):
    start = dt.datetime(2023, 6, 1, tzinfo=dt.timezone.utc)
    rows = [(i, start + dt.timedelta(hours=(i * 7 % 23) // 4 * 9)) for i in range(43)]
    for n in (0, 4, 5, 14, 43):
        df = spark.createDataFrame(rows[:n], "id long, created_utc timestamp")
        newest = {r["id"] for r in mark_newest(df).where("newest").collect()}
        expected = sorted(rows[:n], key=lambda r: (r[1], r[0]))[n - n // 5:]
        assert newest == {i for i, _ in expected}


def test_retraining_learns_from_posts_and_leaves_the_served_model(spark, sf001):
    small = {"num_features": 4096, "min_doc_freq": 5}
    settings = clf.ClassifierSettings(**small)
    classifier.served_classifier(spark, sf001, settings)
    ws = Workspace(spark, sf001)
    served = ws.current(classifier.classifier_name(settings))
    rows = {r["category"]: r for r in retraining.retrain_with_live_posts(spark, sf001, **small).collect()}
    total = rows.pop(None)
    examples = retraining.live_examples(spark, sf001)
    assert total["n_test"] == examples.count() // 5
    assert {c: (r["n_train"], r["n_test"]) for c, r in rows.items()} == {
        r["category"]: (r["a"], r["b"]) for r in examples.groupBy("category").agg(
            F.count_if(~F.col("newest")).alias("a"), F.count_if("newest").alias("b")).collect()}
    for column in ("served_accuracy", "retrained_accuracy"):
        weighted = sum(r[column] * r["n_test"] for r in rows.values() if r["n_test"])
        assert total[column] == pytest.approx(weighted / total["n_test"])
    assert total["retrained_accuracy"] > max(r["n_test"] for r in rows.values()) / total["n_test"]
    assert ws.current(classifier.classifier_name(settings)) == served
    saved = clf.CategoryClassifier.load(spark, ws.current(retraining.retrained_name(settings)))
    assert _score(saved, examples.where("newest")) == pytest.approx(total["retrained_accuracy"])


def test_large_corpora_train_on_every_core_and_small_ones_in_one_partition(spark):
    cores = spark.sparkContext.defaultParallelism
    rows = spark.range(0, cores * clf.LEAST_ROWS_PER_PARTITION, numPartitions=1)
    assert clf.sized_for_training(rows).rdd.getNumPartitions() == cores
    assert clf.sized_for_training(rows.limit(900).repartition(3)).rdd.getNumPartitions() == 1
    assert clf.training_partitions(50 * clf.ROWS_PER_PARTITION, cores=12) == 50


def test_partitions_for_training_hold_equal_numbers_of_rows(spark):
    cores = spark.sparkContext.defaultParallelism
    rows = spark.range(0, cores * clf.LEAST_ROWS_PER_PARTITION, numPartitions=cores + 2)
    for sized in (clf.sized_for_training(rows), clf.sized_for_training(rows, rows.count())):
        sizes = [r["count"] for r in sized.groupBy(F.spark_partition_id()).count().collect()]
        assert len(sizes) == cores and max(sizes) < 1.1 * min(sizes)


def test_labels_reach_rows_without_dealing_them_by_category(spark):
    labels = spark.createDataFrame([("World", 0, 9), ("Sports", 1, 5)], "category string, label int, n long")
    rows = spark.range(0, 800, numPartitions=8).select("id", F.lit("World").alias("category"))
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    # As for a label table whose size Spark doesn't know.
    spark.conf.set(threshold, "-1")
    try:
        labelled = clf.attach_labels(rows, labels)
        assert labelled.where("label = 0").count() == 800
        assert "hashpartitioning" not in labelled._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)
