"""A second run sees what was added since the first; odd listings and pages lose nothing."""

from __future__ import annotations

import json
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F
from newsloom.plans import classifier, text
from newsloom.sources import labeled

SETTINGS = {"num_features": 4096, "min_doc_freq": 5}


@pytest.fixture(scope="module")
def growing(spark, sf0001, tmp_path_factory):
    """A copy of the small tables, to which tests append rows made up here."""
    folder = str(tmp_path_factory.mktemp("tables"))
    for name in os.listdir(sf0001):
        spark.read.parquet(f"{sf0001}/{name}").write.parquet(f"{folder}/{name}")
    return folder


def _append_copy(spark, folder, name, **columns):
    rows = spark.read.parquet(f"{folder}/{name}.parquet").limit(3)
    rows = rows.withColumns({c: F.lit(v) if not callable(v) else v(F.col(c)) for c, v in columns.items()})
    spark.createDataFrame(rows.collect(), rows.schema).write.mode("append").parquet(f"{folder}/{name}.parquet")


def test_own_sentences_get_the_class_of_equal_titles(spark, growing):
    settings = classifier.clf.ClassifierSettings(**SETTINGS)
    titles = spark.read.parquet(f"{growing}/posts.parquet").where("descriptions is not null").limit(5)
    sentences = [r.descriptions for r in titles.collect()] + ["", ""]
    own = {r.text: r.category for r in classifier.classify(spark, growing, sentences, settings).collect()}
    rows = classifier.classify_texts(spark, growing, **SETTINGS)
    table = {r.text: r.category for r in rows.collect()}
    assert rows.count() == spark.read.parquet(f"{growing}/posts.parquet").count()
    assert all(own[s] == table[s] for s in sentences if s) and own[""] is not None


def test_a_record_over_two_limits_is_rejected_once(spark, tmp_path):
    rows = spark.createDataFrame([(1, "World", "fits"), (2, "c" * 11, "d" * 1001), (3, "World", "d" * 1001)],
                                 "tag_id bigint, category string, description string")
    kept = labeled.land_labeled(spark, {"train": rows}, f"{tmp_path}/table", f"{tmp_path}/rejects")
    rejects = {r.tag_id: r.reason for r in spark.read.parquet(f"{tmp_path}/rejects").collect()}
    assert kept.count() == 1 and rejects == {2: "category_too_long", 3: "description_too_long"}


def test_jobs_import_without_a_session():
    done = subprocess.run([sys.executable, "-c", "import newsloom.plans; from pyspark import SparkContext; "
                           "assert SparkContext._active_spark_context is None"],
                          env=os.environ | {"PYTHONPATH": os.pathsep.join(p for p in sys.path if p)})
    assert done.returncode == 0
