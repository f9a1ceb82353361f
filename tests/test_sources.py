"""Landing the labelled corpus from CSV files: fixed schema, rejects, replay."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from newsloom.session import Workspace, spread_for_cpu
from newsloom.sources.labeled import csv_scan, land_labeled


def test_csv_round_trip_and_landing(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [("World", 'Quoted "inner" text, with comma'), ("Sports", "two\nlines"),
            (None, "no category"), ("Business", None), ("Sci/Tech", "x" * 1001),
            ("Far too long category", "fits")]
    train = spark.createDataFrame(rows[:4], "category string, description string")
    test = spark.createDataFrame(rows[4:], "category string, description string")
    for name, df in (("train", train), ("test", test)):
        df.coalesce(1).write.option("header", "true").option("escape", '"') \
            .csv(os.path.join(root, name))
    read_train = csv_scan(spark, os.path.join(root, "train"))
    assert sorted(map(tuple, read_train.collect()), key=repr) == sorted(rows[:4], key=repr)

    files = {}
    for split, offset in (("train", 0), ("test", 100)):
        scanned = csv_scan(spark, os.path.join(root, split))
        files[split] = scanned.withColumn(
            "tag_id", F.monotonically_increasing_id() + offset).select(
            "tag_id", "category", "description")
    files = {k: v.checkpoint(eager=True) for k, v in files.items()}
    table, rejects = os.path.join(root, "labeled"), os.path.join(root, "rejects")
    kept = land_labeled(spark, files, table, rejects)
    assert kept.count() == 4
    reasons = sorted(r["reason"] for r in spark.read.parquet(rejects).collect())
    assert reasons == ["category_too_long", "description_too_long"]
    land_labeled(spark, files, table, rejects)
    assert spark.read.parquet(table).count() == 4


def test_rows_of_one_row_group_are_dealt_over_all_cores(spark, tmp_path):
    path = str(tmp_path / "rows.parquet")
    spark.range(40_000).coalesce(1).write.parquet(path)
    split = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(split)
    spark.conf.set(split, "8k")
    try:
        rows = spark.read.parquet(path)
        cores = spark.sparkContext.defaultParallelism
        assert rows.rdd.getNumPartitions() >= cores
        sizes = spread_for_cpu(rows).groupBy(F.spark_partition_id()).count().toPandas()["count"]
    finally:
        spark.conf.set(split, before)
    assert sizes.sum() == 40_000 and len(sizes) >= cores and sizes.max() < 2 * sizes.min()


def test_rows_dealt_for_cpu_heavy_work_keep_every_core_busy_to_the_end(spark):
    cores = spark.sparkContext.defaultParallelism
    for parts, dealt in ((1, cores), (cores, cores), (cores + 1, 2 * cores)):
        assert spread_for_cpu(spark.range(0, 1000, numPartitions=parts)).rdd.getNumPartitions() == dealt


def test_rows_added_to_a_stored_table_are_built_on_all_cores(spark, tmp_path):
    ws = Workspace(spark, str(tmp_path))
    partitions = []

    def build(rows):
        partitions.append(rows.rdd.getNumPartitions())
        return rows

    ws.extended("numbers", spark.range(100), ["id"], build)
    assert ws.extended("numbers", spark.range(1000), ["id"], build).distinct().count() == 1000
    assert partitions[1] >= spark.sparkContext.defaultParallelism
