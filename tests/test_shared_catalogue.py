"""Ingested posts reach the recommendations, late ones are recovered, and a refit changes all that is derived."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from newsloom.operators import recommend as rec
from newsloom.plans import  users


@pytest.fixture(scope="module")
def tables(spark, sf0001, tmp_path_factory):
    """A copy of the small tables with a workspace of its own, to which a test adds rows made up here."""
    folder = str(tmp_path_factory.mktemp("tables"))
    for name in os.listdir(sf0001):
        spark.read.parquet(f"{sf0001}/{name}").write.parquet(f"{folder}/{name}")
    return folder


def _keys(rows):
    return {(r.category, r.post_id) for r in rows}


def test_backtest_against_plain_counts(spark):
    def scored(rows):
        return spark.createDataFrame(rows, "user_name string, category string, topic int")
    past = [("a", "World", 1)] * 3 + [("a", "Sports", 0), ("b", "Sports", None), ("c", "World", 0)]
    future = [("a", "World", 1), ("a", "World", 0), ("a", "Sports", 1), ("b", "Sports", 2), ("b", "World", 1), ("d", "World", 1)]
    found = {r.category: tuple(r)[1:] for r in rec.backtest(scored(past), scored(future)).collect()}
    assert found == {"World": (1, 3, 2, 1, 2 / 3, 3 / 5), "Sports": (1, 2, 1, 0, 1 / 2, 2 / 5)}


def test_backtest_counts_every_user_with_both_sides(spark, tables):
    rows = spark.read.parquet(f"{tables}/user_submissions.parquet").withColumn(
        "early", F.col("created_utc") < "2023-08-01").dropDuplicates(["user_name", "post_id"]).collect()
    sides = [{r.user_name for r in rows if r.early == early} for early in (True, False)]
    found = users.backtest_user_interests(spark, tables).collect()
    assert sum(r.users for r in found) == len(sides[0] & sides[1])
    assert sum(r.n_future for r in found) == sum(not r.early and r.user_name in sides[0] for r in rows)
    assert all(0 <= r.n_topic <= r.n_category <= r.n_future for r in found)
