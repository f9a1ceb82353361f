"""Coverage of feeds, trending terms and notices of new posts, against plain computations."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from newsloom.operators.coverage import feed_coverage
from newsloom.operators.trends import trending_terms as rank_terms
from newsloom.plans import  trends, users
from newsloom.plans.text import catalogue_tokens

from duck_checks import assert_same_rows, duck


def _at(seconds: int) -> dt.datetime:
    return dt.datetime(2023, 6, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=seconds)


def test_coverage_joins_touching_listings_and_estimates_gaps(spark):
    hour = 3600
    # (listing, feed, fetched, [(post, created)]), across hours and out of order; made up for the test.
    listings = [(1, "a", 5 * hour, [("p1", 0), ("p2", 100)]), (2, "a", 5 * hour + 9, [("p2", 5 * hour)]),
                (3, "a", 2 * hour, [("p3", 2 * hour - 5), (None, 2 * hour - 4)]),
                (4, "a", 9 * hour + 10, [("p4", 9 * hour)]), (5, "a", 10, [("late", 20)]), (6, "a", 10, [("x", None)]),
                (7, "b", 50, [("p1", 50)]), (8, "b", 70, [("p1", 70)])]
    rows = [(i, f, _at(end), p, None if c is None else _at(c)) for i, f, end, posts in listings for p, c in posts]
    elements = spark.createDataFrame(
        rows, "listing_id long, feed string, fetched_at timestamp, post_id string, created_utc timestamp")
    got = {(r["feed"], r["n_listings"], r["n_posts"], r["gap_seconds"], r["missed_posts"])
           for r in feed_coverage(elements).collect()}
    gap = 4 * hour - 9.0
    assert got == {("a", 3, 3, gap, gap * 4 / (5 * hour + 19)), ("a", 1, 1, None, None),
                   ("b", 1, 1, 20.0, None), ("b", 1, 1, None, None)}
    assert feed_coverage(elements.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_trending_terms_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = trends.trending_terms(spark, data_dir)
    con = duck(data_dir)
    con.register("catalogue_tokens", catalogue_tokens(spark, data_dir).select("id", "tokens").toPandas())
    expected = con.execute(trends.TRENDING_TERMS_SQL).df()
    assert len(expected)
    assert_same_rows(got.withColumn("week", F.col("week").cast("timestamp")).toPandas(), expected)


def test_trending_terms_count_posts_and_start_weeks_on_monday(spark):
    sunday, monday = dt.datetime(2023, 6, 4, 23, 59, 59), dt.datetime(2023, 6, 5)
    utc = dt.timezone.utc
    rows = [("c", sunday.replace(tzinfo=utc), ["old"]), ("c", sunday.replace(tzinfo=utc), []),
            ("c", monday.replace(tzinfo=utc), ["new", "new", "old"]), ("c", monday.replace(tzinfo=utc), ["new"]),
            ("c", monday.replace(tzinfo=utc), None)]
    posts = spark.createDataFrame(rows, "category string, created_utc timestamp, tokens array<string>")
    (row,) = rank_terms(posts).collect()
    assert (row["week"], row["rank"], row["term"], row["n_posts"], row["n_before"]) == (monday.date(), 1, "new", 2, 0)
