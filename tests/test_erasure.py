"""People are erased from tables and stored results, against a plain walk through the rows."""

from __future__ import annotations

import json
import os

import pytest

from newsloom.operators.erasure import RECEIPT_COLUMNS, Erasure
from newsloom.plans import users

TABLES = ["user_submissions", "submission_scores", "feed_listings", "posts"]


def _listing(*elements):
    return json.dumps({"kind": "Listing", "data": {"after": None, "dist": 1.5, "children": [
        {"kind": "post", "data": {"id": post, "author": author, "title": "é", "created_utc": 1683676900.25}}
        for author, post in elements]}})


def test_each_kind_of_data_is_erased_and_counted(spark):
    # People, posts and listings made up for this test.
    submissions = spark.createDataFrame([("ann", "p1"), ("ann", "p1"), ("bob", "p2"), ("Ann", "p3")],
                                        "user_name string, post_id string")
    scores = spark.createDataFrame([("p1", 1), ("p1", 2), ("p2", 3), ("p4", 4), (None, 5)], "post_id string, score_id int")
    posts = spark.createDataFrame([(1, "p4"), (2, "p5"), (3, "p1")], "id int, post_id string")
    bodies = [(200, _listing(("ann", "p4"), ("cid", "p5"), ("bob", "p4"), (None, "p6"))), (200, _listing(("cid", "p7"))),
              (200, _listing(("ann", None))[:-1]), (429, '{"error": "joanna"}'), (429, '{"error": "cid"}'), (503, None)]
    listings = spark.createDataFrame([(i, *b) for i, b in enumerate(bodies)], "listing_id int, http_status int, body string")
    found = Erasure(["ann", "bob", "nobody", "ann"], submissions, scores, listings, posts)
    assert {r.user_name: tuple(r[c] for c in RECEIPT_COLUMNS) for r in found.receipt().collect()} == {
        "ann": (2, 3, 1, 2, 2), "bob": (1, 2, 1, 1, 0), "nobody": (0, 0, 0, 0, 0)}
    left = {name: table.collect() for name, table in found.cleaned().items()}
    assert [tuple(r) for r in left["user_submissions"]] == [("Ann", "p3")]
    assert [tuple(r) for r in left["submission_scores"]] == [(None, 5)]
    assert [tuple(r) for r in left["posts"]] == [(2, "p5")]
    kept = {r.listing_id: r.body for r in left["feed_listings"]}
    assert json.loads(kept.pop(0)) == json.loads(_listing(("cid", "p5"), (None, "p6")))
    assert kept == {1: bodies[1][1], 2: None, 3: None, 4: bodies[4][1], 5: None}
    nobody = Erasure([], submissions, scores, listings, posts)
    assert nobody.receipt().isEmpty() and nobody.cleaned()["feed_listings"].count() == len(bodies)


@pytest.fixture(scope="module")
def tables(sf0001, tmp_path_factory):
    """The small tables under a path, and so with a workspace, of their own."""
    folder = tmp_path_factory.mktemp("tables")
    for name in os.listdir(sf0001):
        os.symlink(f"{sf0001}/{name}", folder / name)
    return str(folder)
