"""Changes of users' main categories: against a plain replay, and from a stream that stops and resumes."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from newsloom.operators.interest_changes import main_category_changes
from newsloom.plans import users

SCHEMA = "user_name string, post_id string, created_utc timestamp, category string"


def replayed(rows, n):
    """``(user, post): (time, category, previous, count)``, walking through each user's submissions in order."""
    found, per_user = {}, defaultdict(list)
    for user, post, at, category in sorted(set(rows), key=lambda r: r[1], reverse=True):
        per_user[user].append((at, post, category))
    for user, posts in per_user.items():
        previous, latest = None, []
        for at, post, category in sorted(posts, key=lambda r: r[0]):
            latest = [*latest, category][-n:]
            main, count = min(Counter(latest).items(), key=lambda c: (-c[1], c[0]))
            if main != previous:
                found[user, post] = (at, main, previous, count)
            previous = main
    return found


def as_found(df):
    rows = df.collect()
    found = {(r.user_name, r.post_id): (r.changed_at, r.category, r.previous, r.n_category) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("n, chunk_rows", [(1, 1), (3, 3), (7, 10), (100, 100_000)])
def test_changes_equal_a_replay(spark, n, chunk_rows):
    # Made-up submissions: one user has most of them, many share a time, some are repeated.
    draw = random.Random(5)
    start = datetime(2023, 5, 1)
    rows = [(draw.choice(["hot"] * 8 + ["a", "b", "é"]), f"p{i}", start + timedelta(hours=draw.randrange(90)),
             draw.choice(["World", "Sports", "Business"])) for i in range(600)]
    rows += rows[:50] + [("one", "p", start, "World")]
    scored = spark.createDataFrame(rows, SCHEMA).repartition(7)
    found = as_found(main_category_changes(scored, ["World", "Sports", "Business", "Sci/Tech"], n, chunk_rows))
    assert found == replayed(rows, n)


def test_no_submissions_no_changes(spark):
    assert main_category_changes(spark.createDataFrame([], SCHEMA), ["World"]).isEmpty()


def test_a_resumed_stream_gives_the_same_changes(spark, sf0001, tmp_path):
    for name in os.listdir(sf0001):
        if name != "user_submissions.parquet":
            os.symlink(f"{sf0001}/{name}", tmp_path / name)
    rows = spark.read.parquet(f"{sf0001}/user_submissions.parquet")
    landed = str(tmp_path / "user_submissions.parquet")
    # The newest submissions land first, and some of them again later.
    late = rows.where("created_utc < '2023-07-01' or pmod(hash(post_id), 10) = 0")
    rows.where("created_utc >= '2023-07-01'").repartition(2).write.parquet(landed)
    early = as_found(users.track_interest_changes(spark, str(tmp_path), max_files_per_trigger=1))
    late.write.mode("append").parquet(landed)
    resumed = as_found(users.track_interest_changes(spark, str(tmp_path)))
    again = as_found(users.track_interest_changes(spark, str(tmp_path)))
    whole = as_found(users.track_interest_changes(spark, sf0001))
    assert early != resumed == again == whole

    # After a user's last change, the main category is the one that recommendations use.
    latest = {}
    for (user, _), (at, category, previous, _) in whole.items():
        assert category != previous
        latest.setdefault(user, {}).setdefault(at, set()).add(category)
    interests = {r.user_name: r.category for r in users.user_interests(spark, sf0001).collect()}
    assert interests.keys() == latest.keys()
    assert all(interests[user] in changes[max(changes)] for user, changes in latest.items())
