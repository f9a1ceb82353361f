"""Erase people from the tables and from everything that was stored from them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from newsloom.operators.erasure import Erasure, most_active
from newsloom.plans.ingest import CATALOGUE
from newsloom.session import Workspace
from newsloom.sources.tables import read_table

CLEANED = "cleaned"
OLDER_VERSIONS = "older_versions"


def erase_user_data(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> DataFrame:
    """Erase all data of ``names`` and return a receipt: one row for each name, with what was erased.

    The given tables stay as they are.  Their cleaned copies are written side by
    side into a new version of ``cleaned`` in the workspace, to take their place.
    Stored results get a new version without these people and their posts, and
    streams start anew.  While the given tables are in use, later jobs store
    again what they hold.  Older versions still hold erased data: the table
    ``older_versions`` lists their folders, for an operator to delete.

    Without ``names``, the ten most active users and the ten most active authors are erased.
    """
    ws = Workspace(spark, data_dir)
    submissions, scores, listings, posts = (read_table(spark, data_dir, name) for name in (
        "user_submissions", "submission_scores", "feed_listings", "posts"))
    if names is None:
        names = most_active(submissions, listings)
    erasure = Erasure(names, submissions, scores, listings, posts)
    folder = ws.next_version(CLEANED)
    for name, table in erasure.cleaned().items():
        table.write.parquet(f"{folder}/{name}.parquet")
    ws.mark(folder)
    _erase_stored(ws, erasure, posts)
    return ws.write(erasure.receipt(), "erasure_receipts")


def _erase_stored(ws: Workspace, erasure: Erasure, posts: DataFrame) -> None:
    """New versions of all stored tables without the erased people and posts."""
    known = [posts] + ([ws.read(CATALOGUE)] if ws.exists(CATALOGUE) else [])
    gone = (reduce(DataFrame.unionByName, [rows.select("id", "post_id", "post_url") for rows in known])
            .join(erasure.owned.select("post_id").distinct(), "post_id", "left_semi").distinct().checkpoint(eager=True))
    older = []
    for name in ws.names():
        if name.startswith("models/") or name in (CLEANED, OLDER_VERSIONS, "erasure_receipts"):
            continue
        if name.startswith("streams/"):
            older += ws.versions(name)
            ws.stream_root(name, restart=True)
            continue
        table = ws.read(name)
        kept = table.where(~erasure.named(table["user_name"])) if "user_name" in table.columns else table
        key = next((key for key in ("post_id", "post_url", "id") if key in table.columns), None)
        if key == "post_id":
            kept = erasure.without_posts(kept)
        elif key:
            kept = kept.join(gone.select(key).distinct(), key, "left_anti").select(*table.columns)
        if kept is not table:
            older += ws.versions(name)
            ws.write(kept, name)
    ws.write(ws.spark.createDataFrame([(path,) for path in older], "folder string"), OLDER_VERSIONS)
