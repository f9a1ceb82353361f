"""Remove everything stored about named people, and count what was removed for each.

The names come from the caller, so they are few and stand in the plan as
literals: submissions and listings are filtered where they are read, without a
join.  Only scores and posts are matched by a join, on their post ids.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from newsloom.sources.listings import parsed_listings

AUTHORED = "data struct<author: string, id: string>"
RECEIPT_COLUMNS = ["n_submissions", "n_scores", "n_elements", "n_posts", "n_bodies"]


def _authored(children: str) -> Column:
    """``at, author, post_id`` of every element of a listing."""
    def element(text: Column, at: Column) -> Column:
        data = F.from_json(text, AUTHORED)["data"]
        return F.struct(at.alias("at"), data["author"].alias("author"), data["id"].alias("post_id"))
    return F.transform(children, element)


def most_active(submissions: DataFrame, listings: DataFrame, n: int = 10) -> list[str]:
    """The ``n`` users with the most submitted posts and the ``n`` authors with the most listed ones."""
    def top(rows: DataFrame) -> list[str]:
        counts = rows.where("name is not null").groupBy("name").agg(F.count_distinct("post_id").alias("posts"))
        return [r.name for r in counts.orderBy(F.desc("posts"), "name").limit(n).collect()]
    elements = parsed_listings(listings).where("reason is null").select(F.inline(_authored("_parsed.data.children")))
    return sorted({*top(submissions.select(F.col("user_name").alias("name"), "post_id")),
                   *top(elements.select(F.col("author").alias("name"), "post_id"))})


@F.pandas_udf(StringType())
def without_elements(bodies: pd.Series, places: pd.Series) -> pd.Series:
    """Listing bodies without the elements at ``places``; all other values stay.  Null for a null body."""
    def cut(body: str | None, at) -> str | None:
        if body is None:
            return None
        listing, gone = json.loads(body, strict=False), set(at)
        children = listing["data"]["children"]
        listing["data"]["children"] = [c for i, c in enumerate(children) if i not in gone]
        return json.dumps(listing)
    return pd.Series([cut(body, at) for body, at in zip(bodies, places)], dtype=object)


class Erasure:
    """What belongs to ``names`` in the given tables: the tables without it, and a receipt.

    A person's data are their submissions, the listed elements they wrote, and the
    scores and posts of both.  A listing that can't be read is blanked if a name
    stands anywhere in it.  Names are matched exactly; null names nobody.
    """

    def __init__(self, names: list[str], submissions: DataFrame, scores: DataFrame, listings: DataFrame,
                 posts: DataFrame):
        self.names = sorted({name for name in names if name is not None})
        self._submissions, self._scores, self._posts = submissions, scores, posts
        authored = F.filter(_authored("_parsed.data.children"), lambda e: self.named(e["author"]))
        named = F.filter(F.array(*map(F.lit, self.names)).cast("array<string>"), lambda name: F.contains(F.col("body"), name))
        readable = F.col("reason").isNull()
        self._listings = parsed_listings(listings).select(
            *listings.columns, F.when(readable, authored).alias("_authored"), F.when(~readable, named).alias("_named"))
        self._elements = self._listings.select(F.inline("_authored")).select(F.col("author").alias("user_name"), "post_id")
        own = submissions.where(self.named(F.col("user_name"))).select("user_name", "post_id")
        self.owned = own.union(self._elements).where("post_id is not null").distinct().checkpoint(eager=True)

    def named(self, column: Column) -> Column:
        return F.coalesce(column.isin(self.names), F.lit(False))

    def without_posts(self, rows: DataFrame) -> DataFrame:
        return rows.join(self.owned.select("post_id").distinct(), "post_id", "left_anti").select(*rows.columns)

    def cleaned(self) -> dict[str, DataFrame]:
        """The four tables without what is erased."""
        some = F.size("_authored") > 0
        body = (F.when(F.size("_named") > 0, F.lit(None))
                .when(some, without_elements(F.when(some, F.col("body")), F.col("_authored.at")))
                .otherwise(F.col("body")))
        kept = [c for c in self._listings.columns if c not in ("_authored", "_named")]
        return {
            "user_submissions": self._submissions.where(~self.named(F.col("user_name"))),
            "submission_scores": self.without_posts(self._scores),
            "feed_listings": self._listings.select(*[body.alias(c) if c == "body" else c for c in kept]),
            "posts": self.without_posts(self._posts),
        }

    def receipt(self) -> DataFrame:
        """Rows, elements and bodies erased for each name; what belongs to two people counts for both."""
        spark = self.owned.sparkSession
        parts = {
            "n_submissions": self._submissions.where(self.named(F.col("user_name"))).select("user_name"),
            "n_scores": self._scores.select("post_id").join(self.owned, "post_id").select("user_name"),
            "n_elements": self._elements.select("user_name"),
            "n_posts": self._posts.select("post_id").join(self.owned, "post_id").select("user_name"),
            "n_bodies": self._listings.select(F.explode("_named").alias("user_name")),
        }
        receipt = spark.createDataFrame([(name,) for name in self.names], "user_name string")
        for column, rows in parts.items():
            receipt = receipt.join(rows.groupBy("user_name").agg(F.count(F.lit(1)).alias(column)), "user_name", "left")
        return receipt.select("user_name", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in RECEIPT_COLUMNS])
