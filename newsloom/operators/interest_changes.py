"""When did a user's main category change?

The main category after a submission is the most frequent one among the user's
latest ``n`` submissions up to then.  It needs every user's submissions in
order, and one account can hold a tenth of all rows.  So no window spans a
whole user: submissions are numbered across range partitions, then cut into
chunks, and each chunk starts with the last ``n`` rows of the one before.
Counts run from the chunk's start; the count ``n`` rows earlier is taken off,
so the cost per row doesn't depend on ``n``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHANGE_COLUMNS = ["user_name", "post_id", "changed_at", "category", "previous", "n_category"]


def numbered_submissions(rows: DataFrame) -> DataFrame:
    """``rows`` plus ``place``: each user's submissions from 0, oldest first, ties by ``post_id`` descending."""
    order = ["user_name", "created_utc", F.col("post_id").desc()]
    # Stored before it is read again, so that every place is given once.
    ranked = (rows.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_at", F.monotonically_increasing_id())
              .withColumn("_part", F.shiftright("_at", 33)).checkpoint(eager=True))
    runs = ranked.groupBy("user_name", "_part").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("user_name").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.select("user_name", "_part", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first"))
                         .alias("_shift"))
    return (ranked.join(starts, ["user_name", "_part"]).withColumn("place", F.col("_at") + F.col("_shift"))
            .drop("_at", "_part", "_shift"))


def main_category_changes(scored: DataFrame, categories: list[str], n: int = 100,
                          chunk_rows: int = 10_000) -> DataFrame:
    """One row per submission that changes its user's main category, and one for each user's first.

    ``scored`` has ``user_name, post_id, created_utc, category``; repeated
    submissions count once.  ``categories`` are all names that ``category`` takes.
    Equally frequent categories go to the smallest name.
    """
    names = sorted(categories)
    size = max(chunk_rows, n)
    rows = numbered_submissions(scored.select("user_name", "post_id", "created_utc", "category")
                                .dropDuplicates(["user_name", "post_id"]))
    own, following = F.floor(F.col("place") / size), F.floor((F.col("place") + n) / size)
    chunks = rows.withColumn("_own", own).withColumn("_chunk", F.explode(F.array_distinct(F.array(own, following))))
    w = Window.partitionBy("user_name", "_chunk").orderBy("place")
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = chunks.withColumns({f"_c{i}": F.count_if(F.col("category") == name).over(so_far)
                                  for i, name in enumerate(names)})
    latest = [F.struct((F.col(f"_c{i}") - F.lag(f"_c{i}", n, 0).over(w)).alias("n"), F.lit(-i).alias("i"))
              for i in range(len(names))]
    main = counted.withColumn("_main", F.array_max(F.array(*latest)))
    changes = main.withColumn("_before", F.lag("_main.i").over(w)).where(
        (F.col("_own") == F.col("_chunk")) & ((F.col("place") == 0) | (F.col("_before") != F.col("_main.i"))))
    named = F.array(*map(F.lit, names))
    return changes.select(
        "user_name", "post_id", F.col("created_utc").alias("changed_at"),
        F.get(named, -F.col("_main.i")).alias("category"),
        F.when(F.col("place") > 0, F.get(named, -F.col("_before"))).alias("previous"),
        F.col("_main.n").alias("n_category"))
