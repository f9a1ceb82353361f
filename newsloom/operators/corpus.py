"""Operators over the labelled news corpus: counts, class labels, schema checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Length limits of the stored labelled schema, in Unicode code points.
LABELED_LIMITS = {"category": 10, "description": 1000}


def corpus_counts(labeled: DataFrame) -> DataFrame:
    """Rows per stored category value (null is a group) plus a total row.

    One ``rollup`` pass: ``grouping(category)`` tells the total row apart
    from the group of null categories.
    """
    return (labeled.rollup("category")
            .agg(F.count(F.lit(1)).alias("n"), F.grouping("category").alias("_g"))
            .select("category", (F.col("_g") == 1).alias("is_total"), "n"))


def label_index(labeled: DataFrame, category: str = "category") -> DataFrame:
    """Class labels: 0..c-1 by row count descending, ties by category.

    The input is first reduced to one row per category, so the ranking window
    only ever sees as many rows as there are classes.
    """
    counts = (labeled.where(F.col(category).isNotNull())
              .groupBy(F.col(category).alias("category"))
              .agg(F.count(F.lit(1)).alias("n")))
    w = Window.orderBy(F.col("n").desc(), F.col("category").asc())
    return counts.select("category", "n",
                         (F.row_number().over(w) - 1).cast("int").alias("label"))


def conform_flags(labeled: DataFrame) -> DataFrame:
    """Per labelled row, which stored-schema length limit it breaks."""
    cat = F.coalesce(F.char_length("category") > LABELED_LIMITS["category"], F.lit(False))
    desc = F.coalesce(F.char_length("description") > LABELED_LIMITS["description"],
                      F.lit(False))
    return labeled.select("tag_id", cat.alias("category_too_long"),
                          desc.alias("description_too_long"),
                          (~(cat | desc)).alias("valid"))
