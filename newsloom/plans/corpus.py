"""Jobs over the labelled corpus: counts, class labels, schema checks, landing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.functions.sampling import seeded_uniform_sql
from newsloom.operators import corpus
from newsloom.operators.features import split_sides
from newsloom.session import Workspace
from newsloom.sources import labeled as labeled_source
from newsloom.sources.tables import read_table


def corpus_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows per stored category value and in total."""
    return corpus.corpus_counts(read_table(spark, data_dir, "labeled_news"))


CORPUS_COUNTS_SQL = """
SELECT category, false AS is_total, count(*) AS n FROM labeled_news GROUP BY category
UNION ALL
SELECT NULL, true, count(*) FROM labeled_news
"""


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class labels of the category classifier, most frequent category first."""
    return corpus.label_index(read_table(spark, data_dir, "labeled_news"))


LABEL_INDEX_SQL = """
SELECT category, count(*) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, category) - 1 AS INTEGER) AS label
FROM labeled_news WHERE category IS NOT NULL GROUP BY category
"""


def conform_labeled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which stored-schema length limit each labelled row breaks."""
    return corpus.conform_flags(read_table(spark, data_dir, "labeled_news"))


CONFORM_LABELED_SQL = """
SELECT tag_id,
       coalesce(length(category) > 10, false) AS category_too_long,
       coalesce(length(description) > 1000, false) AS description_too_long,
       NOT (coalesce(length(category) > 10, false)
            OR coalesce(length(description) > 1000, false)) AS valid
FROM labeled_news
"""


def ingest_labeled_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the train and test files of the labelled corpus in the labelled table.

    Rows over a length limit go to the workspace's reject table with the
    limit they break; the rest are appended to the workspace's labelled
    table and returned.
    """
    ws = Workspace(spark, data_dir)
    landed = read_table(spark, data_dir, "labeled_news")
    train = landed.where(F.col("split") == "train")
    test = landed.where(F.col("split") == "test")
    return labeled_source.land_labeled(spark, {"train": train, "test": test},
                                       table_path=ws.path("labeled"),
                                       reject_path=ws.path("labeled_rejects"))


INGEST_LABELED_SQL = """
SELECT tag_id, category, description AS descriptions, split FROM labeled_news
WHERE coalesce(length(category) <= 10, true) AND coalesce(length(description) <= 1000, true)
"""


def train_test_split(spark: SparkSession, data_dir: str, seed: int = 3) -> DataFrame:
    """Seeded 80/20 split of the labelled rows that have a category."""
    labeled = read_table(spark, data_dir, "labeled_news").where(F.col("category").isNotNull())
    return split_sides(labeled, "tag_id", seed).select("tag_id", "side")


TRAIN_TEST_SPLIT_SQL = f"""
SELECT tag_id, CASE WHEN {seeded_uniform_sql(3, 'tag_id')} < 0.2 THEN 'test' ELSE 'train' END
       AS side
FROM labeled_news WHERE category IS NOT NULL
"""
