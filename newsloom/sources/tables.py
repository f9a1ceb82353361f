"""Readers for the stored tables the jobs work on.

Every table is one Parquet data set named ``<data_dir>/<name>.parquet``.
Readers only select; Catalyst pushes the projections and filters of each job
into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables of the news-feed data model, with the columns the jobs rely on.
TABLE_COLUMNS = {
    "feeds": ["feed", "category", "listing_url", "permalink_prefix", "active"],
    "cursor_log": ["run_id", "feed", "last_time", "recorded_at"],
    "abbreviations": ["line_no", "line"],
    "emoji_lexicon": ["entry_no", "symbol", "name", "kind"],
    "verb_forms": ["word", "lemma", "kind"],
    "labeled_news": ["tag_id", "category", "description", "split"],
    "prediction_log": ["pred_id", "tag_id", "model_version", "actual", "predicted",
                       "confidence", "scored_at"],
    "feed_listings": ["listing_id", "feed", "fetched_at", "http_status", "body"],
    "posts": ["id", "post_id", "descriptions", "created_utc", "source_url", "post_url",
              "category"],
    "user_submissions": ["user_name", "post_id", "community", "title", "created_utc",
                         "is_self"],
    "submission_scores": ["score_id", "post_id", "model_version", "predicted", "scored_at"],
    "source_pages": ["url", "fetched_at", "http_status", "content_type", "html"],
    "embeddings": ["vec_id", "embedding", "label"],
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its known columns."""
    df = spark.read.parquet(table_path(data_dir, name))
    cols = TABLE_COLUMNS.get(name)
    return df.select(*cols) if cols else df
