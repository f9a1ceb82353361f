"""Jobs over the stored post catalogue: checks, repair, listings, counts, samples.

Each job takes ``(spark, data_dir)`` and reads ``posts`` from ``data_dir``.
The ``*_SQL`` constants state the same results in plain SQL over tables named
as in the data model; the tests compare each job with its statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsloom.functions.sampling import seeded_uniform_sql
from newsloom.operators import catalogue as cat
from newsloom.plans.ingest import CATALOGUE, shared_catalogue
from newsloom.session import Workspace
from newsloom.sources.tables import read_table

DEFAULT_SAMPLE_SEED = 7
DEFAULT_SAMPLE_SIZE = 5


def validate_catalogue_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue values longer than the stored post schema allows, one row per break."""
    return cat.length_violations(read_table(spark, data_dir, "posts"), "id", cat.POST_LIMITS)


CATALOGUE_LENGTH_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT id, '{c}' AS column_name, CAST(length({c}) AS INTEGER) AS length, "
    f"{limit} AS max_length FROM posts WHERE length({c}) > {limit}"
    for c, limit in cat.POST_LIMITS.items()
)


def duplicate_post_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts stored more than once, with their id range and whether the copies agree."""
    return cat.duplicate_posts(read_table(spark, data_dir, "posts"))


DUPLICATE_POSTS_SQL = """
SELECT category, post_id, count(*) AS n_rows, min(id) AS min_id, max(id) AS max_id,
       count(DISTINCT (descriptions, created_utc, source_url, post_url)) = 1 AS same_content
FROM posts GROUP BY category, post_id HAVING count(*) > 1
"""


def dedupe_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue with each post stored once (its smallest id).

    The repaired catalogue replaces the shared one, which the other jobs read
    and extend.  Posts ingested there stay in it; they are not returned.
    """
    ws, keys = Workspace(spark, data_dir), ["category", "post_id"]
    posts = read_table(spark, data_dir, "posts")
    repaired = cat.dedupe_posts(posts).select(*cat.POST_COLUMNS)
    ingested = shared_catalogue(spark, data_dir).join(posts.select(*keys), keys, "left_anti")
    stored = ws.write(repaired.unionByName(ingested), CATALOGUE)
    return stored.join(posts.select("id"), "id", "left_semi").select(*cat.POST_COLUMNS)


DEDUPED_CATALOGUE_SQL = """
SELECT id, post_id, descriptions, created_utc, source_url, post_url, category
FROM posts QUALIFY row_number() OVER (PARTITION BY category, post_id ORDER BY id) = 1
"""


def latest_posts_per_feed(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The newest ``n`` distinct posts of each category, as a feed page lists them."""
    return cat.latest_posts(read_table(spark, data_dir, "posts"), n)


LATEST_POSTS_SQL = """
WITH d AS (SELECT * FROM posts
           QUALIFY row_number() OVER (PARTITION BY category, post_id ORDER BY id) = 1),
r AS (SELECT category, CAST(row_number() OVER (PARTITION BY category
             ORDER BY created_utc DESC, post_id, id) AS INTEGER) AS rank,
             id, post_id, descriptions, created_utc FROM d)
SELECT * FROM r WHERE rank <= 100
"""


def catalogue_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct posts per category, and in total."""
    return cat.category_counts(read_table(spark, data_dir, "posts"))


CATALOGUE_COUNTS_SQL = """
WITH per AS (SELECT category, count(*) AS n_rows, count(DISTINCT post_id) AS n_posts
             FROM posts GROUP BY category)
SELECT category, false AS is_total, n_rows, n_posts FROM per
UNION ALL
SELECT NULL, true, CAST(coalesce(sum(n_rows), 0) AS BIGINT),
       CAST(coalesce(sum(n_posts), 0) AS BIGINT) FROM per
"""


def sample_posts_per_category(spark: SparkSession, data_dir: str, n: int = DEFAULT_SAMPLE_SIZE,
                              seed: int = DEFAULT_SAMPLE_SEED) -> DataFrame:
    """A seeded uniform draw of up to ``n`` distinct posts per category."""
    deduped = cat.dedupe_posts(read_table(spark, data_dir, "posts"))
    return (cat.sample_per_group(deduped, "category", "id", n, seed)
            .select("category", "rank", "id"))


SAMPLED_POSTS_SQL = f"""
WITH d AS ({DEDUPED_CATALOGUE_SQL}),
r AS (SELECT category, CAST(row_number() OVER (PARTITION BY category
             ORDER BY {seeded_uniform_sql(DEFAULT_SAMPLE_SEED, 'id')}, id) AS INTEGER) AS rank, id
      FROM d)
SELECT category, rank, id FROM r WHERE rank <= {DEFAULT_SAMPLE_SIZE}
"""
