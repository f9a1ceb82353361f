"""What the news is newly about."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsloom.operators import trends
from newsloom.operators.catalogue import dedupe_posts
from newsloom.plans.text import catalogue_tokens
from newsloom.sources.tables import read_table


def trending_terms(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per category and week, the ``k`` title terms whose share of posts rose most against the four weeks before."""
    posts = dedupe_posts(read_table(spark, data_dir, "posts").select("id", "category", "post_id", "created_utc"))
    tokens = catalogue_tokens(spark, data_dir).select("id", "tokens")
    return trends.trending_terms(posts.join(tokens, "id"), k)


# Reads the cleaned titles as table catalogue_tokens (id, tokens).
TRENDING_TERMS_SQL = """
WITH p AS (SELECT id, category, CAST(date_trunc('week', created_utc) AS DATE) AS week FROM posts
           QUALIFY row_number() OVER (PARTITION BY category, post_id ORDER BY id) = 1),
t AS (SELECT DISTINCT p.*, unnest(c.tokens) AS term FROM p JOIN catalogue_tokens c USING (id)),
size AS (SELECT category, week, count(*) AS n FROM p GROUP BY ALL),
sizes AS (SELECT s.category, s.week, s.n, sum(b.n) AS m FROM size s
          JOIN size b ON b.category = s.category AND b.week BETWEEN s.week - 28 AND s.week - 7 GROUP BY ALL),
hit AS (SELECT category, week, term, count(*) AS d FROM t GROUP BY ALL),
hits AS (SELECT h.category, h.week, h.term, h.d, coalesce(sum(b.d), 0) AS e FROM hit h
         LEFT JOIN hit b ON b.category = h.category AND b.term = h.term
                         AND b.week BETWEEN h.week - 28 AND h.week - 7 GROUP BY ALL),
s AS (SELECT *, (d + e) / (n + m) AS q FROM hits JOIN sizes USING (category, week) WHERE d / n > e / m),
r AS (SELECT *, (d / n - e / m) / sqrt(q * (1 - q) * (1 / n + 1 / m)) AS score FROM s)
SELECT category, week, CAST(row_number() OVER (PARTITION BY category, week ORDER BY score DESC, term) AS INTEGER) AS rank,
       term, d AS n_posts, CAST(e AS BIGINT) AS n_before, score
FROM r QUALIFY rank <= 10
"""
