"""User jobs: recent history, tracked-category counts, interests, recommendations.

Everything runs for all users at once; no job loops over users on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.operators import recommend as rec
from newsloom.operators.evaluation import drift_by_version
from newsloom.operators.interest_changes import main_category_changes
from newsloom.operators.users import dominant_by_count, latest_history, tracked_category_counts
from newsloom.plans.classifier import classifier_version, predict_user_categories, served_classifier
from newsloom.plans.ingest import incremental_feed_ingest
from newsloom.plans.pages import linked_images
from newsloom.plans.serving import served_posts
from newsloom.plans.topics import scored_catalogue, scored_submissions, served_topic_models, topic_top_terms, user_topic_rows
from newsloom.session import Workspace
from newsloom.sources.tables import read_table, table_path
from newsloom.streaming.submission_stream import score_submission_stream

DEFAULT_RECOMMEND_SEED = 11
FEED_TABLE = "recommendation_feed"


def _history(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    return latest_history(read_table(spark, data_dir, "user_submissions"), n)


def user_history_latest(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Every user's ``n`` newest distinct submissions, rank 1 newest."""
    return _history(spark, data_dir, n)


USER_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT user_name, post_id, title, created_utc, community
           FROM user_submissions),
r AS (SELECT user_name, CAST(row_number() OVER (PARTITION BY user_name
             ORDER BY created_utc DESC, post_id) AS INTEGER) AS rank,
             post_id, title, created_utc, community FROM d)
SELECT * FROM r WHERE rank <= 100
"""


def user_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent submissions per user and tracked-feed category."""
    return tracked_category_counts(_history(spark, data_dir),
                                   read_table(spark, data_dir, "feeds"))


USER_CATEGORY_COUNTS_SQL = f"""
WITH h AS ({USER_HISTORY_SQL})
SELECT h.user_name, f.category, count(*) AS n
FROM h JOIN feeds f ON f.feed = h.community GROUP BY h.user_name, f.category
"""


def user_dominant_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's most frequent tracked category among recent submissions."""
    counts = tracked_category_counts(_history(spark, data_dir),
                                     read_table(spark, data_dir, "feeds"))
    return dominant_by_count(counts, "user_name", "category").select(
        "user_name", "category", "n", "total")


USER_DOMINANT_CATEGORY_SQL = f"""
WITH c AS ({USER_CATEGORY_COUNTS_SQL})
SELECT user_name, category, n, sum(n) OVER (PARTITION BY user_name) AS total
FROM c QUALIFY row_number() OVER (PARTITION BY user_name ORDER BY n DESC, category) = 1
"""


def user_interests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's top predicted category and top topic within it."""
    return rec.user_interests(user_topic_rows(spark, data_dir))


RECOMMEND_COLUMNS = ["user_name", "rank", "id", "post_id", "descriptions", "created_utc",
                     "source_url", "post_url", "category", "topic"]


def recommend_posts(spark: SparkSession, data_dir: str, n: int = 5,
                    seed: int = DEFAULT_RECOMMEND_SEED) -> DataFrame:
    """Up to ``n`` seeded random posts on each user's topic of interest."""
    interests = user_interests(spark, data_dir).checkpoint(eager=True)
    picks = rec.recommend(interests, served_posts(spark, data_dir), n, seed)
    return picks.select(*RECOMMEND_COLUMNS)


FEED_COLUMNS = ["user_name", "rank", "category", "topic", "topic_label", "title", "created_utc",
                "source_url", "post_url", "image_url"]


def recommendation_feed(spark: SparkSession, data_dir: str, n: int = 5,
                        seed: int = DEFAULT_RECOMMEND_SEED) -> DataFrame:
    """The serving job: every user's ranked feed with topic label and preview image.

    Loads the saved classifier and topic models (fitting them first when
    absent), reads the stored scored catalogue, and writes the feed table.
    Preview images are extracted only for pages of recommended posts.
    """
    ws = Workspace(spark, data_dir)
    picks = recommend_posts(spark, data_dir, n, seed).checkpoint(eager=True)
    labels = topic_top_terms(spark, data_dir).select(
        "category", "topic", F.col("label").alias("topic_label"))
    images = linked_images(picks, read_table(spark, data_dir, "source_pages"))
    feed = (picks.join(labels, ["category", "topic"], "left")
            .join(images, "source_url", "left")
            .select("user_name", "rank", "category", "topic", "topic_label",
                    F.col("descriptions").alias("title"), "created_utc", "source_url",
                    "post_url", "image_url"))
    return ws.write(feed, FEED_TABLE)


def notify_new_posts(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Ingest what has landed and tell every user the ``n`` newest new posts on their topic of interest.

    Users with the same interest get the same posts in the same order.  New posts
    of a category without a topic model, and users without a topic, get no rows.
    """
    fresh = incremental_feed_ingest(spark, data_dir).checkpoint(eager=True)
    topics = scored_catalogue(spark, data_dir, fresh).where("topic is not null").select("id", "topic")
    newest = rec.newest_per_topic(fresh.join(topics, "id"), n)
    interests = user_interests(spark, data_dir).select("user_name", "category", "topic")
    return interests.join(newest, ["category", "topic"]).select(
        "user_name", "rank", "post_id", "category", "topic", "descriptions", "created_utc", "source_url", "post_url")


def recommendation_coverage(spark: SparkSession, data_dir: str, n: int = 5,
                            seed: int = DEFAULT_RECOMMEND_SEED) -> DataFrame:
    """How each topic pool is used by the recommendations of one run.

    One row per fitted (category, topic): ``pool_size`` (distinct catalogue
    posts scored into it), ``users`` (users whose interest it is and who got
    picks), ``picks`` (rows recommended from it), ``shown_posts`` (distinct
    posts among them) and ``shown_share`` (shown_posts / pool_size, null for
    an empty pool).  Small shares mean users of a topic see the same few
    posts; empty pools mean users whose interest has nothing to show.
    """
    models = served_topic_models(spark, data_dir)
    grid = spark.createDataFrame([(c, t) for c, m in sorted(models.items()) for t in range(m.k)],
                                 "category string, topic int")
    interests = user_interests(spark, data_dir).checkpoint(eager=True)
    # Only keys are counted, so the pool is built once, without the posts' texts and links.
    pool = served_posts(spark, data_dir).select("id", "category", "topic").checkpoint(eager=True)
    pools = pool.groupBy("category", "topic").agg(F.count(F.lit(1)).alias("pool_size"))
    picks = rec.recommend(interests, pool, n, seed).groupBy("category", "topic").agg(
        F.count_distinct("user_name").alias("users"),
        F.count(F.lit(1)).alias("picks"),
        F.count_distinct("id").alias("shown_posts"))
    joined = (grid.join(pools, ["category", "topic"], "left")
              .join(picks, ["category", "topic"], "left"))
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "category", "topic",
        F.coalesce("pool_size", zero).alias("pool_size"),
        F.coalesce("users", zero).alias("users"),
        F.coalesce("picks", zero).alias("picks"),
        F.coalesce("shown_posts", zero).alias("shown_posts"),
        F.try_divide(F.col("shown_posts").cast("double"), F.col("pool_size").cast("double"))
        .alias("shown_share"))


def backtest_user_interests(spark: SparkSession, data_dir: str, cutoff: str = "2023-08-01 00:00:00") -> DataFrame:
    """Does the interest found from a user's posts before ``cutoff`` match what the user posts from then on?

    The past is each user's 100 newest submissions before the cutoff, as serving
    would have seen them; the future is all later ones.  Both are scored by the
    saved models, and repeated submissions count once.
    """
    submissions = read_table(spark, data_dir, "user_submissions")
    early = F.col("created_utc") < F.to_timestamp(F.lit(cutoff))
    columns = ["user_name", "post_id", "title", "created_utc", "community"]
    past = latest_history(submissions.where(early), 100).select(*columns, F.lit(True).alias("_past"))
    future = submissions.where(~early).dropDuplicates(["user_name", "post_id"]).select(
        *columns, F.lit(False).alias("_past"))
    rows = past.unionByName(future).checkpoint(eager=True)
    sides = scored_submissions(spark, data_dir, rows).join(rows.select("user_name", "post_id", "_past"),
                                                           ["user_name", "post_id"]).checkpoint(eager=True)
    return rec.backtest(sides.where("_past"), sides.where("not _past"))


def track_interest_changes(spark: SparkSession, data_dir: str, n: int = 100,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Every change of a user's main category, so that only those users' recommendations need renewing.

    Submissions are read as a stream that resumes where the last run ended.  A
    refitted classifier starts a stream of its own, so changes never mix two models.
    """
    root = Workspace(spark, data_dir).stream_root(f"streams/submissions/{classifier_version(spark, data_dir)}")
    scored = score_submission_stream(
        spark, table_path(data_dir, "user_submissions"),
        lambda rows: predict_user_categories(spark, data_dir, history=rows), root, max_files_per_trigger)
    categories = [r.category for r in served_classifier(spark, data_dir).labels.select("category").collect()]
    return main_category_changes(scored, categories, n)


def classifier_drift_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each stored model version's predictions on recent posts lie from the corpus."""
    return drift_by_version(read_table(spark, data_dir, "submission_scores"), _history(spark, data_dir),
                            read_table(spark, data_dir, "feeds"), read_table(spark, data_dir, "labeled_news"))


DRIFT_BY_VERSION_SQL = f"""
WITH h AS ({USER_HISTORY_SQL}),
latest AS (
  SELECT post_id, model_version, predicted FROM submission_scores
  WHERE post_id IN (SELECT post_id FROM h)
  QUALIFY row_number() OVER (PARTITION BY post_id, model_version
                             ORDER BY scored_at DESC, score_id DESC) = 1),
s AS (SELECT * FROM latest WHERE predicted IS NOT NULL),
tracked AS (SELECT DISTINCT h.post_id, f.category FROM h JOIN feeds f ON f.feed = h.community),
l AS (SELECT category, count(*) AS n FROM labeled_news WHERE category IS NOT NULL GROUP BY category),
keys AS (SELECT DISTINCT model_version, l.category FROM s, l
         UNION SELECT model_version, predicted FROM s),
counted AS (
  SELECT k.model_version, k.category,
         (SELECT count(*) FROM s WHERE s.model_version = k.model_version AND s.predicted = k.category) AS n,
         (SELECT count(*) FROM s WHERE s.model_version = k.model_version) AS total,
         coalesce((SELECT any_value(l.n) FROM l WHERE l.category = k.category), 0)
           / (SELECT sum(n) FROM l) AS corpus_share,
         (SELECT count(*) FROM s JOIN tracked t USING (post_id)
          WHERE s.model_version = k.model_version AND t.category = k.category) AS n_tracked,
         (SELECT count(*) FROM s JOIN tracked t USING (post_id)
          WHERE s.model_version = k.model_version AND t.category = k.category
            AND s.predicted = k.category) AS n_agree
  FROM keys k)
SELECT model_version, category, n, n / total AS share, corpus_share, n / total - corpus_share AS gap,
       n_tracked, n_agree, CASE WHEN n_tracked > 0 THEN n_agree / n_tracked END AS agreement
FROM counted
"""
