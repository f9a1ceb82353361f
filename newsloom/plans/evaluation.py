"""Jobs over stored classifier outputs: accuracy, confusion, per-class quality.

They read ``prediction_log`` (one row per stored scoring of a test row) and
keep, per ``(tag_id, model_version)``, only the latest scoring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.operators import evaluation as ev
from newsloom.operators.topics import dominant_topic as dominant_topic_expr
from newsloom.sources.tables import read_table


def _scorings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.latest_scorings(read_table(spark, data_dir, "prediction_log"))


_SCORINGS_SQL = """
WITH s AS (
  SELECT model_version, tag_id, actual, predicted FROM prediction_log
  QUALIFY row_number() OVER (PARTITION BY tag_id, model_version
                             ORDER BY scored_at DESC, pred_id DESC) = 1),
sc AS (SELECT * FROM s WHERE actual IS NOT NULL AND predicted IS NOT NULL),
cls AS (SELECT model_version, actual AS category FROM sc
        UNION SELECT model_version, predicted FROM sc)
"""


def prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored model version's accuracy on its scored test rows."""
    return ev.accuracy_by(_scorings(spark, data_dir), "model_version").select(
        "model_version", "n", "correct", "accuracy")


PREDICTION_ACCURACY_SQL = _SCORINGS_SQL + """
SELECT model_version, count(*) AS n, sum(CAST(actual = predicted AS BIGINT)) AS correct,
       sum(CAST(actual = predicted AS BIGINT)) / count(*) AS accuracy
FROM sc GROUP BY model_version
"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual by predicted counts per model version, zero cells included."""
    return ev.confusion_cells(_scorings(spark, data_dir), "model_version")


CONFUSION_MATRIX_SQL = _SCORINGS_SQL + """
SELECT a.model_version, a.category AS actual, p.category AS predicted,
       (SELECT count(*) FROM sc WHERE sc.model_version = a.model_version
          AND sc.actual = a.category AND sc.predicted = p.category) AS n
FROM cls a JOIN cls p ON a.model_version = p.model_version
"""


def one_vs_rest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """True and false positives and negatives per model version and class."""
    return ev.one_vs_rest(_scorings(spark, data_dir), "model_version").select(
        "model_version", "category", "tp", "fp", "fn", "tn")


ONE_VS_REST_SQL = _SCORINGS_SQL + """
SELECT c.model_version, c.category,
       count(*) FILTER (WHERE sc.actual = c.category AND sc.predicted = c.category) AS tp,
       count(*) FILTER (WHERE sc.actual <> c.category AND sc.predicted = c.category) AS fp,
       count(*) FILTER (WHERE sc.actual = c.category AND sc.predicted <> c.category) AS fn,
       count(*) FILTER (WHERE sc.actual <> c.category AND sc.predicted <> c.category) AS tn
FROM cls c JOIN sc ON sc.model_version = c.model_version
GROUP BY c.model_version, c.category
"""


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight per-class quality ratios per model version, full precision."""
    counts = ev.one_vs_rest(_scorings(spark, data_dir), "model_version")
    return ev.class_ratios(counts).select("model_version", "category", *ev.RATIO_COLUMNS)


PER_CLASS_METRICS_SQL = f"""
WITH o AS ({ONE_VS_REST_SQL}),
r AS (SELECT model_version, category,
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall,
             CASE WHEN tn + fp > 0 THEN tn / (tn + fp) END AS specificity,
             CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
             CASE WHEN tn + fn > 0 THEN tn / (tn + fn) END AS npv,
             (tp + fn) / (tp + fp + fn + tn) AS prevalence,
             tp / (tp + fp + fn + tn) AS detection_rate,
             (tp + fp) / (tp + fp + fn + tn) AS detection_prevalence
      FROM o)
SELECT *, (recall + specificity) / 2 AS balanced_accuracy FROM r
"""


def dominant_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first largest weight's index in each stored mixture (embeddings)."""
    emb = read_table(spark, data_dir, "embeddings")
    return emb.select("vec_id", dominant_topic_expr(F.col("embedding")).alias("topic"))


DOMINANT_TOPIC_SQL = """
SELECT vec_id, CAST(list_position(embedding, list_max(embedding)) - 1 AS INTEGER) AS topic
FROM embeddings
"""
