"""Landing the labelled news corpus: CSV and JDBC scans, schema check, append.

The corpus arrives as a train file and a test file with a ``category`` and a
``description`` column.  Both are read with a fixed schema (nothing is
inferred), tagged with the file they came from, checked against the stored
schema's length limits and appended to the labelled table.  Rows over a limit
go to a reject table with the limit they break, so nothing is lost silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from newsloom.operators.corpus import LABELED_LIMITS
from newsloom.session import ensure_checkpoint_dir, path_exists

# The landed CSV layout: a header row, then category and description.
LABELED_CSV_SCHEMA = StructType([
    StructField("category", StringType(), True),
    StructField("description", StringType(), True),
])
# What an unquoted empty field is read as, so that a quoted one stays an empty text.
_UNQUOTED_EMPTY = "\x01null\x01"


def csv_scan(spark: SparkSession, path: str, schema: StructType = LABELED_CSV_SCHEMA,
             **options: str) -> DataFrame:
    """Read a headed CSV with a fixed schema.

    Doubled quotes and line breaks inside quoted fields are kept intact
    (``escape='"'``, ``multiLine``), which the CSV defaults would mangle.
    """
    opts = {"header": "true", "escape": '"', "multiLine": "true", "mode": "PERMISSIVE"}
    opts.update(options)
    return spark.read.schema(schema).options(**opts).csv(path)


def jdbc_scan(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int | None = None, **options: str) -> DataFrame:
    """Read a whole table over JDBC, split into ranges of ``partition_column``."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 8)))
    return reader.options(**options).load()


def jdbc_append(df: DataFrame, url: str, table: str, **options: str) -> None:
    """Append rows to a JDBC table."""
    df.write.format("jdbc").option("url", url).option("dbtable", table) \
        .options(**options).mode("append").save()


def _limit_breaks(df: DataFrame, text_col: str) -> DataFrame:
    """One row for each record over a limit, with the first limit it breaks."""
    category, text = F.char_length("category"), F.char_length(text_col)
    long_category = category > LABELED_LIMITS["category"]
    reason = F.when(long_category, "category_too_long") \
        .when(text > LABELED_LIMITS["description"], "description_too_long")
    return (df.select("tag_id", "split", reason.alias("reason"),
                      F.when(long_category, category).otherwise(text).alias("length"))
            .where("reason is not null"))


def land_labeled(spark: SparkSession, files: dict[str, DataFrame], table_path: str,
                 reject_path: str) -> DataFrame:
    """Union the landed files, check limits, write rejects, append the rest.

    ``files`` maps a split name (``train``, ``test``) to a DataFrame with
    ``tag_id, category, description``.  Returns the rows that fit.  The
    append skips tag ids already in the table, so landing the same files
    twice adds nothing.
    """
    frames = [df.select(F.col("tag_id").cast("long"), "category", "description",
                        F.lit(split).alias("split")) for split, df in files.items()]
    landed = frames[0]
    for f in frames[1:]:
        landed = landed.unionByName(f)
    landed = landed.withColumnRenamed("description", "descriptions")
    fits = ((F.char_length("category") <= LABELED_LIMITS["category"]) | F.col("category").isNull()) & \
        ((F.char_length("descriptions") <= LABELED_LIMITS["description"])
         | F.col("descriptions").isNull())
    good = landed.where(fits).select("tag_id", "category", "descriptions", "split")

    _limit_breaks(landed, "descriptions").write.mode("overwrite").parquet(reject_path)
    if path_exists(spark, table_path):
        existing = spark.read.parquet(table_path).select("tag_id")
        new_rows = good.join(existing, "tag_id", "left_anti")
        # Materialise before appending to the table the anti-join reads.
        new_rows = new_rows.checkpoint(eager=True)
        new_rows.write.mode("append").parquet(table_path)
    else:
        good.write.mode("overwrite").parquet(table_path)
    return good


def land_csv_files(spark: SparkSession, files: dict[str, str], table_path: str,
                   reject_path: str) -> DataFrame:
    """Land CSV files in the labelled table; returns the rows added.

    ``files`` maps a split name to a file or a folder of files, with a header,
    ``category`` and ``description``.  An unquoted empty field is null, a
    quoted one an empty text.  Every record gets a new ``tag_id`` above those
    in the table, so repeated records are all kept.  A quoted field may hold
    line breaks, so one file is read by one task; large corpora should come as
    folders of many files.
    """
    ensure_checkpoint_dir(spark)
    last = spark.read.parquet(table_path).agg(F.max("tag_id")).first()[0] if path_exists(spark, table_path) else None
    landed = None
    for split, path in files.items():
        part = csv_scan(spark, path, nullValue=_UNQUOTED_EMPTY, lineSep="\n").withColumn("split", F.lit(split))
        landed = part if landed is None else landed.union(part)
    # Stored before use: the ids must not change when a lost task runs again.
    landed = landed.withColumn("tag_id", F.monotonically_increasing_id() + F.lit((last or 0) + 1)) \
        .checkpoint(eager=True)
    return land_labeled(spark, {s: landed.where(F.col("split") == s) for s in files}, table_path, reject_path)
