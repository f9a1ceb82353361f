"""Users' submissions as a stream, each scored once when it lands.

A micro-batch is scored and appended, and reads nothing that was stored before.
If it is repeated after a stop, its rows are stored twice with equal values;
readers count a submission once.  So neither the order of arrival nor batch
sizes nor restarts change what is read from the sink.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from newsloom.session import path_exists
from newsloom.streaming.feed_stream import stream_source_path

SUBMISSION_SCHEMA = ("user_name string, post_id string, community string, title string, "
                     "created_utc timestamp, is_self boolean")
SCORED_SCHEMA = "user_name string, post_id string, created_utc timestamp, category string"


def score_submission_stream(spark: SparkSession, landing_path: str, score: Callable[[DataFrame], DataFrame],
                            root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Score everything landed since the last call; return all scored submissions under ``root``.

    ``score`` adds ``category`` to submission rows.
    """
    reader = spark.readStream.schema(SUBMISSION_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))

    def each(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates(["user_name", "post_id"])
        (score(rows).select("user_name", "post_id", "created_utc", "category")
         .write.mode("append").parquet(f"{root}/scored"))

    query = (reader.parquet(stream_source_path(spark, landing_path)).writeStream.foreachBatch(each)
             .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    if not path_exists(spark, f"{root}/scored"):
        return spark.createDataFrame([], SCORED_SCHEMA)
    return spark.read.schema(SCORED_SCHEMA).parquet(f"{root}/scored")
