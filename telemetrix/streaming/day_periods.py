"""Day-period ping counts per user, maintained continuously from the ping feed.

The stream deduplicates deliveries by `_id` in the state store (a repeat is
dropped however late it arrives), counts each user's pings per day period of
their own clock time (late rows count in their own period), and upserts the
changed user rows of every micro-batch into a per-batch folder. A batch
rewritten after a restart replaces its own folder, so the table never double
counts; the current counts of a user are those of the latest batch that
touched the user. State and progress live in the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetrix.functions.time import day_period
from telemetrix.schema import DAY_PERIODS
from telemetrix.session import new_output_path
from telemetrix.streaming.source import BATCH_BYTES, ping_files, state_on_disk

COUNT_COLUMNS = [f"Associated_User_{p}_Count" for p in DAY_PERIODS]


def counts_stream(pings: DataFrame) -> DataFrame:
    """Streaming aggregation: deduplicated pings -> per-user period counts."""
    deduped = pings.dropDuplicates(["_id"])
    rows = deduped.where(F.col("user_id").isNotNull()).withColumn("day_period", day_period(F.col("updatedAt")))
    return rows.groupBy("user_id").agg(*[
        F.count_if(F.col("day_period") == p).alias(f"Associated_User_{p}_Count") for p in DAY_PERIODS])


def _upsert_batch(out_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}"))
    return write


def current_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """The table as the upserts leave it: each user's row from its latest batch."""
    rows = spark.read.option("basePath", out_path).parquet(f"{out_path}/batch_id=*")
    latest = Window.partitionBy("user_id").orderBy(F.col("batch_id").desc())
    return (rows.withColumn("_rn", F.row_number().over(latest)).where("_rn = 1")
            .select("user_id", *[F.col(c).cast("long") for c in COUNT_COLUMNS]))


def start(spark: SparkSession, source_path: str, out_path: str, checkpoint: str,
          batch_bytes: int = BATCH_BYTES):
    stream = ping_files(spark, source_path, batch_bytes)
    with state_on_disk(spark):
        return (counts_stream(stream).writeStream.outputMode("update")
                .foreachBatch(_upsert_batch(out_path))
                .option("checkpointLocation", checkpoint)
                .trigger(availableNow=True).start())


def run_to_completion(spark: SparkSession, source_path: str, out_path: str | None = None,
                      checkpoint: str | None = None) -> DataFrame:
    """Process everything available now, then return the current counts."""
    out_path = out_path or new_output_path(spark, "stream-day-period-counts")
    checkpoint = checkpoint or f"{out_path}-checkpoint"
    query = start(spark, source_path, out_path, checkpoint)
    query.awaitTermination()
    return current_counts(spark, out_path)
