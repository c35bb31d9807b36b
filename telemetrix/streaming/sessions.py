"""Inactivity-gap sessions per user, maintained from the ping feed.

What is kept of a user are their sessions so far: start, end and number of
pings. A late ping can extend a session, join two or stand between them, and
for that these are enough. So each micro-batch reads its own pings and the
sessions of the users in it, never earlier pings. Repeated deliveries are
dropped by `_id` in the state store, however late they arrive.

The sessions of the users that a batch touched go to a folder named by the
batch id. A batch replayed after a restart starts from the batches before it
and overwrites its own folder, so no session is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetrix.functions.time import micros_between
from telemetrix.operators import sessions as sess
from telemetrix.session import new_output_path
from telemetrix.streaming.source import BATCH_BYTES, ping_files, state_on_disk

COLUMNS = ["user_id", "session_start", "session_end", "n_pings"]


def merge_sessions(sessions: DataFrame, gap_micros: int = sess.GAP_MICROS) -> DataFrame:
    """Sessions from several sources as one list per user, those less than `gap_micros` apart joined.

    A user has at most one session for each gap of clock time, so ordering them
    by user stays small however many pings they stand for.
    """
    in_time = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    so_far = F.max("session_end").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    apart = so_far.isNull() | (micros_between(so_far, F.col("session_start")) >= gap_micros)
    return (sessions.withColumn("starts", apart.cast("int"))
            .withColumn("session_no", F.sum("starts").over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("user_id", "session_no").agg(
                F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                F.sum("n_pings").alias("n_pings")).select(COLUMNS))


def _process(spark: SparkSession, root: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("user_id", "_id", "updatedAt").persist()
        found = sess.session_table(sess.sessionize(rows, class_col=None), class_col=None).select(COLUMNS)
        if batch_id:
            earlier = current_sessions(spark, root, batch_id)
            found = found.unionByName(earlier.join(rows.select("user_id").distinct(), "user_id", "left_semi"))
        merge_sessions(found).write.mode("overwrite").parquet(f"{root}/sessions/batch_id={batch_id}")
        rows.unpersist()
    return handle


def current_sessions(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """Each user's sessions as their latest batch left them, or their latest one `before` a given batch."""
    out = spark.read.option("basePath", f"{root}/sessions").parquet(f"{root}/sessions/batch_id=*")
    if before is not None:
        out = out.where(F.col("batch_id") < before)
    last = out.groupBy("user_id").agg(F.max("batch_id").alias("batch_id"))
    return out.join(last, ["user_id", "batch_id"]).select(COLUMNS)


def start(spark: SparkSession, source_path: str, root: str, checkpoint: str, batch_bytes: int = BATCH_BYTES):
    stream = ping_files(spark, source_path, batch_bytes).where("user_id is not null").dropDuplicates(["_id"])
    with state_on_disk(spark):
        return (stream.writeStream.foreachBatch(_process(spark, root))
                .option("checkpointLocation", checkpoint)
                .trigger(availableNow=True).start())


def run_to_completion(spark: SparkSession, source_path: str, root: str | None = None,
                      checkpoint: str | None = None) -> DataFrame:
    """Process everything available now, then return the current sessions."""
    root = root or new_output_path(spark, "stream-sessions")
    checkpoint = checkpoint or f"{root}-checkpoint"
    start(spark, source_path, root, checkpoint).awaitTermination()
    return current_sessions(spark, root)
