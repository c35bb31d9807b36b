"""Activity sessions and per-class pivots of classed pings.

Sessionising needs each row's predecessor in time. A window over the whole
user would put all of one user's rows in one task, so rows are windowed per
(user, time bucket) and each bucket's first row takes its predecessor from the
previous non-empty bucket's last row, found on a small bucket-level table.
Session numbers are a per-bucket running count plus an offset summed over the
user's earlier buckets. Bucket-level tables have at most one row per user per
bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetrix.functions.time import micros_between
from telemetrix.schema import CLASSES

GAP_MICROS = 1801 * 1_000_000


def sessionize(rows: DataFrame, class_col: str | None = "location_class",
               bucket: str = "hour", gap_micros: int = GAP_MICROS) -> DataFrame:
    """Number sessions per user.

    A row starts a session when it is the user's first, when `class_col`
    differs from the previous row's, or when its `updatedAt` is at least
    `gap_micros` after the previous row's. Rows are ordered by (updatedAt, _id).
    Adds `session_no` (1-based per user).
    """
    cls = F.col(class_col) if class_col else F.lit(None).cast("string")
    df = rows.withColumn("_cls", cls).withColumn("_bkt", F.date_trunc(bucket, F.col("updatedAt")))
    in_bucket = Window.partitionBy("user_id", "_bkt").orderBy("updatedAt", "_id")
    df = df.withColumns({
        "_prev_ts": F.lag("updatedAt").over(in_bucket),
        "_prev_cls": F.lag("_cls").over(in_bucket),
    })
    last = (df.groupBy("user_id", "_bkt")
            .agg(F.max_by(F.struct(F.col("updatedAt").alias("ts"), F.col("_cls").alias("cls")),
                          F.struct("updatedAt", "_id")).alias("_last")))
    by_bucket = Window.partitionBy("user_id").orderBy("_bkt")
    last = last.withColumn("_before", F.lag("_last").over(by_bucket)).drop("_last")
    df = df.join(last, ["user_id", "_bkt"], "left")
    first_in_bucket = F.col("_prev_ts").isNull()
    prev_ts = F.when(first_in_bucket, F.col("_before.ts")).otherwise(F.col("_prev_ts"))
    prev_cls = F.when(first_in_bucket, F.col("_before.cls")).otherwise(F.col("_prev_cls"))
    starts = (prev_ts.isNull()
              | (micros_between(prev_ts, F.col("updatedAt")) >= F.lit(gap_micros)))
    if class_col:
        starts = starts | ~prev_cls.eqNullSafe(F.col("_cls"))
    df = df.withColumn("_start", starts.cast("int"))
    df = df.withColumn("_local_no", F.sum("_start").over(
        in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    offsets = (df.groupBy("user_id", "_bkt").agg(F.sum("_start").alias("_starts"))
               .withColumn("_offset", F.coalesce(F.sum("_starts").over(
                   by_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .drop("_starts"))
    df = df.join(offsets, ["user_id", "_bkt"], "left")
    return (df.withColumn("session_no", (F.col("_offset") + F.col("_local_no")).cast("long"))
            .drop("_cls", "_bkt", "_prev_ts", "_prev_cls", "_before", "_start", "_local_no", "_offset"))


def session_table(numbered: DataFrame, class_col: str | None = "location_class") -> DataFrame:
    """One row per session: class, first and last time, pings, minutes spent."""
    aggs = [F.min("updatedAt").alias("session_start"), F.max("updatedAt").alias("session_end"),
            F.count(F.lit(1)).alias("n_pings")]
    if class_col:
        aggs.insert(0, F.first(class_col).alias(class_col))
    out = numbered.groupBy("user_id", "session_no").agg(*aggs)
    return out.withColumn(
        "time_spent", micros_between(F.col("session_start"), F.col("session_end")) / F.lit(60_000_000.0))


def dwell_by_location(sessions: DataFrame) -> DataFrame:
    """Median of the distinct session lengths per location class; 0 if none."""
    distinct = sessions.select("user_id", "location_class", "time_spent").distinct()
    return distinct.groupBy("user_id").agg(*[
        F.coalesce(F.median(F.when(F.col("location_class") == f"class_{k}", F.col("time_spent"))),
                   F.lit(0.0)).alias(f"time_spent_location_class_{k}") for k in CLASSES])


def _median0(cond: Column, value: str) -> Column:
    return F.coalesce(F.median(F.when(cond, F.col(value))), F.lit(0.0))


def battery_by_location_timing_aggs() -> list[Column]:
    return [_median0((F.col("location_class") == f"class_{k}") & (F.col("timing_class") == f"class_{j}"),
                     "battery").alias(f"battery_location_{k}_timing_{j}")
            for k in CLASSES for j in CLASSES]


def sensors_by_class_aggs(class_col: str, label: str) -> list[Column]:
    out = []
    for name, value in (("battery", "battery"), ("speed", "speed_filled"), ("altitude", "altitude_filled")):
        for k in CLASSES:
            out.append(_median0(F.col(class_col) == f"class_{k}", value).alias(f"{name}_{label}_class_{k}"))
    return out


def entries_by_class_aggs(class_col: str, label: str) -> list[Column]:
    return [F.count_if(F.col(class_col) == f"class_{k}").alias(f"entries_{label}_class_{k}") for k in CLASSES]


def entries_of_classes(class_col: str, label: str) -> list[Column]:
    """The same from a table of classed places or times with their `n_pings`."""
    return [F.sum(F.when(F.col(class_col) == f"class_{k}", F.col("n_pings")).otherwise(0)).alias(f"entries_{label}_class_{k}")
            for k in CLASSES]
