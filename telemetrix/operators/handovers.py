"""Who used each handset from when to when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetrix.operators.running import running_total


def device_user_history(pings: DataFrame) -> DataFrame:
    """One row per stint: a longest run of a device's pings that all come from one user.

    Pings are ordered by clock time, then `_id`. `returning` tells whether the
    user had an earlier stint on the device: a phone sold on has none, a shared
    one has many. A device's pings are compared hour by hour and the hours then
    linked, so a much-used demo handset is not ordered in one task.
    """
    rows = (pings.where("user_id is not null and device is not null")
            .select("_id", "user_id", "device", "updatedAt").distinct()
            .withColumn("hour", F.struct(F.to_date("updatedAt").alias("day"), F.hour("updatedAt").alias("hour"))))
    last = rows.groupBy("device", "hour").agg(F.max_by("user_id", F.struct("updatedAt", "_id")).alias("last"))
    hours = last.select("device", "hour", F.lag("last").over(
        Window.partitionBy("device").orderBy("hour")).alias("user_before"))
    within = F.lag("user_id").over(Window.partitionBy("device", "hour").orderBy("updatedAt", "_id"))
    changed = rows.withColumn("previous", within).join(hours, ["device", "hour"]).withColumn(
        "starts", (~F.col("user_id").eqNullSafe(F.coalesce("previous", "user_before"))).cast("long"))
    stints = running_total(changed, ["device"], "hour", ["updatedAt", "_id"], "starts", "stint_no").groupBy(
        "device", "stint_no", "user_id").agg(
            F.min("updatedAt").alias("first_ping"), F.max("updatedAt").alias("last_ping"), F.count("*").alias("n_pings"))
    first = stints.groupBy("device", "user_id").agg(F.min("stint_no").alias("first_stint"))
    return stints.join(first, ["device", "user_id"]).select(
        "device", "stint_no", "user_id", "first_ping", "last_ping", "n_pings",
        (F.col("stint_no") > F.col("first_stint")).alias("returning"))
