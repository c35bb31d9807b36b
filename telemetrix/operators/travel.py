"""Moves that nobody can have made: accounts used by several people, or faked locations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetrix.functions.geo import great_circle_km
from telemetrix.functions.time import micros_between


def impossible_travel(pings: DataFrame, speed_kmh: float = 900.0, slack_km: float = 1.0) -> DataFrame:
    """Consecutive located pings of a user that are further apart than `speed_kmh` allows.

    `slack_km` allows for inexact positions. Pings follow each other by clock
    time, then `_id`, so a ping stored late counts where it belongs. Positions
    off the globe or at exactly (0, 0) are failed fixes. A user's pings are
    compared hour by hour and the hours then linked, so an account used by a
    crowd is not ordered in one task. `pings` holds every ping once.
    """
    rows = (pings.where("user_id is not null and latitude between -90 and 90 and longitude between -180 and 180 "
                        "and not (latitude = 0 and longitude = 0)")
            .select("user_id", F.struct(F.to_date("updatedAt").alias("day"), F.hour("updatedAt").alias("hour")).alias("hour"),
                    F.struct("updatedAt", "_id", "latitude", "longitude", "device").alias("to")))
    hours = rows.groupBy("user_id", "hour").agg(F.max("to").alias("last")).select(
        "user_id", "hour", F.lag("last").over(Window.partitionBy("user_id").orderBy("hour")).alias("before"))
    within = F.lag("to").over(Window.partitionBy("user_id", "hour").orderBy("to"))
    pairs = rows.withColumn("previous", within).join(hours, ["user_id", "hour"]).withColumn(
        "from", F.coalesce("previous", "before"))

    def between(measure, *fields: str) -> Column:
        return measure(*[F.col(f"{end}.{field}") for end in ("from", "to") for field in fields])

    return pairs.where("from is not null").select(
        "user_id", F.col("from._id").alias("from_id"), F.col("to._id").alias("to_id"),
        between(great_circle_km, "latitude", "longitude").alias("distance_km"),
        (between(micros_between, "updatedAt") / 1e6).alias("seconds"),
        F.coalesce(F.col("from.device") == F.col("to.device"), F.lit(False)).alias("same_device"),
    ).where(F.col("distance_km") > slack_km + speed_kmh * F.col("seconds") / 3600)
