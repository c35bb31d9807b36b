"""Approximate monitoring counts for very large tables.

HyperLogLog++ distinct counts and Greenwald-Khanna quantiles are mergeable
partial aggregates, so memory per group stays fixed whatever its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def user_device_counts(pings: DataFrame) -> DataFrame:
    return (pings.where(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(F.approx_count_distinct("device", DISTINCT_RSD).alias("approx_devices")))


def distinct_points(pings: DataFrame, places: DataFrame) -> DataFrame:
    """Per device, estimated distinct 3-decimal points; `places` as `place_counts` returns them."""
    points = places.groupBy("device").agg(F.approx_count_distinct(F.struct("lat_k", "lon_k"), DISTINCT_RSD).alias("approx_points"))
    devices = pings.where(F.col("device").isNotNull()).select("device").distinct()
    return devices.join(points, "device", "left").fillna(0, ["approx_points"])


def battery_median_by_period(pings: DataFrame) -> DataFrame:
    rows = pings.where(F.col("user_id").isNotNull() & F.col("battery").isNotNull())
    return rows.groupBy("user_id", "day_period").agg(
        F.percentile_approx("battery", 0.5, QUANTILE_ACCURACY).alias("approx_median"),
        F.count(F.lit(1)).alias("n"))
