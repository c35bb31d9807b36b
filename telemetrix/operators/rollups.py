"""Device values rolled up to the users of each device.

Device values are summed over a user's pings, so a device counts once per
ping of the user on it: a join of the (user, device, n_pings) edge table with
one row per device, then a grouped sum. Nothing is formed per ping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def weighted_rollup(edges: DataFrame, device_values: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Per user: sum over edges of n_pings * device value; {out_name: device_col}."""
    joined = edges.join(device_values, "device")
    return joined.groupBy("user_id").agg(*[
        F.sum(F.col("n_pings") * F.coalesce(F.col(src), F.lit(0))).cast("long").alias(out)
        for out, src in columns.items()])


def max_rollup(edges: DataFrame, device_values: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Per user: maximum over their distinct devices of a device value."""
    joined = edges.select("user_id", "device").join(device_values, "device")
    return joined.groupBy("user_id").agg(*[
        F.max(F.col(src)).alias(out) for out, src in columns.items()])


def with_users(users: DataFrame, rolled: DataFrame, columns: list[str], default=0) -> DataFrame:
    """Every user of `users`, with `default` where the user has no device rows."""
    return users.join(rolled, "user_id", "left").fillna(default, subset=columns)
