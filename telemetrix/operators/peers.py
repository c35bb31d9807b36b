"""Day-period battery medians with gaps filled from co-users of the same devices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetrix.schema import DAY_PERIODS


def _own_long(own: DataFrame) -> DataFrame:
    """(user_id, day_period, med) for every user and period; `med` is null where the user has none."""
    stacked = F.explode(F.array(*[
        F.struct(F.lit(p).alias("day_period"), F.col(f"own_{p}").alias("med")) for p in DAY_PERIODS]))
    return own.select("user_id", stacked.alias("s")).select("user_id", "s.day_period", "s.med")


def _subsets(devices: Column) -> Column:
    """Every non-empty subset of an array, its order kept."""
    masks = F.sequence(F.lit(1).cast("long"), F.pow(F.lit(2), F.size(devices)).cast("long") - 1)
    return F.transform(masks, lambda mask: F.filter(devices, lambda _, i: F.getbit(mask, i) == 1))


def peer_battery_fill(own: DataFrame, edges: DataFrame, few: int = 8) -> DataFrame:
    """Median of co-users' own medians for each (user, period) lacking one.

    `own`: one row per user with `own_{P}` columns; `edges`: distinct
    (user_id, device). The user itself has no value for such a period, so
    it never contributes.

    Users with the same shared devices have the same co-users, so each set of
    devices is filled once. No pairs of users are formed: the users of any
    device in a set are counted, value by value, by adding those of each
    device, taking off those who hold two of them, adding those who hold three,
    and so on. Only people who share more than `few` devices, whose subsets
    would be too many, are matched with their co-users one by one.
    """
    shared = edges.groupBy("device").agg(F.count("*").alias("n")).where("n > 1").select("device")
    held = edges.join(shared, "device").groupBy("user_id").agg(F.sort_array(F.collect_list("device")).alias("devices"))
    values = held.join(_own_long(own), "user_id")
    known, needs = values.where("med is not null"), values.where("med is null").drop("med")
    sets = needs.select("devices", "day_period").distinct()
    is_few = F.size("devices") <= few

    def by_subset(rows: DataFrame) -> DataFrame:
        return rows.where(is_few).withColumn("subset", F.explode(_subsets(F.col("devices"))))

    holders = by_subset(known).groupBy("subset", "day_period", "med").agg(F.count("*").alias("n"))
    counted = by_subset(sets).join(holders, ["subset", "day_period"]).select(
        "devices", "day_period", "med", F.when(F.size("subset") % 2 == 1, F.col("n")).otherwise(-F.col("n")).alias("n"))

    def one_by_one(some_sets: DataFrame, some_users: DataFrame) -> DataFrame:
        users = some_users.select("user_id", "day_period", "med", F.explode("devices").alias("device"))
        return (some_sets.withColumn("device", F.explode("devices")).join(users, ["device", "day_period"])
                .select("devices", "day_period", "user_id", "med").distinct()
                .select("devices", "day_period", "med", F.lit(1).cast("long").alias("n")))

    everyone = counted.unionByName(one_by_one(sets.where(~is_few), known)).unionByName(
        one_by_one(sets.where(is_few), known.where(~is_few)))
    fills = (everyone.groupBy("devices", "day_period", "med").agg(F.sum("n").alias("n")).where("n > 0")
             .groupBy("devices", "day_period").agg(F.percentile("med", 0.5, F.col("n")).alias("fill")))
    return needs.join(fills, ["devices", "day_period"]).select("user_id", "day_period", "fill")


def battery_by_day_period(own: DataFrame, edges: DataFrame, few: int = 8) -> DataFrame:
    """{P}_Battery: own median, else co-users' median, else 0; `few` as in `peer_battery_fill`."""
    fills = peer_battery_fill(own, edges, few)
    wide = fills.groupBy("user_id").pivot("day_period", DAY_PERIODS).agg(F.first("fill"))
    wide = wide.select("user_id", *[F.col(p).alias(f"fill_{p}") for p in DAY_PERIODS])
    out = own.join(wide, "user_id", "left")
    return out.select("user_id", *[
        F.coalesce(F.col(f"own_{p}"), F.col(f"fill_{p}"), F.lit(0.0)).alias(f"{p}_Battery")
        for p in DAY_PERIODS])
