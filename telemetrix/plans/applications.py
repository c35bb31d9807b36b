"""Behaviour as it was known when each loan application was made."""

from __future__ import annotations

import functools
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetrix.functions.text import is_blank
from telemetrix.operators import enrich
from telemetrix.operators.running import running_total
from telemetrix.schema import BRAND_BUCKETS, DAY_PERIODS, DEFAULT_EXCLUDED_USERS, PAGES


def _most_users_of_a_device(applications: DataFrame, pings: DataFrame) -> DataFrame:
    """Per application, the most users known by then on any device of the applicant."""
    met = pings.where("user_id is not null and device is not null").groupBy("device", "user_id").agg(
        F.min("createdAt").alias("at"))
    asked = applications.join(met, "user_id").where("at <= applied_at").select("user_id", "applied_at", "device")
    events = met.select("device", "at", F.lit(1).alias("new")).unionByName(
        asked.select("device", F.col("applied_at").alias("at"), F.lit(0).alias("new")).distinct())
    counted = running_total(events.withColumn("day", F.to_date("at")), ["device"], "day",
                            ["at", F.desc("new")], "new", "n_users").where("new = 0")
    return asked.join(counted.select("device", F.col("at").alias("applied_at"), "n_users"), ["device", "applied_at"]).groupBy(
        "user_id", "applied_at").agg(F.max("n_users").alias("max_device_users"))


def application_features_as_of(targets: DataFrame, pings: DataFrame,
                               excluded: Iterable[int] = DEFAULT_EXCLUDED_USERS) -> DataFrame:
    """One row per application with features of the pings that had arrived by then.

    A ping is counted once, at the applicant's first application after it
    arrived, and later applications add up the earlier ones. So the work does
    not grow with pings times applications. `pings` holds every ping once.
    """
    applications = targets.select("user_id", "applied_at").where(~F.col("user_id").isin(list(excluded))).distinct()
    # People apply a handful of times, so their application times fit in one row.
    times = applications.groupBy("user_id").agg(F.collect_list("applied_at").alias("times"))
    known = (enrich.with_page(enrich.with_brand_bucket(enrich.with_time_parts(pings))).join(times, "user_id")
             .withColumn("applied_at", F.array_min(F.filter("times", lambda t: t >= F.col("createdAt"))))
             .where("applied_at is not null"))

    memory = F.col("memory_used").isNotNull() & F.col("memory_total").isNotNull()
    disk = F.col("disk_available").isNotNull() & F.col("disk_total").isNotNull()
    lock = F.col("pin_or_fingerprint_set")
    periods = {f"Associated_User_{p}_Count": F.count_if(F.col("day_period") == p) for p in DAY_PERIODS}
    brands = {f"user_associated_brand_{b}_count": F.count_if(F.col("brand_bucket") == b) for b in BRAND_BUCKETS}
    pages = {f"user_page_visit_{p}": F.count_if(F.col("page") == p) for p in PAGES}
    sums = periods | brands | pages | {
        "Total_Entries": F.count("*"),
        "memory_used": F.sum(F.when(memory, F.col("memory_used"))),
        "memory_total": F.sum(F.when(memory, F.col("memory_total"))),
        "disk_available": F.sum(F.when(disk, F.col("disk_available"))),
        "disk_total": F.sum(F.when(disk, F.col("disk_total"))),
        "locked": F.count_if(lock == "yes"),
        "lock_known": F.count_if(lock.isNotNull() & ~is_blank(lock)),
    }
    at = ["user_id", "applied_at"]
    parts = [known.groupBy(at).agg(*[c.alias(name) for name, c in sums.items()])]
    for value, name in (("minute_of_day", "total_timings"), ("device", "associated_devices")):
        first = known.where(F.col(value).isNotNull()).groupBy("user_id", value).agg(F.min("applied_at").alias("applied_at"))
        parts.append(first.groupBy(at).agg(F.count("*").alias(name)))
    gained = functools.reduce(lambda a, b: a.join(b, at, "left"), parts, applications)

    so_far = Window.partitionBy("user_id").orderBy("applied_at").rowsBetween(Window.unboundedPreceding, 0)
    totals = gained.select(*at, *[F.sum(F.coalesce(c, F.lit(0))).over(so_far).alias(c) for c in gained.columns[2:]])
    seen = {b: (F.col(b) > 0).cast("int") for b in brands}

    def percent(part: str, whole: str):
        return F.try_divide(100.0 * F.col(part), F.col(whole))

    return totals.join(_most_users_of_a_device(applications, pings), at, "left").select(
        *at, *periods, "Total_Entries", "total_timings", "associated_devices",
        percent("memory_used", "memory_total").alias("memory_pct"),
        percent("disk_available", "disk_total").alias("disk_pct"),
        F.coalesce(F.try_divide("locked", "lock_known"), F.lit(0.0)).alias("pin_or_fingerprint_ratio"),
        *[c.alias(b) for b, c in seen.items()],
        functools.reduce(lambda a, b: a + b, seen.values()).cast("long").alias("user_total_brands"),
        *pages, F.col("Total_Entries").alias("user_total_page_visits"),
        F.coalesce("max_device_users", F.lit(0)).cast("long").alias("max_device_users"))
