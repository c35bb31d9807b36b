"""Per-user and per-device profiles over enriched pings.

Each function returns aggregate expressions, so one `groupBy(key).agg(...)`
can compute many feature families in a single pass. Distinct counts over
closed vocabularies are sums of 0/1 presence flags; distinct counts over
small bounded domains (clock minutes, OS versions, languages) use the size of
a partially merged set. Both avoid the row replication Spark uses for several
exact DISTINCT aggregates in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from telemetrix.functions import text
from telemetrix.schema import BRAND_BUCKETS, CARRIER_BUCKETS, DAY_PERIODS, PAGES


def _flag(cond: Column) -> Column:
    return F.max(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("int")


def period_counts(prefix: str) -> list[Column]:
    """`{prefix}_{P}_Count`: rows per day period."""
    return [F.count_if(F.col("day_period") == p).alias(f"{prefix}_{p}_Count") for p in DAY_PERIODS]


def brand_flags(flag_name, total_name: str) -> list[Column]:
    flags = [_flag(F.col("brand_bucket") == b).alias(flag_name(b)) for b in BRAND_BUCKETS]
    total = sum((_flag(F.col("brand_bucket") == b) for b in BRAND_BUCKETS), F.lit(0))
    return flags + [total.cast("long").alias(total_name)]


def carrier_flags(flag_name, total_name: str) -> list[Column]:
    flags = [_flag(F.col("carrier_bucket") == c).alias(flag_name(c)) for c in CARRIER_BUCKETS]
    total = sum((_flag(F.col("carrier_bucket") == c) for c in CARRIER_BUCKETS), F.lit(0))
    return flags + [total.cast("long").alias(total_name)]


def device_carrier_flags() -> list[Column]:
    """0/1 presence of each carrier bucket per device, from `known_carrier`.

    A ping without a carrier takes the device's most frequent one, which is
    among those present anyway; only a device that never names a carrier
    counts as Other for it. So no ping needs the device's statistics.
    """
    flags = {c: _flag(F.col("known_carrier") == c) for c in CARRIER_BUCKETS}
    flags["Other"] = F.greatest(flags["Other"], (F.count("known_carrier") == 0).cast("int"))
    total = sum(flags.values(), F.lit(0)).cast("long")
    return [flag.alias(f"device_carriers_{c}") for c, flag in flags.items()] + [total.alias("device_total_carriers")]


def page_counts(prefix: str, total_name: str) -> list[Column]:
    cols = [F.count_if(F.col("page") == u).alias(f"{prefix}_{u}") for u in PAGES]
    return cols + [F.count(F.lit(1)).alias(total_name)]


def health_ratios() -> list[Column]:
    """memory_pct, disk_pct: 100 * sum(part) / sum(whole) over rows having both;
    pin_or_fingerprint_ratio: share of exactly 'yes' among non-blank readings."""
    mem_ok = F.col("memory_used").isNotNull() & F.col("memory_total").isNotNull()
    disk_ok = F.col("disk_available").isNotNull() & F.col("disk_total").isNotNull()
    pin = F.col("pin_or_fingerprint_set")
    pin_seen = pin.isNotNull() & ~text.is_blank(pin)
    return [
        (F.lit(100.0) * F.try_divide(F.sum(F.when(mem_ok, F.col("memory_used"))),
                                     F.nullif(F.sum(F.when(mem_ok, F.col("memory_total"))), F.lit(0.0))))
        .alias("memory_pct"),
        (F.lit(100.0) * F.try_divide(F.sum(F.when(disk_ok, F.col("disk_available"))),
                                     F.nullif(F.sum(F.when(disk_ok, F.col("disk_total"))), F.lit(0.0))))
        .alias("disk_pct"),
        F.coalesce(F.try_divide(F.count_if(pin == F.lit("yes")).cast("double"),
                                F.nullif(F.count_if(pin_seen), F.lit(0)).cast("double")),
                   F.lit(0.0)).alias("pin_or_fingerprint_ratio"),
    ]


def entry_and_timing_counts() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("Total_Entries"),
        F.size(F.collect_set("minute_of_day")).cast("long").alias("total_timings"),
    ]


def os_version_summary() -> list[Column]:
    return [
        F.size(F.collect_set("os_version_num")).cast("long").alias("different_os_versions"),
        F.max("os_version_num").alias("latest_os_version"),
    ]


def locale_diversity() -> list[Column]:
    return [F.size(F.collect_set("language")).cast("long").alias("different_locales")]


def first_reading() -> list[Column]:
    """Readings of the earliest ping by (updatedAt, _id)."""
    first = F.min_by(
        F.struct(F.col("speed_filled").alias("speed"), F.col("altitude_filled").alias("altitude"),
                 F.col("battery_state").alias("battery_state")),
        F.struct("updatedAt", "_id"))
    return [first.alias("first")]


def first_reading_columns() -> list[Column]:
    return [F.col("first.speed").alias("speed"), F.col("first.altitude").alias("altitude"),
            F.col("first.battery_state").alias("battery_state")]


def own_battery_medians() -> list[Column]:
    """Exact median battery per day period; NULL where the period has no reading."""
    return [F.median(F.when(F.col("day_period") == p, F.col("battery"))).alias(f"own_{p}")
            for p in DAY_PERIODS]


def build_median() -> list[Column]:
    """Median over the user's rows of their device's median build."""
    return [F.median("device_build").alias("Phone_Build_Median")]


#: Ping columns that `user_profile_aggs` reads besides those behind derived ones.
READINGS = ("battery", "battery_state", "speed", "altitude", "memory_used", "memory_total", "disk_available", "disk_total",
            "pin_or_fingerprint_set")


def sent_locales() -> list[Column]:
    """`different_locales` from locales as sent.

    A ping without one takes the user's most frequent locale, which is among
    them anyway; only a user who never sends one has the default language.
    """
    sent = text.blank_to_null(F.col("preferred_locale"))
    languages = F.collect_set(F.when(sent.isNotNull(), text.locale_language(sent)))
    return [F.greatest(F.size(languages), F.lit(1)).cast("long").alias("different_locales")]


def first_ping() -> list[Column]:
    """Device and readings, as sent, of the earliest ping by (updatedAt, _id)."""
    return [F.min_by(F.struct("device", "speed", "altitude", "battery_state"), F.struct("updatedAt", "_id")).alias("first")]


def user_profile_aggs() -> list[Column]:
    """Everything that a user's own pings tell without any statistic of a device, in one pass."""
    return (
        period_counts("Associated_User")
        + brand_flags(lambda b: f"user_associated_brand_{b}_count", "user_total_brands")
        + page_counts("user_page_visit", "user_total_page_visits")
        + health_ratios()
        + entry_and_timing_counts()
        + sent_locales()
        + first_ping()
        + own_battery_medians()
    )


def device_profile_aggs() -> list[Column]:
    """Device columns rolled up to users, in one pass over a device's pings."""
    return (
        period_counts("Device")
        + brand_flags(lambda b: f"device_brand_{b}_count", "device_total_brands")
        + device_carrier_flags()
        + page_counts("device_page_visit", "device_total_page_visits")
    )
