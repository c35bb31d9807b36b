"""Per-ping derivations and group-wise fills.

Fills use statistics of a key (device or user). They are computed with a
`groupBy(key)` that combines partial aggregates map-side, then joined back on
the key. A window partitioned by the key would put all rows of one key in
one task; the join lets adaptive execution split a hot key (such as a store
demo handset) across tasks.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetrix.functions import geo, text, time


def attach_key_values(df: DataFrame, key: str, values: dict[str, Column]) -> DataFrame:
    """Aggregate `values` over rows with a non-null key and join them back.

    Rows whose key is NULL form no group and get NULL values.
    """
    stats = df.where(F.col(key).isNotNull()).groupBy(key).agg(
        *[c.alias(name) for name, c in values.items()])
    return df.join(stats, on=key, how="left")


def mode_of(c: Column) -> Column:
    """Most frequent non-null value; ties go to the lowest value."""
    return F.mode(c, True)


def non_blank(c: Column) -> Column:
    return text.blank_to_null(c)


def with_time_parts(df: DataFrame, ts: str = "updatedAt") -> DataFrame:
    return df.withColumns({
        "day_period": time.day_period(F.col(ts)),
        "minute_of_day": time.minute_of_day(F.col(ts)),
        "second_of_day": time.second_of_day(F.col(ts)),
    })


# Device statistics used by the fills, by name.
def device_fill_exprs(which: set[str]) -> dict[str, Column]:
    exprs = {
        "dev_speed": F.avg("speed"),
        "dev_altitude": F.avg("altitude"),
        "dev_lat_k": mode_of(geo.grid3(F.col("latitude"))),
        "dev_lon_k": mode_of(geo.grid3(F.col("longitude"))),
        "dev_carrier": mode_of(non_blank(F.col("carrier"))),
        "dev_os": mode_of(text.clean_os_version(F.col("os_version"))),
        "dev_build": F.median("build"),
    }
    return {k: v for k, v in exprs.items() if k in which}


SENSOR_DEVICE = {"dev_speed", "dev_altitude"}
COORD_DEVICE = {"dev_lat_k", "dev_lon_k"}


def impute_sensor_means(pings: DataFrame) -> DataFrame:
    """Fill speed and altitude: device mean, then user mean of the values so
    far, then 0. Negative readings such as -1 are ordinary values."""
    df = attach_key_values(pings, "device", device_fill_exprs(SENSOR_DEVICE))
    df = df.withColumns({
        "speed_dev": F.coalesce("speed", "dev_speed"),
        "altitude_dev": F.coalesce("altitude", "dev_altitude"),
    })
    df = attach_key_values(df, "user_id", {
        "usr_speed": F.avg("speed_dev"), "usr_altitude": F.avg("altitude_dev")})
    return df.withColumns({
        "speed_filled": F.coalesce("speed_dev", "usr_speed", F.lit(0.0)),
        "altitude_filled": F.coalesce("altitude_dev", "usr_altitude", F.lit(0.0)),
    }).drop("dev_speed", "dev_altitude", "speed_dev", "altitude_dev", "usr_speed", "usr_altitude")


def with_coordinate_fill(pings: DataFrame) -> DataFrame:
    """Snap coordinates to the 3-decimal grid and fill a missing axis with the
    device's most frequent grid value. Adds `lat_k`, `lon_k` (integer keys),
    `lat3`, `lon3` and `located`."""
    df = attach_key_values(pings, "device", device_fill_exprs(COORD_DEVICE))
    return finish_coordinate_fill(df)


def finish_coordinate_fill(df: DataFrame) -> DataFrame:
    lat_k = F.coalesce(geo.grid3(F.col("latitude")), F.col("dev_lat_k"))
    lon_k = F.coalesce(geo.grid3(F.col("longitude")), F.col("dev_lon_k"))
    df = df.withColumns({"lat_k": lat_k, "lon_k": lon_k})
    return df.withColumns({
        "lat3": geo.from_grid3(F.col("lat_k")),
        "lon3": geo.from_grid3(F.col("lon_k")),
        "located": F.col("lat_k").isNotNull() & F.col("lon_k").isNotNull(),
    }).drop("dev_lat_k", "dev_lon_k")


def impute_coordinates(pings: DataFrame) -> DataFrame:
    """Located pings only: rows that still lack an axis after the fill are dropped."""
    return with_coordinate_fill(pings).where("located")


def with_carrier_bucket(df: DataFrame) -> DataFrame:
    """Fill a missing carrier from the device's most frequent carrier text, then bucket it."""
    df = attach_key_values(df, "device", device_fill_exprs({"dev_carrier"}))
    return finish_carrier(df)


def finish_carrier(df: DataFrame) -> DataFrame:
    filled = F.coalesce(non_blank(F.col("carrier")), F.col("dev_carrier"))
    df = df.withColumn("_carrier_letters", text.carrier_letters(filled))
    return (df.withColumn("carrier_bucket", text.carrier_bucket_of_letters(F.col("_carrier_letters")))
            .drop("dev_carrier", "_carrier_letters"))


def with_known_carrier(df: DataFrame) -> DataFrame:
    """`known_carrier`: the bucket of the carrier as sent; null where none is."""
    sent = non_blank(F.col("carrier"))
    return df.withColumn("known_carrier", F.when(sent.isNotNull(), text.carrier_bucket(sent)))


def with_brand_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("brand_bucket", text.brand_bucket(F.col("brand")))


def with_page(df: DataFrame) -> DataFrame:
    return df.withColumn("page", text.url_page(F.col("url")))


def with_os_number(df: DataFrame) -> DataFrame:
    """Fill a missing OS version from the device's most frequent version text, then parse it."""
    df = attach_key_values(df, "device", device_fill_exprs({"dev_os"}))
    return finish_os(df)


def finish_os(df: DataFrame) -> DataFrame:
    filled = F.coalesce(text.clean_os_version(F.col("os_version")), F.col("dev_os"))
    return df.withColumn("os_version_num", text.os_version_number(filled)).drop("dev_os")


def with_language(df: DataFrame) -> DataFrame:
    """Fill a missing locale from the user's most frequent locale, then keep its language."""
    df = attach_key_values(df, "user_id", {"usr_locale": mode_of(non_blank(F.col("preferred_locale")))})
    return finish_language(df)


def finish_language(df: DataFrame) -> DataFrame:
    filled = F.coalesce(non_blank(F.col("preferred_locale")), F.col("usr_locale"))
    return df.withColumn("language", text.locale_language(filled)).drop("usr_locale")


#: What `enrich` can add, with the ping columns and the device statistics each part reads.
PARTS = {
    "time": ({"updatedAt"}, set()),
    "page": ({"url"}, set()),
    "brand": ({"brand"}, set()),
    "carrier": ({"carrier"}, {"dev_carrier"}),
    "os": ({"os_version"}, {"dev_os"}),
    "language": ({"preferred_locale"}, set()),
    "sensors": ({"speed", "altitude"}, SENSOR_DEVICE),
    "coordinates": ({"latitude", "longitude"}, COORD_DEVICE),
    "build": ({"build"}, {"dev_build"}),
}
ALL_PARTS = frozenset(PARTS)


def columns_for(parts: Iterable[str]) -> set[str]:
    """The ping columns that the given parts of `enrich` read."""
    return {"_id", "user_id", "device", "updatedAt"}.union(*(PARTS[p][0] for p in parts))


def enrich(pings: DataFrame, parts: Iterable[str] = ALL_PARTS) -> DataFrame:
    """Distinct canonical pings with the given parts: time parts, page, brand and
    carrier buckets, OS version number, language, filled speed and altitude,
    filled coordinates, and the device build median.

    At most one join per key, and none for parts that need no statistics.
    """
    parts = set(parts)
    device = set().union(*(PARTS[p][1] for p in parts))
    df = attach_key_values(pings, "device", device_fill_exprs(device)) if device else pings
    by_user = {}
    if "sensors" in parts:
        df = df.withColumns({c: F.coalesce(c.removesuffix("_dev"), "dev_" + c.removesuffix("_dev")) for c in ("speed_dev", "altitude_dev")})
        by_user |= {"usr_speed": F.avg("speed_dev"), "usr_altitude": F.avg("altitude_dev")}
    if "language" in parts:
        by_user["usr_locale"] = mode_of(non_blank(F.col("preferred_locale")))
    if by_user:
        df = attach_key_values(df, "user_id", by_user)
    if "sensors" in parts:
        df = df.withColumns({
            "speed_filled": F.coalesce("speed_dev", "usr_speed", F.lit(0.0)),
            "altitude_filled": F.coalesce("altitude_dev", "usr_altitude", F.lit(0.0)),
        }).drop("dev_speed", "dev_altitude", "speed_dev", "altitude_dev", "usr_speed", "usr_altitude")
    if "build" in parts:
        df = df.withColumnRenamed("dev_build", "device_build")
    for part, finish in (("coordinates", finish_coordinate_fill), ("carrier", finish_carrier), ("os", finish_os),
                         ("language", finish_language), ("brand", with_brand_bucket), ("page", with_page), ("time", with_time_parts)):
        if part in parts:
            df = finish(df)
    return df
