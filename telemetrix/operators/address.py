"""Address enrichment of a user's usual location.

The address cache stores earlier reverse-geocoding answers keyed by a
"lat,lon" text; answers are UTF-8 JSON objects. A point is looked up by an
exact 4-decimal grid match; points the cache cannot answer take the nearest
known place within a radius (a grid-cell equi-join, no pairwise search).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetrix.functions import geo
from telemetrix.functions.text import is_json_object
from telemetrix.schema import ADDRESS_KEYS

# Two decimal numbers separated by a comma and optional spaces.
LAT_LONG_PATTERN = r"^\s*([-+]?[0-9]+(?:\.[0-9]*)?)\s*,\s*([-+]?[0-9]+(?:\.[0-9]*)?)\s*$"


def parse_cache(cache: DataFrame) -> DataFrame:
    """Adds `address_json` (text), `address_keys` (top-level keys, NULL unless
    the text is a JSON object), `valid`, and the grid keys `lat4`, `lon4`."""
    text = F.col("address").cast("string")
    keys = F.when(is_json_object(text), F.array_distinct(F.json_object_keys(text)))
    matched = F.regexp_like(F.col("lat_long"), F.lit(LAT_LONG_PATTERN))
    lat = F.regexp_extract("lat_long", LAT_LONG_PATTERN, 1).try_cast("double")
    lon = F.regexp_extract("lat_long", LAT_LONG_PATTERN, 2).try_cast("double")
    return cache.withColumns({
        "address_json": text,
        "address_keys": keys,
        "valid": keys.isNotNull(),
        "lat4": F.when(matched, geo.grid4(lat)),
        "lon4": F.when(matched, geo.grid4(lon)),
    })


def key_flags(keys_col: str = "address_keys") -> list:
    """address_{K}_specific: 1 when key K is present (any value), else 0."""
    return [F.array_contains(F.col(keys_col), k).cast("int").alias(f"address_{k}_specific")
            for k in ADDRESS_KEYS]


def address_cache_flags(cache: DataFrame) -> DataFrame:
    parsed = parse_cache(cache)
    return parsed.select("lat_long", "valid", *key_flags())


def address_key_list(cache: DataFrame) -> DataFrame:
    parsed = parse_cache(cache).where("valid")
    return parsed.select("lat_long", F.explode("address_keys").alias("address_key"))


def cache_answers(cache: DataFrame) -> DataFrame:
    """One answer per grid key: the lowest address text among valid rows."""
    parsed = parse_cache(cache).where(F.col("valid") & F.col("lat4").isNotNull() & F.col("lon4").isNotNull())
    return (parsed.groupBy("lat4", "lon4")
            .agg(F.min_by(F.struct("lat_long", "address_json", "address_keys"),
                          F.struct("address_json", "lat_long")).alias("a"))
            .select("lat4", "lon4", "a.lat_long", "a.address_json", "a.address_keys"))


def address_lookup(modal: DataFrame, cache: DataFrame) -> DataFrame:
    """Users whose modal point has a cache answer: user_id, lat_long, address_json, address_keys."""
    return modal.join(cache_answers(cache), ["lat4", "lon4"]).select(
        "user_id", "lat_long", "address_json", "address_keys")


def cache_misses(modal: DataFrame, cache: DataFrame) -> DataFrame:
    """Modal points (one row per user) without a cache answer."""
    return modal.join(cache_answers(cache).select("lat4", "lon4"), ["lat4", "lon4"], "left_anti")


def nearest_place(points: DataFrame, places: DataFrame, radius: float) -> DataFrame:
    """Nearest place within `radius` degrees of each user's point (ties: lowest place_id).

    Places are bucketed into square cells of side `radius`; a point looks only
    at its own and the eight neighbouring cells, which contain every place
    within the radius.
    """
    cell = F.lit(float(radius))
    pl = places.select(
        "place_id", F.col("latitude").alias("p_lat"), F.col("longitude").alias("p_lon"),
        F.floor(F.col("latitude") / cell).alias("cx"), F.floor(F.col("longitude") / cell).alias("cy"))
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                        for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    pts = (points.select("user_id", "latitude", "longitude")
           .withColumn("o", F.explode(offsets))
           .select("user_id", "latitude", "longitude",
                   (F.floor(F.col("latitude") / cell) + F.col("o.dx")).alias("cx"),
                   (F.floor(F.col("longitude") / cell) + F.col("o.dy")).alias("cy")))
    cand = pts.join(pl, ["cx", "cy"]).withColumn(
        "distance", geo.euclid(F.col("latitude"), F.col("longitude"), F.col("p_lat"), F.col("p_lon")))
    cand = cand.where(F.col("distance") <= cell)
    best = cand.groupBy("user_id").agg(
        F.min_by(F.struct("place_id", "distance"), F.struct("distance", "place_id")).alias("b"))
    return best.select("user_id", "b.place_id", "b.distance")


def modal_address_flags(modal: DataFrame, cache: DataFrame, places: DataFrame, radius: float) -> DataFrame:
    """Address component flags at each user's modal point: cache first, then
    nearest place within the radius, else none (all 0)."""
    hits = address_lookup(modal, cache).select("user_id", F.col("address_keys").alias("cache_keys"))
    misses = cache_misses(modal, cache)
    near = nearest_place(misses, places, radius).join(
        places.select("place_id", F.map_keys("address").alias("place_keys")), "place_id")
    out = (modal.select("user_id")
           .join(hits, "user_id", "left")
           .join(near.select("user_id", "place_keys"), "user_id", "left"))
    source = (F.when(F.col("cache_keys").isNotNull(), F.lit("cache"))
              .when(F.col("place_keys").isNotNull(), F.lit("place")).otherwise(F.lit("none")))
    keys = F.coalesce(F.col("cache_keys"), F.col("place_keys"), F.array().cast("array<string>"))
    return out.withColumn("address_keys", keys).select(
        "user_id", *key_flags(), source.alias("source"))
