"""Visited places: usual location, distinct places and their spread."""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetrix.functions import geo
from telemetrix.operators.grouped import map_key_groups

#: Side of a tile, in grid steps of a thousandth of a degree.
TILE = 256

SPREAD_SCHEMA = "k string, n_pairs long, total double, max_d double"

# Python workers receive this module's functions by value, so executors need
# no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def modal_location(pings: DataFrame) -> DataFrame:
    """The user's most frequent 4-decimal (lat, lon), before any imputation.

    Ties go to the lowest latitude, then longitude. Two aggregations, both
    combined map-side: counts per (user, point), then a min_by per user.
    """
    counts = (pings.where(F.col("user_id").isNotNull() & F.col("latitude").isNotNull()
                          & F.col("longitude").isNotNull())
              .select("user_id", geo.grid4(F.col("latitude")).alias("lat4"),
                      geo.grid4(F.col("longitude")).alias("lon4"))
              .groupBy("user_id", "lat4", "lon4").agg(F.count(F.lit(1)).alias("n_pings")))
    best = counts.groupBy("user_id").agg(
        F.min_by(F.struct("lat4", "lon4", "n_pings"),
                 F.struct(-F.col("n_pings"), F.col("lat4"), F.col("lon4"))).alias("m"))
    return best.select(
        "user_id", "m.lat4", "m.lon4",
        geo.from_grid4(F.col("m.lat4")).alias("latitude"),
        geo.from_grid4(F.col("m.lon4")).alias("longitude"),
        F.col("m.n_pings").alias("n_pings"))


def place_counts(pings: DataFrame, *keys: str) -> DataFrame:
    """Pings of every combination of `keys` at each 3-decimal place.

    `keys` include `device`, whose most frequent value fills a missing axis
    (ties: lowest); what still lacks one is left out. Pings are first counted
    by their readings as sent and then filled, so a device with much of all
    rows is combined before it meets its usual place. Returns the keys,
    `lat_k`, `lon_k` and `n_pings`.
    """
    seen = pings.groupBy(*keys, geo.grid3(F.col("latitude")).alias("lat_k"), geo.grid3(F.col("longitude")).alias("lon_k")).agg(
        F.count(F.lit(1)).alias("n_pings"))
    located = F.col("lat_k").isNotNull() & F.col("lon_k").isNotNull()
    axes = seen.where(F.col("device").isNotNull()).select(
        "device", "n_pings", F.explode(F.array(*[
            F.struct(F.lit(axis).alias("axis"), F.col(axis).alias("k")) for axis in ("lat_k", "lon_k")])).alias("a"))
    usual = (axes.where("a.k is not null").groupBy("device", "a.axis", "a.k").agg(F.sum("n_pings").alias("n"))
             .groupBy("device").agg(*[
                 F.max_by(F.when(F.col("axis") == axis, F.col("k")),
                          F.when(F.col("axis") == axis, F.struct("n", -F.col("k")))).alias("usual_" + axis)
                 for axis in ("lat_k", "lon_k")]))
    filled = seen.where(~located).join(usual, "device").select(
        *keys, F.coalesce("lat_k", "usual_lat_k").alias("lat_k"), F.coalesce("lon_k", "usual_lon_k").alias("lon_k"), "n_pings")
    return (seen.unionByName(filled).where(located).groupBy(*keys, "lat_k", "lon_k").agg(F.sum("n_pings").alias("n_pings")))


def places_of(places: DataFrame, key: str) -> DataFrame:
    """Distinct places per non-null `key` with their ping counts, from `place_counts`."""
    return places.where(F.col(key).isNotNull()).groupBy(key, "lat_k", "lon_k").agg(F.sum("n_pings").alias("n_pings"))


def point_counts(points: DataFrame, key: str, name: str) -> DataFrame:
    return points.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def pairs_spread(a: np.ndarray, b: np.ndarray | None) -> tuple[int, float, float]:
    """(pairs, sum, greatest) of distances between the places of two tiles, or within one if `b` is None.

    Places are grid steps (n, 2). Where there are many, the pairs are counted by
    their offset, all at once by a Fourier transform, and one distance is taken
    for each offset.
    """
    other = a if b is None else b
    n_pairs = len(a) * len(other)
    if n_pairs <= 1 << 20:
        steps = (a[:, None, :] - other[None, :, :]).reshape(-1, 2)
        counts = np.ones(n_pairs)
    else:
        corner_a, corner_b = a // TILE * TILE, other // TILE * TILE
        grids = np.zeros((2, 2 * TILE, 2 * TILE))
        grids[0][tuple((a - corner_a).T)] = 1
        grids[1][tuple((other - corner_b).T)] = 1
        spectrum = np.fft.rfft2(grids)
        found = np.rint(np.fft.irfft2(spectrum[0] * spectrum[1].conj(), s=grids.shape[1:]))
        steps = np.argwhere(found)
        counts = found[tuple(steps.T)]
        steps = (steps + TILE) % (2 * TILE) - TILE + corner_a[0] - corner_b[0]
    distances = np.hypot(steps[:, 0], steps[:, 1]) / 1000.0
    total, greatest = float(distances @ counts), float(distances.max(initial=0.0))
    if b is None:  # every pair was met from both ends, and every place met itself
        return len(a) * (len(a) - 1) // 2, total / 2, greatest
    return n_pairs, total, greatest


def _spread_of_tile_pair(key: tuple, cols: dict) -> dict:
    tiles = [np.stack(p).astype(np.int64) for p in cols["places"]]
    n_pairs, total, max_d = pairs_spread(tiles[0], tiles[1] if len(tiles) > 1 else None)
    return {"k": np.array([key[0]], dtype=object), "n_pairs": np.array([n_pairs], dtype=np.int64),
            "total": np.array([total]), "max_d": np.array([max_d])}


def pairwise_spread(points: DataFrame, key: str, prefix: str) -> DataFrame:
    """Max, mean and sum of the planar distance over all unordered pairs of a
    key's distinct points; all 0 with fewer than two points.

    No pair is ever a row. The points of a tile of the grid form one row; each
    tile meets every other tile of its key, and a pair of tiles is reduced to
    a count, a sum and a maximum. So rows grow with the area that a key covers,
    not with its points, and a key with a third of all points is spread over
    many tasks.
    """
    tile = [F.floor(F.col(axis) / TILE) for axis in ("lat_k", "lon_k")]
    tiles = points.groupBy(key, F.struct(*tile).alias("tile")).agg(
        F.collect_list(F.array("lat_k", "lon_k")).alias("places"))
    of_key = tiles.groupBy(key).agg(F.array_sort(F.collect_list("tile")).alias("all"), F.sum(F.size("places")).alias("n_points"))
    met = (tiles.join(of_key.where("n_points > 1"), key)
           .select(F.col(key).cast("string").alias("k"), "tile", "places", F.explode("all").alias("other"))
           .select("k", F.least("tile", "other").alias("t1"), F.greatest("tile", "other").alias("t2"), "places"))
    met = met.select("k", *[F.col(f"{t}.{c}").alias(f"{t}{c}") for t in ("t1", "t2") for c in ("col1", "col2")], "places")
    parts = map_key_groups(met, ["k", "t1col1", "t1col2", "t2col1", "t2col2"], [], _spread_of_tile_pair, SPREAD_SCHEMA)
    agg = parts.groupBy(F.col("k").cast(points.schema[key].dataType).alias(key)).agg(
        F.max("max_d").alias(f"{prefix}_Max_Movement"),
        (F.sum("total") / F.sum("n_pairs")).alias(f"{prefix}_Average_Movement"),
        F.sum("total").alias(f"{prefix}_Total_Movement"))
    return of_key.select(key).join(agg, key, "left").fillna(
        0.0, subset=[f"{prefix}_Max_Movement", f"{prefix}_Average_Movement", f"{prefix}_Total_Movement"])
