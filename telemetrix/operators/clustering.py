"""Per-user clustering of places and of active clock times.

Spark pre-aggregates each user's input to a bounded summary (distinct grid
points with ping counts; distinct seconds of day with counts, at most 86,400
per user); one small model is fitted per user in Python, many users per Arrow
batch, with users spread across tasks by a hash partitioning on the user.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from telemetrix.operators.grouped import map_key_groups
from telemetrix.session import materialize

LOCATION_CLASS_SCHEMA = "user_id long, lat_k long, lon_k long, location_class string, n_pings long"
TIMING_CLASS_SCHEMA = "user_id long, second_of_day int, timing_class string, n_pings long"

# Python workers receive this module's functions by value, so executors need
# no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


# ---------------------------------------------------------------- locations

def nearest_centre(points: np.ndarray, sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Index of the centre nearest to each point; ties go to the earlier centre.

    Points are whole grid steps and a centre is a sum of points over their
    number, so distances are fractions. Floating point decides where it safely
    can; distances too close for it are compared as whole numbers. `sums` and
    `counts` hold the centres of all points (k, 2 and k) or of each (n, k, 2
    and n, k).
    """
    distance = ((points[:, None, :] - sums / counts[..., None]) ** 2).sum(axis=2)
    labels = distance.argmin(axis=1)
    least = distance.min(axis=1, keepdims=True)
    unsure = np.flatnonzero((distance <= least * (1 + 1e-9) + 1e-6).sum(axis=1) > 1)
    if len(unsure):
        sums, counts = np.broadcast_to(sums, (*distance.shape, 2)), np.broadcast_to(counts, distance.shape)
        for i in unsure:
            labels[i] = _exactly_nearest(points[i].tolist(), sums[i].tolist(), counts[i].tolist())
    return labels


def _exactly_nearest(point: list[int], sums: list[list[int]], counts: list[int]) -> int:
    best, over, under = 0, None, 1
    for k, ((x, y), n) in enumerate(zip(sums, counts)):
        squared = (n * point[0] - x) ** 2 + (n * point[1] - y) ** 2
        if over is None or squared * under < over * n * n:
            best, over, under = k, squared, n * n
    return best


def kmeans3(points: np.ndarray, max_rounds: int = 300) -> np.ndarray:
    """Lloyd's 3-means with a deterministic farthest-first start, free of rounding.

    `points` are whole grid steps sorted by (latitude, longitude). The first
    centre is the lowest point; each next one is the point farthest from the
    chosen centres (ties: lowest point). Assignment ties go to the earlier
    centre; an emptied cluster keeps its centre. Stops when assignments stop
    changing.
    """
    chosen = [0]
    nearest = ((points - points[0]) ** 2).sum(axis=1)
    for _ in range(2):
        i = int(np.argmax(nearest))
        chosen.append(i)
        nearest = np.minimum(nearest, ((points - points[i]) ** 2).sum(axis=1))
    sums, counts = points[chosen], np.ones(3, np.int64)
    labels = nearest_centre(points, sums, counts)
    for _ in range(max_rounds):
        for k in range(3):
            members = labels == k
            if members.any():
                sums[k], counts[k] = points[members].sum(axis=0), members.sum()
        new_labels = nearest_centre(points, sums, counts)
        if np.array_equal(new_labels, labels):
            break
        labels = new_labels
    return labels


def _number_clusters(labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Class index per point: clusters ordered by total pings descending, then
    by their lowest member point (points are sorted, so by first index)."""
    order = []
    for k in np.unique(labels):
        members = np.flatnonzero(labels == k)
        order.append((-int(weights[members].sum()), int(members[0]), k))
    order.sort()
    rank = {k: r for r, (_, _, k) in enumerate(order)}
    return np.array([rank[k] for k in labels])


CLASS_NAMES = np.array(["class_0", "class_1", "class_2"], dtype=object)


def point_classes(lat_k: np.ndarray, lon_k: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Class index of each of one user's distinct points, sorted by (lat_k, lon_k)."""
    n = len(lat_k)
    if n == 1:
        return np.zeros(1, dtype=int)
    if n == 2:
        return np.array([0, 1]) if weights[0] >= weights[1] else np.array([1, 0])
    return _number_clusters(kmeans3(np.column_stack([lat_k, lon_k]).astype(np.int64)), weights)


def _points_of_user(key: tuple, cols: dict) -> dict:
    cls = point_classes(cols["lat_k"], cols["lon_k"], cols["n_pings"])
    return {"user_id": np.full(len(cls), key[0], dtype=np.int64), "lat_k": cols["lat_k"], "lon_k": cols["lon_k"],
            "location_class": CLASS_NAMES[cls], "n_pings": cols["n_pings"]}


def classify_user_points(pdf: pd.DataFrame) -> pd.DataFrame:
    """One user's distinct points (lat_k, lon_k, n_pings) -> location class."""
    pdf = pdf.sort_values(["lat_k", "lon_k"], kind="mergesort").reset_index(drop=True)
    out = _points_of_user((pdf["user_id"].iloc[0],), {c: pdf[c].to_numpy() for c in ("lat_k", "lon_k", "n_pings")})
    return pd.DataFrame(out)


def classify_points(points: DataFrame, max_points_in_task: int = 1_000_000) -> DataFrame:
    """Location class of each distinct point (user_id, lat_k, lon_k, n_pings) of each user.

    Users with at most `max_points_in_task` distinct points are fitted in one
    Python task each; larger users run the same algorithm as distributed
    iterations, so no task ever holds a very large user's points. Both count
    in whole numbers and compare centres by the same function, so where a user
    is fitted doesn't change the classes.
    """
    sizes = points.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    sized = points.join(sizes, "user_id")
    small = sized.where(F.col("_n") <= max_points_in_task).drop("_n")
    large = sized.where(F.col("_n") > max_points_in_task).drop("_n")
    fitted_small = map_key_groups(small, ["user_id"], ["lat_k", "lon_k"], _points_of_user, LOCATION_CLASS_SCHEMA)
    if large.limit(1).count() == 0:
        return fitted_small
    return fitted_small.unionByName(kmeans3_distributed(large))


CENTRES = [f"c{k}_{part}" for k in range(3) for part in ("lat", "lon", "n")]


@F.pandas_udf(IntegerType())
def _nearest_centre(lat: pd.Series, lon: pd.Series, *centres: pd.Series) -> pd.Series:
    own = np.column_stack([c.to_numpy() for c in centres]).reshape(-1, 3, 3)
    return pd.Series(nearest_centre(np.column_stack([lat, lon]), own[..., :2], own[..., 2]))


def kmeans3_distributed(points: DataFrame, max_rounds: int = 300) -> DataFrame:
    """The same 3-means as `kmeans3`, for users too large for one task.

    Each round sums the points of every (user, cluster) and joins the small
    table of centres back to them; the labelled points are written every round,
    and the loop ends when no label changes. Only users with three or more
    distinct points should be passed.
    """
    pts = materialize(points.select("user_id", F.col("lat_k").cast("long").alias("lat_k"),
                                    F.col("lon_k").cast("long").alias("lon_k"), "n_pings"))
    lowest = F.struct(-F.col("lat_k"), -F.col("lon_k"))
    centres = pts.groupBy("user_id").agg(F.max_by(F.struct("lat_k", "lon_k"), lowest).alias("p0"))
    for k in (1, 2):
        distance = F.least(F.lit(1 << 62), *[
            (F.col("lat_k") - F.col(f"p{j}.lat_k")) ** 2 + (F.col("lon_k") - F.col(f"p{j}.lon_k")) ** 2 for j in range(k)])
        farthest = pts.join(centres, "user_id").groupBy("user_id").agg(
            F.max_by(F.struct("lat_k", "lon_k"), F.struct(distance, lowest)).alias(f"p{k}"))
        centres = materialize(centres.join(farthest, "user_id"))
    centres = centres.select("user_id", *[c.alias(name) for name, c in zip(CENTRES, [
        x for k in range(3) for x in (F.col(f"p{k}.lat_k"), F.col(f"p{k}.lon_k"), F.lit(1).cast("long"))])])

    def assigned(labelled: DataFrame) -> DataFrame:
        return materialize(labelled.join(centres, "user_id").select(
            *labelled.columns, _nearest_centre("lat_k", "lon_k", *CENTRES).alias("new_label")))

    labelled = assigned(pts)
    for _ in range(max_rounds):
        labelled = labelled.select(*pts.columns, F.col("new_label").alias("label"))
        sums = labelled.groupBy("user_id").agg(*[
            F.sum(F.when(F.col("label") == k, value)).alias(f"s{k}_{part}") for k in range(3)
            for part, value in (("lat", F.col("lat_k")), ("lon", F.col("lon_k")), ("n", F.lit(1)))])
        centres = materialize(centres.join(sums, "user_id").select(
            "user_id", *[F.coalesce("s" + c[1:], c).alias(c) for c in CENTRES]))
        labelled = assigned(labelled)
        if labelled.where("label != new_label").isEmpty():
            break
    clusters = labelled.groupBy("user_id", "label").agg(
        F.sum("n_pings").alias("_w"), F.min(F.struct("lat_k", "lon_k")).alias("_lowest"))
    order = Window.partitionBy("user_id").orderBy(F.col("_w").desc(), F.col("_lowest"))
    ranks = clusters.select("user_id", "label", (F.row_number().over(order) - 1).alias("_cls"))
    return labelled.join(ranks, ["user_id", "label"]).select(
        "user_id", "lat_k", "lon_k", F.concat(F.lit("class_"), F.col("_cls").cast("string")).alias("location_class"),
        "n_pings")


# ------------------------------------------------------------------ timings

def best_first_cuts(gain: Callable[[np.ndarray, np.ndarray], np.ndarray], m: int) -> np.ndarray:
    """For every second cut b, the best value of gain(0, a) + gain(a, b) over first cuts 0 < a < b.

    The best first cut moves right as b does, so each half of the cuts searches
    only its side of the middle one's: O(m log m) in all.
    """
    best = np.full(m, -np.inf)
    stack = [(2, m - 1, 1, m - 2)]
    while stack:
        low, high, first, last = stack.pop()
        if low > high:
            continue
        b = (low + high) // 2
        a = np.arange(first, min(last, b - 1) + 1)
        values = gain(0, a) + gain(a, b)
        k = int(np.argmax(values))
        best[b] = values[k]
        stack += [(low, b - 1, first, int(a[k])), (b + 1, high, int(a[k]), last)]
    return best


def three_groups(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Optimal split of sorted distinct whole values (with repeat weights) into
    three contiguous groups minimising the total squared deviation from group
    means. Ties go to the earliest cuts. Returns the group (0, 1, 2) of each value.

    The deviation is least where the sum of squared group sums over group sizes
    is greatest. All cuts that come close to the greatest sum in floating point
    are compared as fractions, so rounding decides nothing.
    """
    m = len(values)
    weights = weights.astype(np.int64)
    x = values.astype(np.int64) - int(np.average(values, weights=weights))
    n = np.concatenate([[0], np.cumsum(weights)])
    s = np.concatenate([[0], np.cumsum(weights * x)])

    def gain(i, j):
        total = (s[j] - s[i]).astype(float)
        return total * total / (n[j] - n[i])

    def exactly(a: int, b: int) -> Fraction:
        return sum(Fraction(int(s[j] - s[i]) ** 2, int(n[j] - n[i])) for i, j in ((0, a), (a, b), (b, m)))

    second = np.arange(2, m)
    totals = best_first_cuts(gain, m)[second] + gain(second, m)
    enough = totals.max() * (1 - 1e-11)
    best = None
    for b in second[totals >= enough].tolist():
        first = np.arange(1, b)
        for a in first[gain(0, first) + gain(first, b) + gain(b, m) >= enough].tolist():
            found = (-exactly(a, b), a, b)
            best = min(best, found) if best else found
    groups = np.zeros(m, dtype=int)
    groups[best[1]:best[2]] = 1
    groups[best[2]:] = 2
    return groups


def second_classes(secs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Class index of each of one user's distinct seconds of day, sorted ascending."""
    minutes = secs // 60
    distinct_minutes = np.unique(minutes)
    if len(distinct_minutes) == 1:
        cls = np.zeros(len(secs), dtype=int)
    elif len(distinct_minutes) == 2:
        first = distinct_minutes[0]
        n_first = weights[minutes == first].sum()
        n_second = weights[minutes != first].sum()
        top = first if n_first >= n_second else distinct_minutes[1]
        cls = np.where(minutes == top, 0, 1)
    else:
        cls = three_groups(secs, weights)
    return cls


def _seconds_of_user(key: tuple, cols: dict) -> dict:
    cls = second_classes(cols["second_of_day"], cols["n_pings"])
    return {"user_id": np.full(len(cls), key[0], dtype=np.int64), "second_of_day": cols["second_of_day"],
            "timing_class": CLASS_NAMES[cls], "n_pings": cols["n_pings"]}


def classify_user_seconds(pdf: pd.DataFrame) -> pd.DataFrame:
    """One user's (second_of_day, n_pings) -> timing class."""
    pdf = pdf.sort_values("second_of_day", kind="mergesort").reset_index(drop=True)
    out = _seconds_of_user((pdf["user_id"].iloc[0],), {c: pdf[c].to_numpy() for c in ("second_of_day", "n_pings")})
    return pd.DataFrame(out)


def timing_classes(pings: DataFrame) -> DataFrame:
    """Timing class of each (user, second of day) present.

    `pings`: distinct pings with `second_of_day`. The per-user input is at
    most 86,400 (second, count) rows whatever the number of pings.
    """
    counts = (pings.where(F.col("user_id").isNotNull())
              .groupBy("user_id", "second_of_day").agg(F.count(F.lit(1)).alias("n_pings")))
    return map_key_groups(counts, ["user_id"], ["second_of_day"], _seconds_of_user, TIMING_CLASS_SCHEMA)
