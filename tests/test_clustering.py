"""Per-user solvers against brute-force versions on small inputs."""

import os
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from telemetrix.operators import clustering, locations
from telemetrix.sources.tables import distinct_pings, read_pings


def brute_three_groups(values, weights):
    """Every pair of cuts, in fractions; ties go to the earliest cuts."""
    def deviation(lo, hi):
        v = [Fraction(int(x)) for x, n in zip(values[lo:hi], weights[lo:hi]) for _ in range(n)]
        mean = sum(v) / len(v)
        return sum((x - mean) ** 2 for x in v)

    m = len(values)
    _, a, b = min((deviation(0, a) + deviation(a, b) + deviation(b, m), a, b) for a in range(1, m - 1) for b in range(a + 1, m))
    return [0] * a + [1] * (b - a) + [2] * (m - b)


@pytest.mark.parametrize("seed", range(12))
def test_three_groups_matches_enumeration(seed):
    rng = np.random.default_rng(seed)
    m = int(rng.integers(3, 20))
    values = np.sort(rng.choice(86400, size=m, replace=False))
    weights = rng.integers(1, 6, size=m)
    assert list(clustering.three_groups(values, weights)) == brute_three_groups(values, weights)


@pytest.mark.parametrize("m", [3, 4, 5, 7, 8, 10, 11, 13])
def test_equal_cuts_take_the_earliest(m):
    values, weights = np.arange(m) * 60 + 7, np.ones(m, int)  # evenly spaced, so several cuts are equally good
    assert list(clustering.three_groups(values, weights)) == brute_three_groups(values, weights)


def test_a_full_day_of_seconds():
    groups = clustering.three_groups(np.arange(86_400), np.full(86_400, 3))
    assert np.bincount(groups).tolist() == [28_800] * 3


def test_two_minutes_more_pings_first_ties_earlier():
    pdf = pd.DataFrame({"user_id": [1, 1, 1], "second_of_day": [60, 65, 130], "n_pings": [1, 1, 2]})
    out = clustering.classify_user_seconds(pdf)
    assert list(out["timing_class"]) == ["class_0", "class_0", "class_1"]
    pdf = pd.DataFrame({"user_id": [1, 1], "second_of_day": [60, 130], "n_pings": [1, 3]})
    assert list(clustering.classify_user_seconds(pdf)["timing_class"]) == ["class_1", "class_0"]


def brute_kmeans(points):
    """Lloyd iterations in fractions with the same deterministic start."""
    pts = [(Fraction(int(x)), Fraction(int(y))) for x, y in points]
    square = lambda p, c: (p[0] - c[0]) ** 2 + (p[1] - c[1]) ** 2
    centres = [pts[0]]
    while len(centres) < 3:
        centres.append(pts[max(range(len(pts)), key=lambda i: (min(square(pts[i], c) for c in centres), -i))])

    assign = lambda: [min(range(3), key=lambda k: (square(p, centres[k]), k)) for p in pts]
    labels = assign()
    for _ in range(300):
        for k in range(3):
            own = [p for p, label in zip(pts, labels) if label == k]
            if own:
                centres[k] = (sum(p[0] for p in own) / len(own), sum(p[1] for p in own) / len(own))
        before, labels = labels, assign()
        if labels == before:
            break
    return labels


@pytest.mark.parametrize("seed", range(40))
def test_kmeans_matches_fractions(seed):
    rng = np.random.default_rng(seed)
    reach = int(rng.choice([4, 8, 200]))  # small reaches give many points halfway between centres
    points = np.unique(rng.integers(0, reach, size=(int(rng.integers(6, 40)), 2)), axis=0) + [12_900, 77_500]
    assert list(clustering.kmeans3(points)) == brute_kmeans(points)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_classes_of_all_users_match_fractions(spark, data_root, folder):
    pings = distinct_pings(read_pings(spark, os.path.join(data_root, folder)))
    users = {}
    points = locations.places_of(locations.place_counts(pings, "user_id", "device"), "user_id")
    for r in clustering.classify_points(points).collect():
        users.setdefault(r.user_id, []).append((r.lat_k, r.lon_k, r.n_pings, r.location_class))
    compared = 0
    for own in users.values():
        own.sort()
        if len(own) > 2:
            labels = brute_kmeans([p[:2] for p in own])
            clusters = {k: (-sum(p[2] for p, label in zip(own, labels) if label == k), labels.index(k)) for k in set(labels)}
            names = {k: f"class_{i}" for i, k in enumerate(sorted(clusters, key=clusters.get))}
            assert [p[3] for p in own] == [names[k] for k in labels]
            compared += 1
    assert compared


def test_location_classes_small_cases():
    one = pd.DataFrame({"user_id": [7], "lat_k": [1], "lon_k": [2], "n_pings": [5]})
    assert list(clustering.classify_user_points(one)["location_class"]) == ["class_0"]
    two = pd.DataFrame({"user_id": [7, 7], "lat_k": [5, 1], "lon_k": [0, 0], "n_pings": [3, 3]})
    out = clustering.classify_user_points(two)
    assert dict(zip(out["lat_k"], out["location_class"])) == {1: "class_0", 5: "class_1"}


def test_location_classes_numbered_by_pings():
    pdf = pd.DataFrame({"user_id": [1] * 6,
                        "lat_k": [0, 1, 1000, 1001, 5000, 5001], "lon_k": [0, 0, 0, 0, 0, 0],
                        "n_pings": [1, 1, 10, 10, 3, 3]})
    out = clustering.classify_user_points(pdf)
    got = dict(zip(out["lat_k"], out["location_class"]))
    assert got == {0: "class_2", 1: "class_2", 1000: "class_0", 1001: "class_0", 5000: "class_1", 5001: "class_1"}


def test_distributed_kmeans_matches_in_task(spark):
    rng = np.random.default_rng(5)
    rows = []
    for user in range(1, 6):
        n = int(rng.integers(3, 60))
        keys = {(int(a), int(b)) for a, b in rng.integers(0, 3000 if user > 2 else 7, size=(n, 2))}
        rows += [(user, a, b, int(rng.integers(1, 5))) for a, b in sorted(keys)]
    points = spark.createDataFrame(rows, "user_id long, lat_k long, lon_k long, n_pings long")
    in_task = {(r.user_id, r.lat_k, r.lon_k): r.location_class
               for r in clustering.classify_points(points).collect()}
    spread = {(r.user_id, r.lat_k, r.lon_k): r.location_class
              for r in clustering.classify_points(points, max_points_in_task=2).collect()}
    assert spread == in_task


def test_groups_spanning_arrow_batches(spark):
    rng = np.random.default_rng(9)
    rows = [(u, int(s), int(rng.integers(1, 4))) for u in range(1, 8)
            for s in sorted(rng.choice(86400, size=int(rng.integers(1, 40)), replace=False))]
    counts = spark.createDataFrame(rows, "user_id long, second_of_day int, n_pings long")
    expected = {}
    for u in range(1, 8):
        pdf = pd.DataFrame([r for r in rows if r[0] == u], columns=["user_id", "second_of_day", "n_pings"])
        out = clustering.classify_user_seconds(pdf)
        expected.update({(u, s): c for s, c in zip(out["second_of_day"], out["timing_class"])})
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        got = clustering.map_key_groups(counts, ["user_id"], ["second_of_day"], clustering._seconds_of_user,
                                        clustering.TIMING_CLASS_SCHEMA).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {(r.user_id, r.second_of_day): r.timing_class for r in got} == expected
    assert len(got) == len(rows)
