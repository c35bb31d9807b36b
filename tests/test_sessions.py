"""Sessions against a direct in-memory sessioniser, including gap boundaries."""

import datetime as dt
import random

import pandas as pd

from telemetrix.operators import sessions


def brute_sessions(rows, use_class=True):
    df = pd.DataFrame(rows, columns=["user_id", "_id", "updatedAt", "location_class"])
    out = []
    for u, g in df.groupby("user_id"):
        g = g.sort_values(["updatedAt", "_id"])
        no, prev = 0, None
        for r in g.itertuples():
            gap = None if prev is None else (r.updatedAt - prev.updatedAt) // pd.Timedelta(microseconds=1)
            if prev is None or gap >= 1801 * 10**6 or (use_class and r.location_class != prev.location_class):
                no += 1
            out.append((u, r._2, no))
            prev = r
    return sorted(out)


def test_gap_boundary_and_class_change(spark):
    t0 = dt.datetime(2024, 1, 1, 10, 59, 0)
    rows = [
        (1, "a", t0, "class_0"),
        (1, "b", t0 + dt.timedelta(seconds=1800, microseconds=900000), "class_0"),
        (1, "c", t0 + dt.timedelta(seconds=3601, microseconds=900000), "class_0"),
        (1, "d", t0 + dt.timedelta(seconds=3602), "class_1"),
        (1, "e", t0 + dt.timedelta(seconds=3602), "class_1"),
    ]
    df = spark.createDataFrame(rows, "user_id long, _id string, updatedAt timestamp_ntz, location_class string")
    got = sorted((r.user_id, r._id, r.session_no) for r in sessions.sessionize(df).collect())
    assert got == [(1, "a", 1), (1, "b", 1), (1, "c", 2), (1, "d", 3), (1, "e", 3)]
    table = sessions.session_table(sessions.sessionize(df)).orderBy("session_no").collect()
    assert [r.time_spent for r in table] == [1800.9 / 60, 0.0, 0.0]


def test_matches_direct_sessioniser_across_buckets(spark):
    rng = random.Random(11)
    rows = []
    for u in range(1, 6):
        t = dt.datetime(2024, 1, 1)
        for i in range(80):
            t += dt.timedelta(seconds=rng.choice([5, 600, 1799, 1801, 4000, 90000]))
            rows.append((u, f"{u}-{i:03d}", t, rng.choice(["class_0", "class_0", "class_1"])))
        rows.append((u, f"{u}-dup", t, "class_0"))
    df = spark.createDataFrame(rows, "user_id long, _id string, updatedAt timestamp_ntz, location_class string")
    for use_class in (True, False):
        numbered = sessions.sessionize(df, "location_class" if use_class else None)
        got = sorted((r.user_id, r._id, r.session_no) for r in numbered.collect())
        assert got == brute_sessions(rows, use_class)
