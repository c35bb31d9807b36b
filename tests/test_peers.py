"""Co-user battery fill against a direct computation over explicit co-user sets."""

import random
import statistics

import pytest

from telemetrix.operators import peers
from telemetrix.schema import DAY_PERIODS


@pytest.mark.parametrize("seed, few", [(0, 8), (1, 8), (2, 2)])
def test_fill_matches_distinct_co_users(spark, seed, few):
    rng = random.Random(seed)
    users = list(range(1, 41))
    devices = [f"d{i}" for i in range(8)]
    edges = sorted({(u, rng.choice(devices)) for u in users for _ in range(rng.randint(1, 4))})
    own = {}
    for u in users:
        own[u] = {p: (rng.choice([None, None, float(rng.randint(1, 9))]) if p != "Night" else float(u % 3))
                  for p in DAY_PERIODS}
    own_rows = [(u, *[own[u][p] for p in DAY_PERIODS]) for u in users]
    own_df = spark.createDataFrame(own_rows, "user_id long, " + ", ".join(f"own_{p} double" for p in DAY_PERIODS))
    edge_df = spark.createDataFrame(edges, "user_id long, device string")
    got = {r.user_id: tuple(getattr(r, f"{p}_Battery") for p in DAY_PERIODS)
           for r in peers.battery_by_day_period(own_df, edge_df, few).collect()}
    devs = {u: {d for x, d in edges if x == u} for u in users}
    for u in users:
        co = {v for v in users if v != u and devs[u] & devs[v]}
        want = []
        for p in DAY_PERIODS:
            if own[u][p] is not None:
                want.append(own[u][p])
                continue
            vals = [own[v][p] for v in co if own[v][p] is not None]
            want.append(statistics.median(vals) if vals else 0.0)
        assert got[u] == pytest.approx(tuple(want))
