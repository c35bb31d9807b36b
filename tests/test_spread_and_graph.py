"""Distances over pairs of tiles and label propagation against brute force."""

import itertools
import math
import random

import numpy as np
import pytest

from telemetrix.operators import graph, locations


def brute_spread(points):
    d = [math.hypot((a[0] - b[0]) / 1000.0, (a[1] - b[1]) / 1000.0) for a, b in itertools.combinations(points, 2)]
    if not d:
        return (0.0, 0.0, 0.0)
    return (max(d), sum(d) / len(d), sum(d))


@pytest.mark.parametrize("tile", [64, 256])
def test_pairwise_spread_over_tiles(spark, monkeypatch, tile):
    monkeypatch.setattr(locations, "TILE", tile)
    rng = random.Random(tile)
    rows, expected = [], {}
    for dev, n in {"a": 1, "b": 2, "c": 7, "d": 300}.items():
        pts = sorted({(rng.randint(-500, 500), rng.randint(0, 900)) for _ in range(n)})
        rows += [(dev, la, lo, 1) for la, lo in pts]
        expected[dev] = brute_spread(pts)
    df = spark.createDataFrame(rows, "device string, lat_k long, lon_k long, n_pings long")
    got = {r[0]: tuple(r[1:]) for r in locations.pairwise_spread(df, "device", "Device").collect()}
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, rel=1e-9, abs=1e-12)


def test_many_pairs_are_counted_by_offset():
    rng = np.random.default_rng(1)
    a = np.unique(rng.integers(0, 256, (1500, 2)), axis=0) + [-512, 1024]
    b = np.unique(rng.integers(0, 256, (1200, 2)), axis=0) + [256, 768]
    for one, other in ((a, b), (a, None), (b, a)):
        whole = one if other is None else other
        d = np.hypot(*(one[:, None, :] - whole[None, :, :]).transpose(2, 0, 1)) / 1000
        pairs = d[np.triu_indices(len(d), 1)] if other is None else d.ravel()
        assert locations.pairs_spread(one, other) == pytest.approx((pairs.size, pairs.sum(), pairs.max()))


def union_find_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, d in edges:
        parent[find(("u", u))] = find(("d", d))
    groups = {}
    for u, d in edges:
        groups.setdefault(find(("u", u)), set()).update({("u", u), ("d", d)})
    out = {}
    for members in groups.values():
        users = sorted(x[1] for x in members if x[0] == "u")
        devices = [x for x in members if x[0] == "d"]
        for u in users:
            out[u] = (users[0], len(users), len(devices))
    return out


def test_components_match_union_find(spark):
    rng = random.Random(3)
    edges = [(rng.randint(1, 60), f"d{rng.randint(1, 45)}") for _ in range(90)]
    # a long chain needs many propagation rounds
    edges += [(1000 + i, f"chain{i}") for i in range(12)] + [(1001 + i, f"chain{i}") for i in range(12)]
    df = spark.createDataFrame(edges, "user_id long, device string")
    got = {r.user_id: (r.component_id, r.component_users, r.component_devices)
           for r in graph.device_graph_components(df).collect()}
    assert got == union_find_components(edges)
