"""Monthly drift of features against shares counted directly."""

import datetime
import random

import pytest
from pyspark.sql import functions as F

from telemetrix.plans import model


def test_drift_equals_greatest_difference_of_shares(spark):
    rng = random.Random(4)
    # Made-up features: one with ties and gaps, one known in February only, the others never.
    one, two = model.NUMERIC_FEATURES[:2]
    rows = [(u, rng.choice([None, *map(float, range(6)), 0.1 + 0.2]), 1.0 if u > 40 else None) for u in range(60)]
    applied = [(u, datetime.datetime(2024, m, d)) for u, _, _ in rows
               for m, d in [(1 if u <= 40 else 2, 5), (1 if u <= 40 else 2, 6), *([(3, 1)] if u % 3 else [])]]
    features = spark.createDataFrame(rows, f"user_id long, {one} double, {two} double").select(
        "*", *[F.lit(None).cast("double").alias(c) for c in model.NUMERIC_FEATURES[2:]])
    targets = spark.createDataFrame(applied + [(-7, datetime.datetime(2023, 1, 1))], "user_id long, applied_at timestamp_ntz")
    got = {(r.feature, r.month.month): r for r in model.feature_drift(features, targets).collect()}
    assert len(got) == 3 * len(model.NUMERIC_FEATURES)

    def values(month, column):
        return [r[column] for r in rows if any(a == r[0] and t.month == month for a, t in applied)]

    base = [v for v in values(1, 1) if v is not None]
    for month in (1, 2, 3):
        own = [v for v in values(month, 1) if v is not None]
        r = got[one, month]
        assert (r.n_users, r.n_missing) == (len(own), values(month, 1).count(None))
        assert r.mean == pytest.approx(sum(own) / len(own))
        assert r.drift == pytest.approx(max(
            abs(sum(v <= x for v in own) / len(own) - sum(v <= x for v in base) / len(base)) for x in own + base))
    assert got[one, 1].drift == 0
    assert got[two, 1].mean is None and got[two, 2].mean == 1 and got[two, 2].drift is None


def test_nothing_without_applicants(spark):
    features = spark.createDataFrame([], "user_id long").select(
        "user_id", *[F.lit(1.0).alias(c) for c in model.NUMERIC_FEATURES])
    assert model.feature_drift(features, spark.createDataFrame([], "user_id long, applied_at timestamp_ntz")).count() == 0
