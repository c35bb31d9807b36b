"""Features as of an application equal those of the pings that had arrived by then."""

import os

import pytest
from pyspark.sql import functions as F

from telemetrix.operators import enrich, profiles
from telemetrix.plans.applications import application_features_as_of
from telemetrix.sources.tables import distinct_pings, read_pings


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_profiles_of_pings_cut_at_each_time(spark, data_root, folder):
    pings = distinct_pings(read_pings(spark, os.path.join(data_root, folder))).cache()
    arrivals = sorted(r.createdAt for r in pings.select("createdAt").collect())
    times = [arrivals[len(arrivals) // 5], arrivals[len(arrivals) // 2], arrivals[-1]]
    users = [r.user_id for r in pings.where("user_id is not null").select("user_id").distinct().collect()]
    # Made-up applications: everyone applies at each of three times, and one unknown user too.
    targets = spark.createDataFrame([(u, t) for u in [*users, -5] for t in times] * 2,
                                    "user_id long, applied_at timestamp_ntz")
    got = {(r.user_id, r.applied_at): r.asDict()
           for r in application_features_as_of(targets, pings, excluded=[]).collect()}
    assert len(got) == 3 * len(users) + 3
    for time in times:
        known = pings.where(F.col("createdAt") <= F.lit(str(time)).cast("timestamp_ntz"))
        rows = enrich.with_page(enrich.with_brand_bucket(enrich.with_time_parts(known)))
        expected = {r.user_id: r.asDict() for r in rows.where("user_id is not null").groupBy("user_id").agg(
            *profiles.period_counts("Associated_User"), *profiles.entry_and_timing_counts(), *profiles.health_ratios(),
            *profiles.brand_flags(lambda b: f"user_associated_brand_{b}_count", "user_total_brands"),
            *profiles.page_counts("user_page_visit", "user_total_page_visits"),
            F.count_distinct("device").alias("associated_devices")).collect()}
        pairs = {(r.device, r.user_id) for r in known.where("device is not null and user_id is not null")
                 .select("device", "user_id").distinct().collect()}
        for user in [*users, -5]:
            own = got[user, time]
            counts = [sum(d == device for d, _ in pairs) for device, u in pairs if u == user]
            assert own["max_device_users"] == max(counts, default=0)
            if user in expected:
                assert {k: own[k] for k in expected[user]} == pytest.approx(expected[user])
            else:
                assert own["memory_pct"] is None and own["disk_pct"] is None
                assert not any(v for k, v in own.items() if k not in ("user_id", "applied_at"))
