"""Approximate monitoring jobs stay within their stated error bounds of exact answers."""

import os

from pyspark.sql import functions as F

from telemetrix import jobs


def within(pairs, rel_most=0.05, share=0.95, rel_max=0.10):
    errors = [abs(a - e) / e if e else (0.0 if a == 0 else 1.0) for a, e in pairs]
    assert sum(err <= rel_most for err in errors) >= share * len(errors)
    assert max(errors) <= rel_max


def test_device_and_point_counts(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    approx = jobs.approx_user_device_counts(spark, data_dir)
    exact = jobs.user_device_counts(spark, data_dir)
    within([(r.approx_devices, r.associated_devices) for r in approx.join(exact, "user_id").collect()])
    assert approx.count() == exact.count()
    approx = jobs.approx_distinct_points(spark, data_dir)
    exact = jobs.device_distinct_locations(spark, data_dir)
    within([(r.approx_points, r.device_different_locations_visited) for r in approx.join(exact, "device").collect()])
    assert approx.count() == exact.count()


def test_median_rank_within_one_percent(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    approx = jobs.approx_battery_median_by_period(spark, data_dir)
    rows = jobs.ping_time_parts(spark, data_dir).join(
        spark.read.parquet(os.path.join(data_dir, "pings.parquet")).distinct(), "_id")
    rows = rows.where(F.col("user_id").isNotNull() & F.col("battery").isNotNull())
    ranked = rows.join(approx, ["user_id", "day_period"]).groupBy("user_id", "day_period", "approx_median", "n").agg(
        F.count_if(F.col("battery") < F.col("approx_median")).alias("below"),
        F.count_if(F.col("battery") <= F.col("approx_median")).alias("upto"),
        F.count_if(F.col("battery") == F.col("approx_median")).alias("hits"))
    for r in ranked.collect():
        assert r.hits > 0
        slack = max(1.0, 0.01 * r.n)
        middle = r.n / 2.0
        assert r.below - slack <= middle <= r.upto + slack
