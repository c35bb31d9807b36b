"""The feature table agrees with each per-feature job and has a fixed shape."""

import os

import pytest
from pyspark.sql import functions as F

from telemetrix import jobs
from telemetrix.schema import FEATURE_COLUMNS
from telemetrix.sources.tables import distinct_pings_by_user

from compare import diff


@pytest.fixture(scope="module")
def table(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    return data_dir, jobs.user_features(spark, data_dir).cache()


def test_shape_and_rows(spark, table):
    data_dir, ft = table
    assert ft.columns == ["user_id"] + FEATURE_COLUMNS
    expected = jobs.select_targets(spark, data_dir).join(
        jobs.targets_without_devices(spark, data_dir), "user_id", "left_anti")
    assert diff(ft.select("user_id"), expected.toPandas()) == []


def test_counts_add_up(table):
    _, ft = table
    bad = ft.where(
        (F.col("Associated_User_Afternoon_Count") + F.col("Associated_User_Evening_Count")
         + F.col("Associated_User_Morning_Count") + F.col("Associated_User_Night_Count") != F.col("Total_Entries"))
        | (F.col("entries_timing_class_0") + F.col("entries_timing_class_1") + F.col("entries_timing_class_2")
           != F.col("Total_Entries"))
        | (F.col("user_total_page_visits") != F.col("Total_Entries")))
    assert bad.count() == 0


PARTS = {
    "day_period_counts": None, "user_device_counts": None, "battery_by_day_period": None,
    "brand_flags": None, "carrier_flags": None, "page_visit_counts": None, "health_ratios": None,
    "entry_and_timing_counts": None, "os_version_summary": None, "locale_diversity": None,
    "first_reading": None, "build_median": None, "distinct_locations": None, "user_movement": None,
    "rollup_associated_users": None, "rollup_device_profiles": None, "rollup_device_movement": None,
    "rollup_device_day_periods": None, "entries_by_timing": 0, "sensors_by_timing": 0,
    "entries_by_location": 0, "sensors_by_location": 0, "battery_by_location_timing": 0,
    "dwell_by_location": 0, "modal_address_flags": 0,
}


@pytest.mark.parametrize("name", sorted(PARTS))
def test_table_agrees_with_job(spark, table, name):
    data_dir, ft = table
    part = getattr(jobs, name)(spark, data_dir)
    cols = [c for c in part.columns if c in FEATURE_COLUMNS]
    users = ft.select("user_id")
    part = users.join(part.select("user_id", *cols), "user_id", "left")
    if PARTS[name] is not None:
        part = part.fillna(PARTS[name], subset=cols)
    assert diff(ft.select("user_id", *cols), part.toPandas()) == []


def test_pings_of_a_user_lie_together(spark):
    rows = [(f"p{i % 900}", None if i % 900 % 30 == 0 else i % 900 % 30, i % 900) for i in range(1000)]
    pings = spark.createDataFrame(rows, "_id string, user_id long, battery long").repartition(6)
    got = distinct_pings_by_user(pings).withColumn("part", F.spark_partition_id())
    assert sorted(r._id for r in got.collect()) == sorted({r[0] for r in rows})
    parts = got.where("user_id is not null").groupBy("user_id").agg(F.count_distinct("part").alias("n"))
    assert {r.n for r in parts.collect()} == {1}
