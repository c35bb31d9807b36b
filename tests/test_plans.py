"""Jobs build only what their features need, and combine a hot device's pings before they shuffle them."""

import os
import re

import pytest

from telemetrix import jobs
from telemetrix.operators import clustering, enrich, locations


def refuse(*_args, **_kwargs):
    raise AssertionError("not needed for this job")


@pytest.mark.parametrize("job, unneeded", [
    ("rollup_device_profiles", [(locations, "pairwise_spread"), (clustering, "classify_points"), (enrich, "attach_key_values")]),
    ("entries_by_timing", [(clustering, "classify_points"), (enrich, "attach_key_values")]),
    ("sensors_by_timing", [(clustering, "classify_points"), (locations, "place_counts")]),
    ("sessions", [(clustering, "timing_classes"), (locations, "pairwise_spread")]),
    ("entries_by_location", [(clustering, "timing_classes"), (enrich, "attach_key_values")]),
])
def test_builds_only_what_is_needed(spark, data_root, monkeypatch, job, unneeded):
    for module, name in unneeded:
        monkeypatch.setattr(module, name, refuse)
    assert getattr(jobs, job)(spark, os.path.join(data_root, "sf0.001")).columns[0] == "user_id"


@pytest.mark.parametrize("job", ["device_carrier_flags", "device_distinct_locations", "approx_distinct_points"])
def test_devices_are_combined_before_the_shuffle(spark, data_root, job):
    plan = getattr(jobs, job)(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().sparkPlan().toString()
    shuffled = getattr(jobs, job)(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString().split("\n")
    assert "Join" not in plan or "pings" not in plan.split("Join")[0]
    below = [shuffled[i + 1] for i, line in enumerate(shuffled) if re.search(r"Exchange hashpartitioning\((knownnotnull\()?device#", line)]
    assert below and all("Aggregate(" in line for line in below), below
