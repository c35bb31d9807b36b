"""Every query with reference SQL returns the same rows as the SQL run in DuckDB."""

import os

import pytest

from telemetrix import jobs
from telemetrix.sql import reference_sql

from compare import diff, duck

NAMES = sorted(reference_sql())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    expected = duck(data_dir).execute(reference_sql()[name]).df()
    actual = getattr(jobs, name)(spark, data_dir)
    assert diff(actual, expected) == []
