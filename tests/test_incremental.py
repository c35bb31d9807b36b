"""Only users with new pings are recomputed, with the values of a full run, in tables that runs share."""

import os

import pytest
from pyspark.sql import functions as F
from telemetrix.plans import features
from telemetrix.schema import FEATURE_COLUMNS, feature_type
from telemetrix.sources import tables
from telemetrix.sources.store import VersionedTable


def as_rows(df):
    return {r.user_id: r.asDict() for r in df.collect()}


def test_table_versions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    with pytest.raises(ValueError):
        table.read()
    assert table.append(spark.range(3)) == 1 and table.append(spark.range(3, 5).selectExpr("'x' as other", "id")) == 2
    assert table.replace(table.read().where("id > 1")) == 3
    assert [sorted(r.id for r in table.read(v).collect()) for v in (1, 2, None)] == [[0, 1, 2], [0, 1, 2, 3, 4], [2, 3, 4]]


def test_a_stop_or_a_second_writer_changes_nothing(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="stop"):
        table.append(spark.range(9).select(F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("stop"))).alias("id")))
    assert (table.version(), table.read().count()) == (1, 3)
    with pytest.raises(Exception, match="(?i)exist"):
        table._commit(0, spark.range(7), [])  # as by a run that began before the first version
    assert (table.version(), table.read().count()) == (1, 3)


def test_absent_features_are_zero_and_typed(spark):
    out = features.conform_features(spark.range(2).withColumnRenamed("id", "user_id"))
    assert dict(out.dtypes) == {"user_id": "bigint"} | {c: feature_type(c) for c in FEATURE_COLUMNS}
    assert all(float(v) == 0 for r in out.collect() for v in r[1:])


def test_pings_behind_users_are_shuffled_once(spark):
    rows = [("a", 1, "x"), ("b", 2, "x"), ("c", 2, "y"), ("d", None, "x"), ("e", None, "y"), ("f", 3, "y"), ("g", 1, None),
            ("h", None, None)]
    pings = spark.createDataFrame(rows, "_id string, user_id long, device string")
    got = features.pings_behind(pings, spark.createDataFrame([(1,)], "user_id long"))
    assert sorted(r._id for r in got.collect()) == ["a", "b", "c", "d", "g"]
    assert "LeftOuter" not in got._jdf.queryExecution().optimizedPlan().toString()
