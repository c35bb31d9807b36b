"""Streaming jobs end equal to their batch definitions, also after a restart."""

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from telemetrix import jobs
from telemetrix.streaming import day_periods, sessions as stream_sessions

from compare import diff, duck
from telemetrix.sql import reference_sql


def feed_in_two_parts(spark, data_dir):
    """Split the ping table by arrival time into two parts; the stream sees the
    first, stops, then sees the second, which also repeats a few deliveries."""
    pings = spark.read.parquet(os.path.join(data_dir, "pings.parquet"))
    cut = F.lit("2024-02-15 00:00:00").cast("timestamp_ntz")
    first = pings.where(F.col("createdAt") < cut)
    second = pings.where(F.col("createdAt") >= cut).unionByName(first.orderBy("_id").limit(5))
    return first, second


def test_day_period_counts_restart(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    src = os.path.join(scratch, "feed")
    first, second = feed_in_two_parts(spark, data_dir)
    first.coalesce(1).write.parquet(os.path.join(src, "part1"))
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    day_periods.start(spark, os.path.join(src, "part1", "*.parquet"), out, ckpt).awaitTermination()
    second.coalesce(1).write.parquet(os.path.join(src, "part2"))
    # restart from the same checkpoint over both parts: only the new file is read
    day_periods.start(spark, os.path.join(src, "part*", "*.parquet"), out, ckpt).awaitTermination()
    result = day_periods.current_counts(spark, out)
    expected = duck(data_dir).execute(reference_sql()["day_period_counts"]).df()
    assert diff(result, expected) == []


def in_six_files(spark, given, tmp_path):
    spark.read.parquet(os.path.join(given, "pings.parquet")).repartition(6).write.parquet(str(tmp_path / "pings.parquet"))


def test_session_batches_follow_the_size_of_the_feed_not_its_files(spark, data_root, tmp_path):
    given = os.path.join(data_root, "sf0.001")
    in_six_files(spark, given, tmp_path)
    expected = duck(given).execute(reference_sql()["stream_sessions"]).df()
    assert diff(jobs.stream_sessions(spark, str(tmp_path), str(tmp_path / "out")), expected) == []
    assert os.listdir(tmp_path / "out" / "sessions") == ["batch_id=0"]
    # A byte at a time makes a batch of each file, with the same sessions in the end.
    root = str(tmp_path / "small")
    stream_sessions.start(spark, str(tmp_path / "pings.parquet"), root, f"{root}-checkpoint", batch_bytes=1).awaitTermination()
    assert diff(stream_sessions.current_sessions(spark, root), expected) == []
    assert len(os.listdir(os.path.join(root, "sessions"))) == 6
