"""Session-level helpers: the shared folder for checkpoints and job outputs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (`spark.checkpoint.dir`).

    On a local master with no folder configured (tests, a laptop) a fresh
    temporary folder is configured instead; on a cluster the setting is
    required, because executors must all see the same storage.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="telemetrix-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc._jsc.sc().getCheckpointDir().get()


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one job's output."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/telemetrix-out/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "step") -> DataFrame:
    """`df` written as Parquet to the shared folder and read back.

    Used where several later stages read a derived table: each reads only the
    columns it needs, and a lost executor costs a reread, not the work before.
    """
    path = new_output_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def spread_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition by the group keys into the session's shuffle partition count.

    Used in front of grouped Python work: an explicit partition count is kept
    by adaptive execution (which would otherwise merge small shuffle
    partitions and run all groups' CPU-heavy Python in one task), and the
    grouped apply that follows reuses this partitioning without another shuffle.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *keys)
