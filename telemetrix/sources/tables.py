"""Readers of the typed input tables.

Each reader takes a folder holding `<name>.parquet` tables and returns a
DataFrame with a declared column order; nothing is inferred from data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from telemetrix.schema import PING_COLUMNS
from telemetrix.session import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed ping table, as stored (re-deliveries included)."""
    return read_table(spark, data_dir, "pings").select(*PING_COLUMNS)


def distinct_pings(pings: DataFrame) -> DataFrame:
    """One row per delivered ping: whole-row repeats count once.

    Rows sharing an `_id` are whole-row copies of one delivery, so keeping one
    row per `_id` removes repeats. Unlike a whole-row DISTINCT this lets the
    optimizer prune the scan to the columns a job reads. The shuffle is keyed
    by the high-cardinality `_id`, so it stays even under user or device skew.
    """
    return pings.dropDuplicates(["_id"])


def distinct_pings_by_user(pings: DataFrame) -> DataFrame:
    """The same rows as `distinct_pings`, with those of a user next to each other.

    What is then counted by user is combined before it is shuffled. Copies of a
    ping share their user; pings without one are spread by `_id`.
    """
    known = pings.where(F.col("user_id").isNotNull()).repartition("user_id").dropDuplicates(["user_id", "_id"])
    return known.unionByName(distinct_pings(pings.where(F.col("user_id").isNull())))


def read_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "targets").select(
        "user_id", "segment", "requested_amount", "applied_at", "profitable")


def read_address_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "address_cache").select("lat_long", "address")


def read_places(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "places").select("place_id", "latitude", "longitude", "address")


def read_feature_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_history").select(
        "user_id", "computed_at", "feature_version", "total_entries", "associated_devices", "disk_pct")


def read_ping_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ping_docs").select("doc_id", "body")


#: CSV files that give every value back as it was: null apart from empty text,
#: spaces, quotes, line breaks and microseconds kept.
CSV_OPTIONS = {
    "header": True, "escape": '"', "multiLine": True, "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def write_csv_table(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write `df` as CSV files with a header line each.

    Files with line breaks inside values can't be split, so their size is limited.
    """
    df.write.options(**CSV_OPTIONS, maxRecordsPerFile=rows_per_file).csv(path)


def read_csv_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The table that `write_csv_table` wrote, typed by its declared schema."""
    # Cells without quotes are null. The reader names them by a text that no value has,
    # as it would otherwise take quoted empty text for null too.
    return spark.read.options(**CSV_OPTIONS, nullValue="\0null\0").schema(schema).csv(path)


def write_parquet_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


def non_null(df: DataFrame, *cols: str) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)
