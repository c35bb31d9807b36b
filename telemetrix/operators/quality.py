"""Validation summaries of the typed ping table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemetrix.functions.text import is_blank


def column_summary(table: DataFrame, name: str) -> DataFrame:
    """Rows, NULLs, blank texts and distinct non-null values of one column, as one row.

    Equal values are combined first, so that only the column itself is read and
    shuffled, once for each value.
    """
    values = table.groupBy(F.col(f"`{name}`").alias("value")).agg(F.count(F.lit(1)).alias("n"))
    value, n = F.col("value"), F.col("n")
    blank = is_blank(value) if isinstance(table.schema[name].dataType, T.StringType) else F.lit(False)

    def rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, n)), F.lit(0).cast("long"))

    return values.agg(
        rows_where(F.lit(True)).alias("n_rows"), rows_where(value.isNull()).alias("n_null"),
        rows_where(blank).alias("n_blank"), F.count("value").alias("n_distinct")).select(
            F.lit(name).alias("column_name"), "n_rows", "n_null", "n_blank", "n_distinct")


def ping_quality_report(pings: DataFrame) -> DataFrame:
    """Per column: rows as stored, NULLs, blank texts and distinct non-null values."""
    return reduce(DataFrame.unionByName, [column_summary(pings, name) for name in pings.columns])


def duplicate_pings(pings: DataFrame) -> DataFrame:
    """Each `_id` delivered more than once, its copies, and whether all copies
    are equal in every column (NULLs equal). Grouping by the whole row first
    keeps each step a map-side-combined aggregation."""
    per_version = pings.groupBy(*[F.col(f"`{c}`") for c in pings.columns]).agg(
        F.count(F.lit(1)).alias("_n"))
    out = per_version.groupBy("_id").agg(
        F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("_versions"))
    return out.where("copies > 1").select(
        "_id", F.col("copies").cast("long"), (F.col("_versions") == 1).alias("identical"))
