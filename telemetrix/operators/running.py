"""Running totals within keys of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(rows: DataFrame, keys: list[str], piece: str, order: list[str | Column], value: str,
                  name: str) -> DataFrame:
    """`rows` with `name`: the sum of `value` up to and including each row of its `keys`.

    Rows follow `piece` and then `order`. Only the totals of pieces are summed
    over a whole key, so a key that holds much of the table is still spread
    over as many tasks as it has pieces.
    """
    inside = Window.partitionBy(*keys, piece).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*keys).orderBy(piece).rowsBetween(Window.unboundedPreceding, -1)
    pieces = rows.groupBy(*keys, piece).agg(F.sum(value).alias("_own")).select(
        *keys, piece, F.coalesce(F.sum("_own").over(earlier), F.lit(0)).alias("_before"))
    return (rows.withColumn("_inside", F.sum(value).over(inside)).join(pieces, [*keys, piece])
            .withColumn(name, F.col("_before") + F.col("_inside")).drop("_before", "_inside"))
