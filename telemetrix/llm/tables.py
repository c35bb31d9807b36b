"""Shared steps of the text operators: input columns and intermediate tables."""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetrix.session import new_output_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written as Parquet to the cluster's shared folder and read back.

    Cuts lineage at a table several later steps read: a lost executor costs a
    reread, not the work before it. The files stay until the folder is cleared.
    """
    path = new_output_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def learns_from(doc_id: Column, folds: int, held_out_fold: int) -> Column:
    """Whether a document belongs to the training folds, by CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds != held_out_fold


def small_enough_to_broadcast(df: DataFrame, most: int, lists: str | None = None) -> bool:
    """Whether a stored table has at most `most` rows, or entries in its column `lists`."""
    if lists is None:
        return df.limit(most + 1).count() <= most
    return (df.agg(F.sum(F.size(lists))).first()[0] or 0) <= most


def total(columns: list[Column]) -> Column:
    return functools.reduce(operator.add, columns)
