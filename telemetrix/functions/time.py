"""Clock-time derivations of a stored wall-clock timestamp (no zone shift)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_period(ts: Column) -> Column:
    """Morning for hours 7-11, Afternoon 12-16, Evening 17-21, otherwise Night."""
    h = F.hour(ts)
    return (
        F.when(h.between(7, 11), F.lit("Morning"))
        .when(h.between(12, 16), F.lit("Afternoon"))
        .when(h.between(17, 21), F.lit("Evening"))
        .otherwise(F.lit("Night"))
    )


def minute_of_day(ts: Column) -> Column:
    """Zero-padded 'HH:MM' clock minute, ignoring the date."""
    return F.date_format(ts, "HH:mm")


def second_of_day(ts: Column) -> Column:
    """Whole seconds since midnight; fractions are dropped."""
    return (F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)).cast("int")


def micros_between(start: Column, end: Column) -> Column:
    """Exact microseconds from start to end, both stored wall-clock times."""
    return F.timestamp_diff("MICROSECOND", start, end)
