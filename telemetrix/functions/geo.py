"""Coordinate grids.

Coordinates are snapped to a decimal grid with half-to-even rounding of the
scaled value. Integer grid keys make equality joins and distinct counts exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def grid4(x: Column) -> Column:
    """Integer key of the 4-decimal grid: rint(x * 1e4)."""
    return F.rint(x * F.lit(10000.0)).cast("long")


def grid3_from_grid4(k4: Column) -> Column:
    """Integer key of the 3-decimal grid, rounding the 4-decimal value again."""
    return F.rint((k4 / F.lit(10000.0)) * F.lit(1000.0)).cast("long")


def grid3(x: Column) -> Column:
    """Round to 4 decimals, then round that result to 3; returns the integer key."""
    return grid3_from_grid4(grid4(x))


def from_grid4(k: Column) -> Column:
    return k / F.lit(10000.0)


def from_grid3(k: Column) -> Column:
    return k / F.lit(1000.0)


def euclid(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Planar distance in degrees."""
    return F.sqrt((lat_a - lat_b) * (lat_a - lat_b) + (lon_a - lon_b) * (lon_a - lon_b))


def great_circle_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Distance in kilometres on a sphere of radius 6371 km, from coordinates in degrees."""
    across = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2) + F.cos(F.radians(lat_a)) * F.cos(
        F.radians(lat_b)) * F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2)
    return 2 * 6371 * F.asin(F.sqrt(F.least(across, F.lit(1.0))))
