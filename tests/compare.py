"""Helpers comparing a Spark result with a DuckDB result as row multisets."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["pings", "ping_docs", "targets", "address_cache", "places", "feature_history"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6)) if isinstance(v, float) else (1, str(v)) for v in row)


def rows_equal(a, b, rel=1e-6, abs_=1e-7) -> bool:
    for x, y in zip(a, b):
        if x is None or y is None:
            if x is not y:
                return False
        elif isinstance(x, float) or isinstance(y, float):
            if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_):
                return False
        elif x != y:
            return False
    return True


def diff(spark_df, duck_df: pd.DataFrame, max_report: int = 5) -> list[str]:
    """Differences between two results with the same column names (order free)."""
    cols = list(spark_df.columns)
    problems = []
    if sorted(c.lower() for c in cols) != sorted(c.lower() for c in duck_df.columns):
        return [f"columns differ: {cols} vs {list(duck_df.columns)}"]
    lower = {c.lower(): c for c in duck_df.columns}
    duck_df = duck_df[[lower[c.lower()] for c in cols]]
    left = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    right = [tuple(_norm(v) for v in r) for r in duck_df.itertuples(index=False, name=None)]
    if len(left) != len(right):
        problems.append(f"row counts differ: spark {len(left)} vs sql {len(right)}")
    left.sort(key=_key)
    right.sort(key=_key)
    for a, b in zip(left, right):
        if not rows_equal(a, b):
            problems.append(f"spark {a} != sql {b}")
            if len(problems) >= max_report:
                break
    return problems
