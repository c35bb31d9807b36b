"""Many small per-key Python computations per Arrow batch.

`groupBy(key).applyInPandas` builds one pandas frame per key, which costs
milliseconds per key when keys are small and numerous. Here rows are
hash-partitioned by key and sorted within partitions; one `mapInPandas` pass
walks each batch, slices every key's rows out of sorted NumPy arrays and
hands them to a per-key function. A key whose rows run past the end of a
batch is carried into the next batch, so each key is still seen whole and
exactly once.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from telemetrix.session import spread_by_key

# Python workers receive this module's functions by value, so executors need
# no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PerKey = Callable[[tuple, dict], dict]


def _boundaries(pdf: pd.DataFrame, keys: list[str]) -> np.ndarray:
    """Start offsets of each run of equal keys in a key-sorted frame (plus the end)."""
    n = len(pdf)
    change = np.zeros(n, dtype=bool)
    change[0] = True
    for k in keys:
        col = pdf[k]
        same = (col.iloc[1:].to_numpy() == col.iloc[:-1].to_numpy()) | (col.iloc[1:].isna().to_numpy()
                                                                         & col.iloc[:-1].isna().to_numpy())
        change[1:] |= ~same
    return np.append(np.flatnonzero(change), n)


def _run_keys(pdf: pd.DataFrame, keys: list[str], columns: list[str], per_key: PerKey,
              out_columns: list[str]) -> pd.DataFrame:
    arrays = {c: pdf[c].to_numpy() for c in columns}
    key_arrays = [pdf[k].to_numpy() for k in keys]
    bounds = _boundaries(pdf, keys)
    out: dict[str, list] = {c: [] for c in out_columns}
    for s, e in zip(bounds[:-1], bounds[1:]):
        key = tuple(k[s] for k in key_arrays)
        part = per_key(key, {c: a[s:e] for c, a in arrays.items()})
        for c in out_columns:
            out[c].append(np.atleast_1d(part[c]))
    return pd.DataFrame({c: (np.concatenate(v) if v else []) for c, v in out.items()})


def map_key_groups(df: DataFrame, keys: list[str], order: list[str], per_key: PerKey,
                   schema: str) -> DataFrame:
    """Apply `per_key(key_tuple, {column: sorted array})` to every key group.

    `per_key` returns a dict of equal-length arrays (or scalars) named after
    the output schema's columns. Rows of a group arrive sorted by `order`.
    """
    columns = [c for c in df.columns if c not in keys]
    out_columns = [f.strip().split(" ")[0] for f in schema.split(",")]

    def run(batches):
        carry = None
        for pdf in batches:
            if carry is not None and len(carry):
                pdf = pd.concat([carry, pdf], ignore_index=True)
            if not len(pdf):
                continue
            last = _boundaries(pdf, keys)[-2]
            carry = pdf.iloc[last:].reset_index(drop=True)
            body = pdf.iloc[:last]
            if len(body):
                yield _run_keys(body, keys, columns, per_key, out_columns)
        if carry is not None and len(carry):
            yield _run_keys(carry, keys, columns, per_key, out_columns)

    ready = spread_by_key(df, *keys).sortWithinPartitions(*keys, *order)
    return ready.mapInPandas(run, schema)
