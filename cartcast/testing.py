"""Helpers for checking jobs against independent statements of their result."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
from pyspark.sql import DataFrame


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.hour == ts.minute == ts.second == 0 and ts.microsecond == 0:
            return ts.strftime("%Y-%m-%d")
        return ts.strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm_value(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm_value(x) for x in v.tolist())
    return v


def normalise_rows(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(v) for v in rec))
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def compare_frames(got: DataFrame, expected: pd.DataFrame) -> list[str]:
    """Differences between a Spark result and an expected pandas frame (empty when equal).

    Column names must match as sets; rows are compared as multisets after
    rounding doubles to six places and writing dates as ISO text.
    """
    problems = []
    gp = got.toPandas()
    gcols, ecols = list(gp.columns), list(expected.columns)
    if set(gcols) != set(ecols):
        return [f"columns differ: got {gcols}, expected {ecols}"]
    g = normalise_rows(gp, gcols)
    e = normalise_rows(expected, gcols)
    if len(g) != len(e):
        problems.append(f"row count: got {len(g)}, expected {len(e)}")
    if g != e:
        gs, es = set(g), set(e)
        extra = [r for r in g if r not in es][:3]
        missing = [r for r in e if r not in gs][:3]
        problems.append(f"rows differ: extra {extra}, missing {missing}")
    return problems
