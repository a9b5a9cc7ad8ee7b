"""Comparing a Spark result with an expected frame, row for row."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return int(v.value // 1000)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return int((v - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)
    if isinstance(v, dt.date):
        return int((dt.datetime(v.year, v.month, v.day) - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is pd.NA:
        return None
    return v


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _sort_key(row):
    def part(x):
        if isinstance(x, float):
            x = round(x, 6)
        return (x is None, type(x).__name__, x if x is not None else 0)

    return tuple(part(x) for x in row)


def _close(a, b, tol):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, columns=None, tol: float = 1e-9, show: int = 5):
    columns = list(columns or expected.columns)
    a = sorted(rows_of(actual, columns), key=_sort_key)
    e = sorted(rows_of(expected, columns), key=_sort_key)
    assert len(a) == len(e), f"row count {len(a)} != expected {len(e)}"
    bad = [(x, y) for x, y in zip(a, e) if not all(_close(p, q, tol) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:show]} (columns {columns})"
