"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd


def _value(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_value(x) for x in v)
    if isinstance(v, (np.bool_, bool)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (np.integer, int)):
        return int(v)
    if isinstance(v, (np.floating, float)):
        f = float(v)
        if math.isnan(f):
            return None
        if math.isinf(f):
            return f
        if f.is_integer() and abs(f) < 2**53:
            return int(f)
        return float(f"{f:.9g}")
    if pd.isna(v) if not isinstance(v, (str, bytes)) else False:
        return None
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v)) if isinstance(v, tuple) else (2, v) for v in row)


def canonical(frame: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_value(v) for v in rec) for rec in frame.itertuples(index=False, name=None)]
    return sorted(rows, key=_key)


def assert_same_rows(spark_frame: pd.DataFrame, duck_frame: pd.DataFrame, name: str = "") -> None:
    assert list(spark_frame.columns) == list(duck_frame.columns), f"{name}: columns {list(spark_frame.columns)} != {list(duck_frame.columns)}"
    left, right = canonical(spark_frame), canonical(duck_frame)
    assert len(left) == len(right), f"{name}: {len(left)} rows != {len(right)} rows"
    for i, (a, b) in enumerate(zip(left, right)):
        assert a == b, f"{name}: first difference at sorted row {i}:\n spark {a}\n duck  {b}"
