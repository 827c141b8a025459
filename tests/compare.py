"""Row-set comparison between a Spark result and a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd


def _norm(v, digits: int):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) or isinstance(v, np.floating):
        if math.isnan(v):
            return None
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, np.ndarray):
        return tuple(_norm(x, digits) for x in v.tolist()) if v.ndim else _norm(v.item(), digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, pd.Timestamp):
        return None if pd.isna(v) else v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(records, columns, digits):
    return sorted((tuple(_norm(r[c], digits) for c in columns) for r in records), key=repr)


def spark_rows(df, digits=10):
    cols = df.columns
    return cols, rows_of([r.asDict() for r in df.collect()], cols, digits)


def duck_rows(con, sql, columns, digits=10):
    pdf = con.execute(sql).fetchdf()
    missing = [c for c in columns if c not in pdf.columns]
    assert not missing, f"reference SQL lacks columns {missing}"
    return rows_of(pdf.to_dict("records"), columns, digits)


def assert_same(df, con, sql, digits=10, label=""):
    cols, got = spark_rows(df, digits)
    want = duck_rows(con, sql, cols, digits)
    assert len(got) == len(want), f"{label}: {len(got)} rows, reference has {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"{label}: first differing row\n spark {a}\n   ref {b}"
