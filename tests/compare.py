"""Compare a Spark result with an independently written SQL result, row by row."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, places)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), places)
    return v


def _rows(records, cols, places):
    out = []
    for r in records:
        out.append(tuple(_norm(r[c], places) for c in cols))
    return out


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(spark_df, sql_rows, sql_cols, places: int = 6, rel_tol: float = 1e-6):
    """Both sides must hold the same multiset of rows over the Spark result's columns."""
    cols = spark_df.columns
    assert sorted(cols) == sorted(sql_cols), f"columns differ: {cols} vs {sql_cols}"
    got = [r.asDict(recursive=True) for r in spark_df.collect()]
    want = [dict(zip(sql_cols, r)) for r in sql_rows]
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    g = sorted(_rows(got, cols, places), key=_sort_key)
    w = sorted(_rows(want, cols, places), key=_sort_key)
    for a, b in zip(g, w):
        for name, x, y in zip(cols, a, b):
            if isinstance(x, float) and isinstance(y, (float, int)):
                assert math.isclose(x, float(y), rel_tol=rel_tol, abs_tol=10 ** -places), (name, a, b)
            elif isinstance(x, tuple) and isinstance(y, tuple):
                assert len(x) == len(y), (name, a, b)
                for xi, yi in zip(x, y):
                    if isinstance(xi, float):
                        assert math.isclose(xi, float(yi), rel_tol=rel_tol, abs_tol=10 ** -places), (name, a, b)
                    else:
                        assert xi == yi, (name, a, b)
            else:
                assert x == y, (name, a, b)


def run_sql(con, sql):
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return rel.fetchall(), cols
