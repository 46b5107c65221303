"""Row comparison helpers: order-free multiset equality with float tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def _key(r):
    return tuple((x is None, str(x)) for x in r)


def spark_rows(df):
    cols = df.columns
    return cols, sorted((tuple(norm(r[c]) for c in cols) for r in df.collect()), key=_key)


def duck_rows(con, sql, cols):
    rel = con.sql(sql)
    names = [c.lower() for c in rel.columns]
    idx = [names.index(c) for c in cols]
    return sorted((tuple(norm(r[i]) for i in idx) for r in rel.fetchall()), key=_key)


def same_rows(df, con, sql):
    cols, got = spark_rows(df)
    want = duck_rows(con, sql, cols)
    return got, want
