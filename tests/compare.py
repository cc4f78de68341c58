"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter
from decimal import Decimal


def norm(v, json_cols=(), name=None):
    if name in json_cols and isinstance(v, str):
        return json.dumps(json.loads(v), sort_keys=True)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def spark_rows(df, json_cols=()):
    cols = df.columns
    return Counter(tuple(norm(r[c], json_cols, c) for c in cols) for r in df.collect())


def duck_rows(con, sql, columns, json_cols=()):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return Counter(tuple(norm(row[i], json_cols, columns[k]) for k, i in enumerate(idx)) for row in rel.fetchall())


def assert_same(df, con, sql, json_cols=()):
    got = spark_rows(df, json_cols)
    want = duck_rows(con, sql, df.columns, json_cols)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}"
    )
