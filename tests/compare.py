"""Compare a Spark result with DuckDB's answer to reference SQL, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df, columns=None):
    cols = columns or df.columns
    return [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def duckdb_connection(root: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duckdb_rows(root: str, sql: str, columns=None):
    con = duckdb_connection(root)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = cur.fetchall()
    idx = [names.index(c) for c in (columns or names)]
    return [tuple(_norm(r[i]) for i in idx) for r in rows]


def assert_same_rows(actual, expected, label=""):
    a, e = Counter(actual), Counter(expected)
    if a != e:
        missing = list((e - a).elements())[:5]
        extra = list((a - e).elements())[:5]
        raise AssertionError(
            f"{label}: {len(actual)} rows vs {len(expected)} expected\n"
            f"missing: {missing}\nextra: {extra}")
