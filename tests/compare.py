"""Comparing a Spark result with a DuckDB result as multisets of normalized rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("retail_lines", "retail_export", "line_changes", "accounts")


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return ("num", format(v.normalize(), "f") if v == v.to_integral() or True else str(v))
    if isinstance(v, int):
        return ("num", format(Decimal(v).normalize(), "f"))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", format(Decimal(repr(v)).normalize(), "f"))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("list", tuple(norm(x) for x in v))
    return v


def rows_of_spark(df):
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def rows_of_duck(con, sql):
    return Counter(tuple(norm(v) for v in r) for r in con.execute(sql).fetchall())


def assert_same(df, con, sql, ordered_limit: bool = False):
    got, want = rows_of_spark(df), rows_of_duck(con, sql)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"rows differ: spark={sum(got.values())} duck={sum(want.values())}\n"
            f"only in spark: {extra}\nonly in duckdb: {missing}"
        )
