"""Comparing a Spark result with a DuckDB result row for row."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from shelfmark.sources.tables import table_path

INPUT_TABLES = ("entries", "raw_tags", "exceptions", "decisions", "responses",
                "release_pages", "cover_images")


def duck(tables_dir: str):
    con = duckdb.connect()
    for name in INPUT_TABLES:
        con.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(tables_dir, name)}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(type(x)), x if x is not None else 0) for x in row)


def spark_rows(df):
    rows = [tuple(_norm(v) for v in r) for r in df.collect()]
    return sorted(rows, key=_key)


def duck_rows(con, sql):
    rows = [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]
    return sorted(rows, key=_key)


def assert_same(left, right, limit=5):
    if left == right:
        return
    ls, rs = set(left), set(right)
    only_l = [r for r in left if r not in rs][:limit]
    only_r = [r for r in right if r not in ls][:limit]
    raise AssertionError(
        f"rows differ: {len(left)} vs {len(right)}\nonly left: {only_l}\nonly right: {only_r}")
