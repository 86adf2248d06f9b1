"""Comparison helpers: run reference SQL in DuckDB and compare with Spark."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLES = ["newsgroups", "feeds", "posts", "bus_messages", "doc_vectors",
          "cluster_snapshots", "cluster_features"]


def data_root(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def norm_value(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, dict):
        return tuple(sorted((norm_value(k), norm_value(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x, digits) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(norm_value(x, digits) for x in v)
    return v


def rows_key(rows, digits: int = 6):
    out = [tuple(norm_value(x, digits) for x in r) for r in rows]
    return sorted(out, key=repr)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str):
    return con.execute(sql).fetchall()


def assert_same(df, con, sql: str, digits: int = 6):
    got = rows_key(spark_rows(df), digits)
    want = rows_key(duck_rows(con, sql), digits)
    assert len(got) == len(want), f"rows: spark {len(got)} vs sql {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference:\n spark {g!r}\n sql   {w!r}"
