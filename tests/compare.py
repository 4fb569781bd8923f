"""Multiset comparison of a Spark result with DuckDB running reference SQL."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = [
    "shareholder", "direct_holder", "company", "place", "currency", "conversion", "stock_exchange",
    "stock_listing", "stock_price", "shares_authorized", "trade", "change_requests",
]


def duck_rows(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def canon(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return f"{v:.9g}"
    if isinstance(v, Decimal):
        return str(v.normalize()) if v != 0 else "0"
    if isinstance(v, int):
        return str(v)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


def as_multiset(rows) -> Counter:
    return Counter(tuple(canon(v) for v in r) for r in rows)


def assert_same(spark_rows, duck: list[tuple]) -> None:
    a, b = as_multiset(spark_rows), as_multiset(duck)
    if a != b:
        only_a = list((a - b).items())[:5]
        only_b = list((b - a).items())[:5]
        raise AssertionError(
            f"{sum(a.values())} spark rows vs {sum(b.values())} reference rows;\n"
            f"only in spark: {only_a}\nonly in reference: {only_b}"
        )
