"""Helpers for comparing a Spark job with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("order_mgt", "order_mgt_late", "po_suppliers", "purchase_orders", "order_lines", "invoices")


def duckdb_rows(base: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def canon(v):
    """A comparable form of one value: decimals at cent scale, dates as dates, floats rounded."""
    if v is None:
        return None
    if isinstance(v, Decimal):
        return str(v.quantize(Decimal("0.01")))
    if isinstance(v, dt.datetime):
        return v.date().isoformat() if v.time() == dt.time() else v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, bool):
        return bool(v)
    return v


def canon_rows(rows) -> Counter:
    return Counter(tuple(canon(v) for v in r) for r in rows)


def diff(spark_rows, expected_rows, limit: int = 5) -> str:
    a, b = canon_rows(spark_rows), canon_rows(expected_rows)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark {sum(a.values())} rows, expected {sum(b.values())} rows\nonly spark: {only_a}\nonly expected: {only_b}"
