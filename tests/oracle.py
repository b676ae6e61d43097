"""Comparing a Spark answer with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "product_categories", "products", "pharmacies", "users", "product_quotas", "competitor_revenue",
    "sale_records", "sale_submissions", "sale_patches", "entity_requests", "login_attempts", "report_generations",
]


def data_dir(scale: str) -> str:
    """The folder of one scale factor, under the folder named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(location: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(location, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else v)
    if isinstance(v, decimal.Decimal):
        return ("d", v)
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if hasattr(v, "asDict"):
        return ("r", tuple(_norm(x) for x in v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        # A DuckDB struct arrives as a dict in field order, like a Spark Row.
        return ("r", tuple(_norm(x) for x in v.values()))
    return ("v", v)


def _close(a, b, rel=1e-6) -> bool:
    if a[0] != b[0] and not (a[0] in "fd" and b[0] in "fd"):
        return a == b
    if a[0] in "fd" and b[0] in "fd":
        x, y = a[1], b[1]
        if x is None or y is None:
            return x is None and y is None
        return math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-6)
    if a[0] in "lr":
        return len(a[1]) == len(b[1]) and all(_close(p, q, rel) for p, q in zip(a[1], b[1]))
    return a == b


def _sort_key(row):
    return tuple(repr(x) for x in row)


def assert_same_rows(spark_rows: list, sql_rows: list, ordered: bool = False) -> None:
    left = [tuple(_norm(v) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) for v in r) for r in sql_rows]
    assert len(left) == len(right), f"{len(left)} rows from Spark, {len(right)} from SQL"
    if not ordered:
        left.sort(key=_sort_key)
        right.sort(key=_sort_key)
    for i, (a, b) in enumerate(zip(left, right)):
        ok = len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
        assert ok, f"row {i} differs:\n spark {a}\n sql   {b}"
