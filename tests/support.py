"""Helpers for tests: reference SQL runs and result comparison."""

from __future__ import annotations

import math
import os
from datetime import date, datetime
from decimal import Decimal

import duckdb

SHOP_FILES = (
    "shop_customers",
    "shop_products",
    "shop_orders",
    "shop_order_items",
    "shop_reviews",
    "shop_shipments",
    "shop_order_inbox",
    "shop_price_history",
)


def data_dir(scale: str = "sf0.01") -> str:
    """Folder of one scale of the test tables, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(root: str, sql: str) -> list[tuple]:
    """Run ``sql`` in DuckDB with every shop table of ``root`` as a view."""
    con = duckdb.connect()
    try:
        for name in SHOP_FILES:
            path = os.path.join(root, f"{name}.parquet")
            if os.path.exists(path):
                con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        return con.execute(sql).fetchall()
    finally:
        con.close()


def _norm(v):
    if isinstance(v, float):
        return float(f"{v:.9g}") if math.isfinite(v) else v
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((1, 0, ""))
        elif isinstance(v, (int, float, Decimal)) and not isinstance(v, bool):
            out.append((0, 0, float(v)))
        elif isinstance(v, (datetime, date)):
            out.append((0, 1, v.isoformat()))
        else:
            out.append((0, 2, repr(v)))
    return out


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual, expected, ordered: bool = False) -> None:
    """Rows equal as multisets (or as sequences with ``ordered``), doubles to 1e-9."""
    a, e = normalise(actual), normalise(expected)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    if not ordered:
        a, e = sorted(a, key=_key), sorted(e, key=_key)
    for i, (x, y) in enumerate(zip(a, e)):
        assert _close(x, y), f"row {i}: {x} != {y}"
