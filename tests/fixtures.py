"""Small shop tables built in tests, in the declared schemas."""

from __future__ import annotations

import os
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from shoplake.schema import INBOX, TABLES


def ts(text: str | None) -> datetime | None:
    return datetime.fromisoformat(text) if text else None


def d(text: str) -> Decimal:
    return Decimal(text)


def golden_rows() -> dict[str, list[tuple]]:
    """A shop small enough to check by hand; the columns not given are NULL."""
    return {
        "customers": [
            (1, "Ada", "Stone", "ada@example.com", None),
            (2, "Ben", "Ortiz", "ben@example.com", None),
            (3, "Cy", "Park", "cy@example.com", None),
            (4, "Di", "Quinn", "di@example.com", None),
        ],
        "products": [
            (10, "Lamp", "Home", d("19.99"), None),
            (20, "Atlas", "Books", d("5.50"), None),
            (30, "Gizmo", None, d("100.00"), None),
            (40, "Kite", "Toys", d("7.25"), None),
        ],
        "orders": [
            (101, 1, ts("2024-01-15 10:00:00"), "delivered"),
            (102, 1, ts("2024-01-31 23:59:59"), "cancelled"),
            (103, 2, ts("2024-03-01 00:00:00"), "Shipped"),
            (104, 2, None, "pending"),
            (105, 3, ts("2024-03-10 02:30:00"), None),
        ],
        "order_items": [(101, 10, 2), (101, 20, 1), (102, 30, 1), (103, 20, 4), (104, 10, 3)],
        "reviews": [
            (1, 1, 10, 5, None, None),
            (2, 2, 10, 4, None, None),
            (3, 2, 10, None, None, None),
            (4, 4, 20, None, None, None),
            (5, 1, 30, 2, None, None),
        ],
        "shipments": [],
    }


def frames(spark: SparkSession, rows: dict[str, list[tuple]]) -> dict[str, DataFrame]:
    return {name: spark.createDataFrame(r, TABLES[name].schema) for name, r in rows.items()}


def write_shop(spark: SparkSession, folder: str, rows: dict[str, list[tuple]], inbox: list[tuple] | None = None) -> str:
    """Store ``rows`` as a shop folder (one Parquet folder per table); returns it."""
    for name, df in frames(spark, rows).items():
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{TABLES[name].file_name}.parquet"))
    if inbox is not None:
        spark.createDataFrame(inbox, INBOX.schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, "shop_order_inbox.parquet")
        )
    return folder
