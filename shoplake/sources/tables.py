"""Loading the shop tables, counting them and looking up keys."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.schema import TABLE_NAMES, TABLES
from shoplake.sources.store import ShopStore

Tables = Mapping[str, DataFrame]


def load_shop_tables(store: ShopStore) -> DataFrame:
    """Read the six tables with their declared schemas and register them as views.

    Each table becomes a temporary view under its name (``customers``,
    ``products``, ...) for ``spark.sql``.  A missing table, a missing column or
    a column of another type fails with an error naming it; extra columns are
    ignored and no row is changed.  Returns ``table_name, n_columns, row_count``.
    """
    frames = []
    for name in TABLE_NAMES:
        df = store.read(name)
        df.createOrReplaceTempView(name)
        frames.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"),
                F.lit(len(TABLES[name].columns)).alias("n_columns"),
                "row_count",
            )
        )
    return reduce(DataFrame.unionByName, frames)


LOAD_SHOP_TABLES_SQL = """
SELECT 'customers' AS table_name, 5 AS n_columns, COUNT(*) AS row_count FROM shop_customers
UNION ALL SELECT 'products', 5, COUNT(*) FROM shop_products
UNION ALL SELECT 'orders', 4, COUNT(*) FROM shop_orders
UNION ALL SELECT 'order_items', 3, COUNT(*) FROM shop_order_items
UNION ALL SELECT 'reviews', 6, COUNT(*) FROM shop_reviews
UNION ALL SELECT 'shipments', 6, COUNT(*) FROM shop_shipments
"""


def table_counts(store: ShopStore) -> DataFrame:
    """Row count of each of the six tables; NULL for a table that cannot be read.

    Each table is counted inside its own guard, so a missing folder, a wrong
    schema or an unreadable file turns into a NULL count for that table only.
    """
    rows = []
    for name in TABLE_NAMES:
        try:
            n = store.read(name).count()
        except Exception:
            n = None
        rows.append((name, n))
    return store.spark.createDataFrame(rows, "table_name string, row_count bigint")


TABLE_COUNTS_SQL = """
SELECT * FROM (
  SELECT 'customers' AS table_name, COUNT(*) AS row_count FROM shop_customers
  UNION ALL SELECT 'products', COUNT(*) FROM shop_products
  UNION ALL SELECT 'orders', COUNT(*) FROM shop_orders
  UNION ALL SELECT 'order_items', COUNT(*) FROM shop_order_items
  UNION ALL SELECT 'reviews', COUNT(*) FROM shop_reviews
  UNION ALL SELECT 'shipments', COUNT(*) FROM shop_shipments)
"""


def entity_ids(t: Tables) -> DataFrame:
    """Distinct customer, product and order keys that generators draw on.

    Fails if customers has no rows, then if products has none; an empty
    orders table contributes no rows.
    """
    for name in ("customers", "products"):
        if t[name].isEmpty():
            raise RuntimeError(f"table {name} has no rows, so there are no keys to draw on")
    parts = [
        t[entity].select(F.lit(entity).alias("entity"), F.col(key).alias("id")).distinct()
        for entity, key in (
            ("customers", "customer_id"),
            ("products", "product_id"),
            ("orders", "order_id"),
        )
    ]
    return reduce(DataFrame.unionByName, parts)


ENTITY_IDS_SQL = """
SELECT DISTINCT 'customers' AS entity, customer_id AS id FROM shop_customers
UNION ALL SELECT DISTINCT 'products', product_id FROM shop_products
UNION ALL SELECT DISTINCT 'orders', order_id FROM shop_orders
"""


def order_info(
    t: Tables, ids: Iterable[int] | DataFrame | None = None
) -> DataFrame:
    """``order_id, order_date, status`` of all orders, or of the given ids.

    ``None`` and an empty collection both mean all orders.  A small collection
    becomes an ``IN`` filter pushed to the Parquet scan; a DataFrame of ids is
    applied as a semi-join, so the id list never passes through the driver.
    """
    orders = t["orders"].select("order_id", "order_date", "status")
    if ids is None:
        return orders
    if isinstance(ids, DataFrame):
        wanted = ids.select(F.col(ids.columns[0]).cast("bigint").alias("order_id")).distinct()
        return orders.join(wanted, "order_id", "left_semi")
    ids = list(ids)
    if not ids:
        return orders
    return orders.where(F.col("order_id").isin(ids))


ORDER_INFO_SQL = "SELECT order_id, order_date, status FROM shop_orders"


def session_of(t: Tables) -> SparkSession:
    return next(iter(t.values())).sparkSession
