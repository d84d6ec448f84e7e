"""Physical layouts that speed up the shop's joins and filters.

``write_bucketed_orders`` stores orders and order items in the same number of
buckets on order_id, sorted within each bucket: a later join of the two on
order_id reads matching buckets side by side with no shuffle of either
table, the Spark counterpart of an index on the join key.

``write_partitioned_products`` stores products in one folder per category, so
a filter on category reads only that folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shoplake.schema import TABLES

BUCKETED_ORDERS = "shop_orders_bucketed"
BUCKETED_ORDER_ITEMS = "shop_order_items_bucketed"


def write_bucketed(df: DataFrame, table: str, key: str, buckets: int, path: str) -> DataFrame:
    """Save ``df`` as table ``table`` at ``path``, bucketed and sorted by ``key``.

    Rows are first hash-partitioned into ``buckets`` partitions on the key, so
    each writer task produces one file per bucket instead of one per bucket per
    task.  Replaces an earlier table of the same name.
    """
    (
        df.repartition(buckets, key)
        .write.mode("overwrite")
        .bucketBy(buckets, key)
        .sortBy(key)
        .option("path", path)
        .saveAsTable(table)
    )
    return df.sparkSession.table(table)


def write_bucketed_orders(
    orders: DataFrame, items: DataFrame, location: str, buckets: int
) -> tuple[DataFrame, DataFrame]:
    """Write orders and order items bucketed by order_id; returns both tables read back."""
    o = write_bucketed(orders, BUCKETED_ORDERS, "order_id", buckets, f"{location}/orders")
    i = write_bucketed(items, BUCKETED_ORDER_ITEMS, "order_id", buckets, f"{location}/order_items")
    return o, i


CATEGORY_KEY = "category_key"


def _category_key(category: Column) -> Column:
    return F.coalesce(F.concat(F.lit("is "), category), F.lit("null"))


def write_partitioned_products(products: DataFrame, path: str) -> DataFrame:
    """Write products with one folder per stored category value; returns them read back.

    Folders are named by a key made from the category, for Spark would put NULL
    and empty text into one folder.  The category itself stays in the rows, and
    the table is read back with the declared column order and types.
    """
    keyed = products.withColumn(CATEGORY_KEY, _category_key(F.col("category")))
    keyed.write.mode("overwrite").partitionBy(CATEGORY_KEY).parquet(path)
    return read_partitioned_products(products.sparkSession, path)


def read_partitioned_products(spark: SparkSession, path: str, category: str | None = None) -> DataFrame:
    """Products written by :func:`write_partitioned_products`, optionally one category.

    A category filter prunes the folders that are read.
    """
    spec = TABLES["products"]
    schema = StructType([*spec.schema.fields, StructField(CATEGORY_KEY, StringType())])
    df = spark.read.schema(schema).option("basePath", path).parquet(path)
    if category is not None:
        df = df.where(F.col(CATEGORY_KEY) == _category_key(F.lit(category)))
    return df.select(*spec.columns)


# Layouts change no rows: reading the written tables back gives the input.
BUCKETED_ORDERS_SQL = "SELECT order_id, customer_id, order_date, status FROM shop_orders"
PARTITIONED_PRODUCTS_SQL = "SELECT product_id, name, category, price, created_at FROM shop_products"
