"""Layouts keep rows unchanged and remove shuffles or folders from later reads."""

from pyspark.sql import functions as F

from shoplake.sources import layout
from shoplake.sources.store import ShopStore, Tables
from tests.support import assert_same_rows


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_bucketed_tables_join_without_exchange(spark, root, scratch):
    t = Tables(ShopStore(spark, root))
    orders, items = layout.write_bucketed_orders(t["orders"], t["order_items"], scratch, buckets=4)
    assert_same_rows(orders.collect(), t["orders"].collect())
    assert_same_rows(items.collect(), t["order_items"].collect())
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        joined = orders.join(items, "order_id")
        joined.collect()
        assert "Exchange" not in plan_text(joined)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "32m")
        spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "32m")


def test_partitioned_products_round_trip_and_prune(spark, odd_root, scratch):
    products = Tables(ShopStore(spark, odd_root))["products"]
    back = layout.write_partitioned_products(products, scratch)
    assert_same_rows(back.collect(), products.collect())
    one = layout.read_partitioned_products(spark, scratch, "Books")
    text = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(category_key" in text
    assert one.count() == products.where(F.col("category") == "Books").count()
