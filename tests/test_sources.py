"""Loading, counting and key lookups, including the ways loading must fail."""

import pytest
from pyspark.sql import functions as F

from shoplake.sources import tables
from shoplake.sources.store import ShopStore, Tables
from tests.fixtures import golden_rows, write_shop


def test_load_registers_views_and_counts_rows(spark, root):
    counts = {r.table_name: (r.n_columns, r.row_count) for r in tables.load_shop_tables(ShopStore(spark, root)).collect()}
    assert [counts[n][0] for n in ("customers", "products", "orders", "order_items", "reviews", "shipments")] == [5, 5, 4, 3, 6, 6]
    assert spark.sql("SELECT COUNT(*) FROM order_items").first()[0] == counts["order_items"][1]


def test_load_fails_naming_missing_column_and_wrong_type(spark, scratch):
    root = write_shop(spark, f"{scratch}/shop", golden_rows())
    spark.read.parquet(f"{root}/shop_orders.parquet").drop("status").write.mode("overwrite").parquet(f"{scratch}/o")
    spark.read.parquet(f"{scratch}/o").write.mode("overwrite").parquet(f"{root}/shop_orders.parquet")
    with pytest.raises(ValueError, match="orders: column status"):
        tables.load_shop_tables(ShopStore(spark, root))
    root2 = write_shop(spark, f"{scratch}/shop2", golden_rows())
    spark.read.parquet(f"{root2}/shop_reviews.parquet").withColumn("rating", F.col("rating").cast("string")) \
        .write.mode("overwrite").parquet(f"{scratch}/r")
    spark.read.parquet(f"{scratch}/r").write.mode("overwrite").parquet(f"{root2}/shop_reviews.parquet")
    with pytest.raises(ValueError, match="reviews: column rating has type string"):
        tables.load_shop_tables(ShopStore(spark, root2))


def test_extra_columns_are_ignored(spark, scratch):
    root = write_shop(spark, f"{scratch}/shop", golden_rows())
    spark.read.parquet(f"{root}/shop_products.parquet").withColumn("colour", F.lit("red")) \
        .write.mode("overwrite").parquet(f"{scratch}/p")
    spark.read.parquet(f"{scratch}/p").write.mode("overwrite").parquet(f"{root}/shop_products.parquet")
    assert ShopStore(spark, root).read("products").columns == ["product_id", "name", "category", "price", "created_at"]


def test_missing_table_fails_load_and_counts_null(spark, scratch):
    rows = golden_rows()
    root = write_shop(spark, f"{scratch}/shop", {k: v for k, v in rows.items() if k != "reviews"})
    with pytest.raises(FileNotFoundError, match="reviews"):
        tables.load_shop_tables(ShopStore(spark, root))
    counts = [tuple(r) for r in tables.table_counts(ShopStore(spark, root)).collect()]
    assert counts == [("customers", 4), ("products", 4), ("orders", 5), ("order_items", 5), ("reviews", None), ("shipments", 0)]


def test_entity_ids_need_customers_then_products(spark, scratch):
    rows = golden_rows()
    t = Tables(ShopStore(spark, write_shop(spark, f"{scratch}/a", rows)))
    got = tables.entity_ids(t).collect()
    assert sorted((r.entity, r.id) for r in got if r.entity == "products") == [("products", p) for p in (10, 20, 30, 40)]
    no_orders = {**rows, "orders": []}
    assert tables.entity_ids(Tables(ShopStore(spark, write_shop(spark, f"{scratch}/b", no_orders)))).where("entity = 'orders'").count() == 0
    with pytest.raises(RuntimeError, match="table customers has no rows"):
        tables.entity_ids(Tables(ShopStore(spark, write_shop(spark, f"{scratch}/c", {**rows, "customers": []}))))
    with pytest.raises(RuntimeError, match="table products has no rows"):
        tables.entity_ids(Tables(ShopStore(spark, write_shop(spark, f"{scratch}/d", {**rows, "products": []}))))


def test_order_info_filters(spark, scratch):
    t = Tables(ShopStore(spark, write_shop(spark, f"{scratch}/a", golden_rows())))
    assert tables.order_info(t).count() == tables.order_info(t, []).count() == 5
    assert sorted(r.order_id for r in tables.order_info(t, [101, 102, 999]).collect()) == [101, 102]
    ids = spark.createDataFrame([(103,), (103,)], "id long")
    assert [r.order_id for r in tables.order_info(t, ids).collect()] == [103]
    plan = tables.order_info(t, [101])._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(order_id" in plan or "EqualTo(order_id" in plan
