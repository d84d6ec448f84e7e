"""Streaming jobs: results over the whole table, across a stop and restart."""

from datetime import datetime

from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplake.operators.sales import monthly_revenue
from shoplake.plans import ingest
from shoplake.sources.store import ShopStore, Tables
from shoplake.streaming import jobs as streams
from tests.fixtures import golden_rows, write_shop
from tests.support import assert_same_rows, duckdb_rows

AS_OF = datetime(2025, 1, 1)
STATIC = ("customers", "products", "orders", "reviews", "shipments")


def copy_shop(spark, root, dest, chunked: str, order, parts: int, first: int):
    """Copy ``root`` to ``dest`` with table ``chunked`` split into ``parts`` files.

    Only the first ``first`` files are written; the function returns a
    callable that writes the rest, as later arrivals.
    """
    src = ShopStore(spark, root)
    for name in STATIC + ("order_items", "order_inbox"):
        if name != chunked:
            src.read(name).write.parquet(f"{dest}/{src.table(name).file_name}.parquet")
    path = f"{dest}/{src.table(chunked).file_name}.parquet"
    rows = src.read(chunked).withColumn("_chunk", F.ntile(parts).over(Window.orderBy(*order)))
    rows = rows.checkpoint(eager=True)

    def write(chunks):
        for c in chunks:
            rows.where(F.col("_chunk") == c).drop("_chunk").coalesce(1).write.mode("append").parquet(path)

    write(range(1, first + 1))
    return lambda: write(range(first + 1, parts + 1))


def test_monthly_revenue_survives_restart(spark, root, scratch):
    rest = copy_shop(spark, root, f"{scratch}/shop", "order_items", ["order_id", "product_id"], 4, 2)
    store = ShopStore(spark, f"{scratch}/shop", f"{scratch}/warehouse")
    checkpoint = f"{scratch}/checkpoint"
    partial = streams.stream_monthly_revenue(store, checkpoint, max_files=1).collect()
    assert partial
    rest()
    final = streams.stream_monthly_revenue(store, checkpoint, max_files=1).collect()
    assert_same_rows(final, monthly_revenue(Tables(ShopStore(spark, root))).collect(), ordered=True)


def test_order_ingest_survives_restart_and_redeliveries(spark, root, scratch):
    rest = copy_shop(spark, root, f"{scratch}/shop", "order_inbox", ["received_at", "batch_id", "line_no"], 3, 2)
    store = ShopStore(spark, f"{scratch}/shop", f"{scratch}/warehouse")
    stored_max = store.read("orders").agg(F.max("order_id")).first()[0]
    checkpoint = f"{scratch}/checkpoint"
    streams.stream_order_ingest(store, checkpoint, AS_OF, max_files=1).collect()
    rest()
    final = streams.stream_order_ingest(store, checkpoint, AS_OF, max_files=1).collect()
    expected = duckdb_rows(root, ingest.INGEST_ORDER_BATCHES_SQL)
    got = [(r.batch_id, r.line_no, r.customer_id, r.status, r.item_count, r.units) for r in final]
    assert_same_rows(got, [(r[1], r[2], r[3], r[5], r[6], r[7]) for r in expected])
    ids = [r.order_id for r in final]
    assert len(set(ids)) == len(ids) and min(ids) > stored_max
    appended = store.read("orders").where(F.col("order_id") > stored_max)
    assert appended.count() == len(final)


def test_inbox_arrivals_match_sql(spark, root, scratch):
    rest = copy_shop(spark, root, f"{scratch}/shop", "order_inbox", ["received_at", "batch_id", "line_no"], 3, 1)
    store = ShopStore(spark, f"{scratch}/shop", f"{scratch}/warehouse")
    checkpoint = f"{scratch}/checkpoint"
    streams.stream_inbox_arrivals(store, checkpoint, max_files=1)
    rest()
    got = streams.stream_inbox_arrivals(store, checkpoint, max_files=1).collect()
    assert_same_rows(got, duckdb_rows(root, streams.INBOX_ARRIVALS_SQL))


def test_shipment_counts_survive_restart(spark, root, scratch):
    rest = copy_shop(spark, root, f"{scratch}/shop", "shipments", ["shipment_id"], 3, 1)
    store = ShopStore(spark, f"{scratch}/shop", f"{scratch}/warehouse")
    streams.stream_shipment_counts(store, f"{scratch}/checkpoint").collect()
    rest()
    got = streams.stream_shipment_counts(store, f"{scratch}/checkpoint").collect()
    assert_same_rows(got, duckdb_rows(root, streams.SHIPMENT_COUNTS_SQL))


def test_overdue_orders_survive_restart(spark, root, scratch):
    """Orders and shipments arrive by time, in three files each; the job stops after two."""
    src = ShopStore(spark, root)
    third = lambda c: F.when(F.col(c) < "2023-09-01", 1).when(F.col(c) < "2024-05-01", 2).otherwise(3)
    times = {"orders": "order_date", "shipments": "shipped_date"}

    def write(chunk):
        for name, time in times.items():
            rows = src.read(name).where(third(time) == chunk).coalesce(1)
            rows.write.mode("append").parquet(f"{scratch}/shop/shop_{name}.parquet")

    store = ShopStore(spark, f"{scratch}/shop", f"{scratch}/warehouse")
    write(1)
    write(2)
    early = streams.stream_overdue_orders(store, f"{scratch}/checkpoint", max_files=1).collect()
    write(3)
    final = streams.stream_overdue_orders(store, f"{scratch}/checkpoint", max_files=1).collect()
    assert 0 < len(early) < len(final)
    assert_same_rows(final, duckdb_rows(root, streams.OVERDUE_ORDERS_SQL))


def test_a_shop_that_ships_nothing_has_overdue_orders(spark, scratch):
    root = write_shop(spark, f"{scratch}/shop", golden_rows())
    store = ShopStore(spark, root, f"{scratch}/warehouse")
    got = streams.stream_overdue_orders(store, f"{scratch}/checkpoint").collect()
    assert sorted(r.order_id for r in got) == [101, 103]  # 102 was cancelled, 105 is the latest


def test_shipments_read_later_than_their_orders_count(spark, scratch):
    """Three orders in one file, their shipments in three: nobody is reported too early."""
    orders = [(i, 1, datetime(2024, 1, i), "shipped") for i in (1, 2, 3)] + [(9, 1, datetime(2024, 2, 1), None)]
    root = write_shop(spark, f"{scratch}/shop", {**golden_rows(), "orders": orders, "shipments": []})
    ships = [(n, i, datetime(2024, 1, i + late), None, "Post", "shipped") for n, i, late in ((1, 1, 1), (2, 3, 3), (3, 2, 9))]
    store = ShopStore(spark, root, f"{scratch}/warehouse")
    for ship in ships:
        rows = spark.createDataFrame([ship], store.table("shipments").schema)
        rows.coalesce(1).write.mode("append").parquet(store.source_path("shipments"))
    for _ in range(2):
        got = streams.stream_overdue_orders(store, f"{scratch}/checkpoint", max_files=1).collect()
        assert [r.order_id for r in got] == [2]
