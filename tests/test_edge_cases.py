"""Cases that ordinary tables rarely hold: late copies, half seconds, stopped runs, odd categories."""

from datetime import datetime
from decimal import Decimal

import pytest

from shoplake.functions.columns import days_between
from shoplake.operators import customers, products, sales, shipping, sketches
from shoplake.plans import ingest, maintenance
from shoplake.schema import INBOX, TABLES
from shoplake.sources import layout
from shoplake.sources.store import ShopStore, Tables
from shoplake.streaming import jobs as streams
from tests.fixtures import d, frames, golden_rows, ts, write_shop

AS_OF = datetime(2025, 1, 1)


def test_heavy_hitters_of_a_small_share_are_all_found(spark):
    lines = [(i, i % 1500 + 1000, 1) for i in range(30_000)] + [(i, 1 + i % 7, 1) for i in range(700)]
    items = spark.createDataFrame(lines, TABLES["order_items"].schema)
    got = sketches.approx_heavy_hitter_products({"order_items": items}, min_share=0.0005)
    assert {r.product_id for r in got.collect()} >= {*range(1, 8), *range(1000, 2500)}
    with pytest.raises(ValueError, match="min_share"):
        sketches.approx_heavy_hitter_products({"order_items": items}, min_share=1e-7)


def test_every_violation_of_refused_rows_is_reported(spark, scratch):
    store = ShopStore(spark, write_shop(spark, f"{scratch}/shop", golden_rows()), f"{scratch}/warehouse")
    bad = spark.createDataFrame([(900 + i, 10, 1) for i in range(12)], TABLES["order_items"].schema)
    with pytest.raises(maintenance.ConstraintViolation) as error:
        maintenance.append_rows(store, "order_items", bad)
    report = spark.read.parquet(str(error.value).rsplit(" ", 1)[-1])
    assert {r.key for r in report.collect()} == {str(900 + i) for i in range(12)} or report.count() == 12


def inbox_row(batch, line, received, ordered="2024-06-02 08:00:00"):
    return (batch, line, 1, ts(ordered), None, ts(received), [(10, 1)])


def test_orders_appended_between_two_batches_keep_ids_unique(spark, scratch):
    store = ShopStore(spark, write_shop(spark, f"{scratch}/shop", golden_rows()), f"{scratch}/warehouse")
    order = {f.name: i for i, f in enumerate(INBOX.schema.fields)}
    assert list(order) == ["batch_id", "line_no", "customer_id", "order_date", "status", "received_at", "lines"]
    for n in (1, 2):
        batch = spark.createDataFrame([inbox_row(n, 1, "2024-06-03 00:00:00")], INBOX.schema)
        ingest.ingest_inbox(store, batch, AS_OF, f"epoch-{n}")
        new = spark.createDataFrame([(1, ts("2024-06-02 00:00:00"))], "customer_id long, order_date timestamp_ntz")
        maintenance.append_rows(store, "orders", new, as_of=AS_OF)
    ids = [r.order_id for r in Tables(store)["orders"].collect()]
    assert sorted(ids) == list(range(101, 110))


def test_run_after_a_stopped_one_reports_the_rows_stored(spark, scratch):
    store = ShopStore(spark, write_shop(spark, f"{scratch}/shop", golden_rows()), f"{scratch}/warehouse")
    left = spark.createDataFrame([(41, "Left Over", "Toys", d("7.00"), None)], TABLES["products"].schema)
    store.append("products", left, "populate-stopped")
    counts = maintenance.populate_shop(store, nc=2, np=0, ns=0, as_of=AS_OF).collect()
    assert {r.table_name: r.row_count for r in counts} == {n: Tables(store)[n].count() for n in TABLES}


def test_half_seconds_count(spark):
    rows = {**golden_rows(), "orders": [(1, 1, ts("2024-01-01"), "delivered"), (2, 1, ts("2024-01-08 00:00:00.5"), "x")],
            "shipments": [(1, 1, ts("2024-01-02"), ts("2024-01-08 00:00:00.500"), "ParcelJet", "delivered")]}
    t = frames(spark, rows)
    late = shipping.late_deliveries(t).collect()
    assert len(late) == 1 and late[0].days_to_deliver == 604800.5 / 86400
    assert shipping.carrier_on_time_rate(t).collect()[0].on_time_rate == 0.0
    assert 604800.5 / 86400 in tuple(customers.days_between_orders(t).collect()[0])
    assert 518400.5 / 86400 in tuple(shipping.shipping_time_by_carrier(t).collect()[0])
    assert t["shipments"].select(days_between("delivery_date", "shipped_date")).first()[0] < 0


def test_an_earlier_copy_in_a_later_file_moves_the_order(spark, scratch):
    root = write_shop(spark, f"{scratch}/shop", golden_rows(), [inbox_row(1, 1, "2024-06-04 00:00:00")])
    store = ShopStore(spark, root, f"{scratch}/warehouse")
    first = streams.stream_inbox_arrivals(store, f"{scratch}/checkpoint").collect()
    assert [(str(r.arrival_day), r.n_orders, r.n_late) for r in first] == [("2024-06-04", 1, 1)]
    copy = spark.createDataFrame([inbox_row(1, 1, "2024-06-02 09:00:00")], INBOX.schema)
    copy.write.mode("append").parquet(store.source_path("order_inbox"))
    moved = streams.stream_inbox_arrivals(store, f"{scratch}/checkpoint").collect()
    assert [(str(r.arrival_day), r.n_orders, r.n_late) for r in moved] == [("2024-06-02", 1, 0)]


def test_null_empty_and_padded_categories_keep_their_folders(spark, scratch):
    names = [None, "", "Books", "Books ", "books", "null", "a/b=c"]
    rows = [(i, "P", c, d("1.00"), None) for i, c in enumerate(names)]
    df = spark.createDataFrame(rows, TABLES["products"].schema)
    back = layout.write_partitioned_products(df, f"{scratch}/products")
    assert {r.product_id: r.category for r in back.collect()} == dict(enumerate(names))
    for i, name in enumerate(names[1:], 1):
        one = layout.read_partitioned_products(spark, f"{scratch}/products", name)
        assert [r.product_id for r in one.collect()] == [i]
        assert len(one.inputFiles()) >= 1


def test_growth_skips_missing_months(spark):
    months = ["2024-01-05", "2024-02-05", "2024-04-05"]
    t = frames(spark, {**golden_rows(), "orders": [(i, 1, ts(m), "x") for i, m in enumerate(months)],
                       "order_items": [(0, 30, 1), (1, 30, 3), (2, 30, 1)]})
    assert [(r.prev_revenue, r.growth) for r in sales.revenue_growth_mom(t).collect()] == [
        (None, None), (Decimal("100.00"), 2.0), (None, None)]


def test_churn_counts_every_customer_once(spark):
    people = [(1, "A", "A", None, ts("2024-01-03")), (1, "A", "A", None, ts("2024-01-03")),
              (2, "B", "B", None, ts("2024-01-30")), (3, "C", "C", None, None)]
    orders = [(1, 1, ts("2024-12-31"), "x"), (2, 2, ts("2024-10-02 23:59:59"), "x"), (3, 3, None, "x"),
              (4, 3, ts("2025-01-01"), "x"), (5, 99, ts("2024-12-31"), "x")]
    t = frames(spark, {**golden_rows(), "customers": people, "orders": orders})
    got = {r.cohort_month: tuple(r)[1:] for r in customers.customer_churn_by_cohort(t, AS_OF).collect()}
    assert got == {datetime(2024, 1, 1): (2, 1, 0.5), None: (1, 1, 1.0)}


def test_affinity_includes_pairs_nobody_bought(spark):
    goods = [(1, "a", "Books", d("1.00"), None), (2, "b", " books", d("1.00"), None),
             (3, "c", "Toys", d("1.00"), None), (4, "d", "Home", d("1.00"), None), (5, "e", None, d("1.00"), None)]
    t = frames(spark, {**golden_rows(), "products": goods,
                       "orders": [(1, 1, None, "x"), (1, 1, None, "x"), (2, 2, None, "x"), (3, 3, None, "x")],
                       "order_items": [(1, 1, 1), (1, 3, 1), (2, 2, 0), (3, 4, 1), (3, 5, 1), (9, 4, 1)]})
    got = {(r.category_a, r.category_b): tuple(r)[2:] for r in products.category_affinity(t).collect()}
    assert got == {
        ("books", "toys"): (2, 1, 1, 2 / 3, 1.5), ("books", "home"): (2, 1, 0, 2 / 3, 0.0),
        ("home", "toys"): (1, 1, 0, 1 / 3, 0.0),
    }
