"""Shipping, cleaning, validation and populate jobs that write tables."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from shoplake.operators import quality
from shoplake.plans import maintenance
from shoplake.sources.store import ShopStore, Tables
from tests.fixtures import golden_rows, ts, write_shop
from tests.support import assert_same_rows, duckdb_rows

AS_OF = datetime(2025, 1, 1)


def test_ship_unshipped_orders_once(spark, scratch):
    root = write_shop(spark, f"{scratch}/shop", golden_rows())
    store = ShopStore(spark, root, f"{scratch}/warehouse")
    first = maintenance.ship_unshipped_orders(store, seed=1).collect()
    assert sorted((r.shipment_id, r.order_id, r.status) for r in first) == [
        (1, 101, "delivered"),
        (2, 103, "in_transit"),
    ]
    assert maintenance.ship_unshipped_orders(store, seed=1).collect() == []
    assert store.read("shipments").count() == 2


def test_ship_cap_takes_lowest_orders(spark, scratch):
    rows = golden_rows()
    rows["orders"] += [(106, 3, ts("2024-04-01 00:00:00"), "shipped"), (107, 3, None, "delivered")]
    rows["shipments"] = [(5, 999, None, None, "UPS", "in_transit")]
    store = ShopStore(spark, write_shop(spark, f"{scratch}/shop", rows), f"{scratch}/warehouse")
    got = maintenance.ship_unshipped_orders(store, n=2).collect()
    assert sorted((r.shipment_id, r.order_id) for r in got) == [(6, 101), (7, 103)]
    with pytest.raises(ValueError):
        maintenance.ship_unshipped_orders(store, n=-1)


def test_dedupe_matches_sql(spark, root, scratch):
    got = maintenance.dedupe_shop_rows(ShopStore(spark, root), scratch).collect()
    assert_same_rows(got, duckdb_rows(root, maintenance.DEDUPE_SHOP_ROWS_SQL))
    items = spark.read.parquet(f"{scratch}/shop_order_items.parquet")
    assert items.groupBy("order_id", "product_id").count().where("count > 1").count() == 0


def test_quarantine_matches_sql(spark, root, scratch):
    t = Tables(ShopStore(spark, root))
    got = maintenance.quarantine_bad_order_items(t, scratch).collect()
    assert_same_rows(got, duckdb_rows(root, maintenance.QUARANTINE_BAD_ORDER_ITEMS_SQL))
    clean = spark.read.parquet(f"{scratch}/clean_order_items")
    clean_sql = """
        SELECT COUNT(*) FROM shop_order_items i
        WHERE i.order_id IN (SELECT order_id FROM shop_orders)
          AND i.product_id IN (SELECT product_id FROM shop_products)
          AND i.quantity > 0
          AND (SELECT COUNT(*) FROM shop_order_items j
               WHERE j.order_id = i.order_id AND j.product_id = i.product_id) = 1
    """
    assert clean.count() == duckdb_rows(root, clean_sql)[0][0]


def test_validation_gate_writes_report_then_fails(spark, root, scratch):
    t = Tables(ShopStore(spark, root))
    with pytest.raises(maintenance.ConstraintViolation):
        maintenance.validate_shop_tables(t, f"{scratch}/report")
    written = spark.read.parquet(f"{scratch}/report")
    assert_same_rows(written.collect(), duckdb_rows(root, quality.VALIDATE_SHOP_TABLES_SQL))


def test_validation_of_clean_tables_passes(spark, scratch):
    root = write_shop(spark, f"{scratch}/shop", golden_rows())
    report = maintenance.validate_shop_tables(Tables(ShopStore(spark, root)), f"{scratch}/report")
    assert report.collect() == []


def test_populate_appends_valid_rows_and_continues_keys(spark, scratch):
    root = write_shop(spark, f"{scratch}/shop", golden_rows())
    store = ShopStore(spark, root, f"{scratch}/warehouse")
    counts = {r.table_name: r for r in maintenance.populate_shop(store, 5, 3, 10, 4, seed=1, as_of=AS_OF).collect()}
    assert [counts[n].rows_added for n in ("customers", "products", "orders", "reviews")] == [5, 3, 10, 4]
    assert 10 <= counts["order_items"].rows_added <= 40
    t = Tables(store)
    assert t["orders"].count() == counts["orders"].row_count == 15
    assert quality.check_primary_keys(t).count() == 0
    assert quality.check_foreign_keys(t).count() == 0
    assert t["shipments"].count() == counts["shipments"].row_count
    second = maintenance.populate_shop(store, 2, 0, 0, 0, 0, seed=2, as_of=AS_OF)
    assert {r.table_name: r.rows_added for r in second.collect()}["customers"] == 2
    assert sorted(r.customer_id for r in Tables(store)["customers"].where("customer_id > 9").collect()) == [10, 11]


def test_populate_ships_all_some_or_no_orders(spark, scratch):
    root = write_shop(spark, f"{scratch}/shop", golden_rows())  # two orders can be shipped
    for ns, shipped in ((None, 2), (1, 1), (0, 0), (5, 2)):
        store = ShopStore(spark, root, f"{scratch}/{ns}")
        how = {} if ns is None else {"ns": ns}
        rows = {r.table_name: r for r in maintenance.populate_shop(store, as_of=AS_OF, **how).collect()}
        assert rows["shipments"].rows_added == Tables(store)["shipments"].count() == shipped


def test_populate_without_customers_fails_before_writing(spark, scratch):
    rows = golden_rows()
    rows["customers"] = []
    store = ShopStore(spark, write_shop(spark, f"{scratch}/shop", rows), f"{scratch}/warehouse")
    with pytest.raises(RuntimeError):
        maintenance.populate_shop(store, 0, 1, 5, 0, 0, as_of=AS_OF)
    assert store.parts("products") == []


def test_refresh_writes_nine_reports(spark, root, scratch):
    t = Tables(ShopStore(spark, root))
    got = maintenance.refresh_shop_reports(t, scratch).collect()
    assert len(got) == 9 and all(r.row_count > 0 for r in got)
    assert spark.read.parquet(f"{scratch}/monthly_revenue").where(F.col("month").isNull()).count() == 1
    for name, report in maintenance.REPORTS.items():
        written = spark.read.parquet(f"{scratch}/{name}").collect()
        assert sorted(map(tuple, written), key=repr) == sorted(map(tuple, report(t).collect()), key=repr), name


def test_append_rows_keys_defaults_and_gate(spark, scratch):
    store = ShopStore(spark, write_shop(spark, f"{scratch}/shop", golden_rows()), f"{scratch}/warehouse")
    new = spark.createDataFrame([(1, ts("2025-02-01 00:00:00")), (2, ts("2025-02-02 00:00:00"))],
                                "customer_id long, order_date timestamp_ntz")
    written = maintenance.append_rows(store, "orders", new, as_of=AS_OF).orderBy("order_id").collect()
    assert [(r.order_id, r.status) for r in written] == [(106, "pending"), (107, "pending")]
    assert Tables(store)["orders"].count() == 7
    assert maintenance.append_rows(store, "orders", new.limit(0)).collect() == []
    orphan = spark.createDataFrame([(999, 10, 1)], "order_id long, product_id long, quantity int")
    with pytest.raises(maintenance.ConstraintViolation):
        maintenance.append_rows(store, "order_items", orphan)
    bad = spark.createDataFrame([(101, 40, 0)], "order_id long, product_id long, quantity int")
    with pytest.raises(maintenance.ConstraintViolation):
        maintenance.append_rows(store, "order_items", bad)
    assert store.parts("order_items") == []
    with pytest.raises(KeyError):
        maintenance.append_rows(store, "invoices", new)


def test_interrupted_populate_is_finished_with_the_same_rows(spark, scratch):
    root = write_shop(spark, f"{scratch}/shop", golden_rows())
    complete = ShopStore(spark, root, f"{scratch}/complete")
    maintenance.populate_shop(complete, 6, 2, 8, 3, seed=5, as_of=AS_OF).collect()
    store = ShopStore(spark, root, f"{scratch}/stopped")
    # A run that stopped after writing part of its customers and nothing else.
    partial = Tables(complete)["customers"].where("customer_id > 4").limit(3)
    store.append("customers", partial, "populate-stopped")
    assert maintenance.unfinished_populate(store) == "populate-stopped"
    maintenance.populate_shop(store, 6, 2, 8, 3, seed=5, as_of=AS_OF).collect()
    assert maintenance.unfinished_populate(store) is None
    for name in ("customers", "products", "orders", "order_items", "reviews", "shipments"):
        assert sorted(map(tuple, Tables(store)[name].collect()), key=repr) == \
            sorted(map(tuple, Tables(complete)[name].collect()), key=repr)
