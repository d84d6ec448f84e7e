"""The nightly update, against all reports recomputed over the enlarged tables."""

from datetime import datetime

from pyspark.sql import functions as F

from shoplake.plans import ingest, maintenance, nightly
from shoplake.sources.store import ShopStore, Tables
from tests.support import assert_same_rows

AS_OF = datetime(2025, 1, 1)


def recomputed(store):
    t = Tables(store)
    return [tuple(r) for name, report in maintenance.REPORTS.items()
            for r in nightly.measures(name, report(t)).collect()]


def split_inbox(spark, root, dest):
    """The shop with half of its inbox, and a call that lets the rest arrive."""
    src = ShopStore(spark, root)
    for name in ("customers", "products", "orders", "order_items", "reviews", "shipments"):
        src.read(name).write.parquet(f"{dest}/shop_{name}.parquet")
    early = F.col("batch_id") % 2 == 0
    inbox = src.read("order_inbox")
    inbox.where(early).write.parquet(f"{dest}/shop_order_inbox.parquet")
    return lambda: inbox.where(~early).write.mode("append").parquet(f"{dest}/shop_order_inbox.parquet")


def test_two_nights_a_stop_and_a_quiet_night(spark, root, scratch):
    rest = split_inbox(spark, root, f"{scratch}/shop")
    store = ShopStore(spark, f"{scratch}/shop", f"{scratch}/warehouse")
    stray = store.read("order_items").agg(F.max("order_id")).first()[0]
    first = nightly.nightly_shop_update(store, AS_OF).collect()
    assert_same_rows(first, recomputed(store))
    assert min(r.order_id for r in store.read_side(ingest.LOG, "order_id long").collect()) > stray

    rest()
    # A night that stopped after it had written some orders and nothing else.
    store.append("orders", store.read("orders").limit(5), "nightly-stopped")
    second = nightly.nightly_shop_update(store, AS_OF).collect()
    assert_same_rows(second, recomputed(store))
    assert "nightly-stopped" in {r.tag for r in store.read_side(ingest.LEDGER, ingest.LEDGER_SCHEMA).collect()}
    assert len(second) >= len(first) and second != first

    orders = store.read("orders").count()
    assert_same_rows(nightly.nightly_shop_update(store, AS_OF).collect(), second)
    assert store.read("orders").count() == orders


def test_rows_from_other_jobs_renew_the_sums(spark, root, scratch):
    store = ShopStore(spark, root, f"{scratch}/warehouse")
    nightly.nightly_shop_update(store, AS_OF)
    line = store.read("order_items").where("quantity > 0").limit(1)
    store.append("order_items", line, "by-hand")
    assert_same_rows(nightly.nightly_shop_update(store, AS_OF).collect(), recomputed(store))
