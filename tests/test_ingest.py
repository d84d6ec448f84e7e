"""Order ingest: acceptance rules, fresh keys, quarantine and exactly-once reruns."""

from datetime import datetime

from pyspark.sql import functions as F

from shoplake.plans import ingest
from shoplake.sources.store import ShopStore
from tests.fixtures import golden_rows, ts, write_shop
from tests.support import assert_same_rows, duckdb_rows

AS_OF = datetime(2025, 1, 1)


def test_ingest_matches_sql_and_rerun_adds_nothing(spark, root, scratch):
    store = ShopStore(spark, root, scratch)
    stored_orders = store.read("orders").count()
    stored_items = store.read("order_items").count()
    accepted = ingest.ingest_order_batches(store, AS_OF).collect()
    assert_same_rows(accepted, duckdb_rows(root, ingest.INGEST_ORDER_BATCHES_SQL))
    assert store.read("orders").count() == stored_orders + len(accepted)
    assert store.read("order_items").count() == stored_items + sum(r.item_count for r in accepted)
    again = ingest.ingest_order_batches(store, AS_OF).collect()
    assert again == []
    assert store.read("orders").count() == stored_orders + len(accepted)


def test_every_collapsed_order_is_accepted_or_quarantined(spark, root, scratch):
    store = ShopStore(spark, root, scratch)
    accepted = ingest.ingest_order_batches(store, AS_OF, tag="run-1")
    rejected = store.read_side(ingest.QUARANTINE, "batch_id bigint, line_no int, customer_id bigint, received_at timestamp_ntz, reason string")
    keys = ["batch_id", "line_no"]
    collapsed = store.read("order_inbox").select(*keys).distinct()
    both = accepted.select(*keys).unionByName(rejected.select(*keys).distinct())
    assert both.count() == collapsed.count() == both.distinct().count()


def test_rejection_reasons(spark, scratch):
    # Made-up inbox rows, one per rule.
    t = ts("2024-06-01 10:00:00")
    inbox = [
        (1, 1, 1, t, None, t, [(10, 1)]),
        (1, 2, None, t, "pending", t, [(10, 1)]),
        (1, 3, 99, t, "pending", t, [(10, 1)]),
        (1, 4, 2, t, "pending", t, []),
        (1, 5, 2, t, "pending", t, None),
        (1, 6, 2, t, "pending", t, [(10, 0)]),
        (1, 7, 2, t, "pending", t, [(10, None)]),
        (1, 8, 2, t, "pending", t, [(77, 1)]),
        (1, 9, 2, t, "pending", t, [(10, 1), (10, 2)]),
        (1, 10, 3, None, "Shipped", t, [(20, 2), (30, 1)]),
        (1, 1, 1, t, "late copy", ts("2024-06-02 10:00:00"), [(10, 5)]),
    ]
    root = write_shop(spark, f"{scratch}/shop", golden_rows(), inbox)
    store = ShopStore(spark, root, f"{scratch}/warehouse")
    accepted = {r.line_no: r for r in ingest.ingest_order_batches(store, AS_OF).collect()}
    assert sorted(accepted) == [1, 10]
    assert (accepted[1].order_id, accepted[1].status, accepted[1].units) == (106, "pending", 1)
    assert (accepted[10].order_id, accepted[10].order_date, accepted[10].item_count) == (107, AS_OF, 2)
    reasons = {
        (r.line_no, r.reason)
        for r in store.read_side(ingest.QUARANTINE, "line_no int, reason string").collect()
    }
    assert reasons == {
        (2, "unknown_customer"), (3, "unknown_customer"), (4, "no_lines"), (5, "no_lines"),
        (6, "bad_quantity"), (7, "bad_quantity"), (8, "unknown_product"), (9, "repeated_product"),
    }
    items = store.read("order_items").where(F.col("order_id") > 105).collect()
    assert sorted(tuple(r) for r in items) == [(106, 10, 1), (107, 20, 2), (107, 30, 1)]


def test_replayed_tag_rewrites_instead_of_appending(spark, root, scratch):
    store = ShopStore(spark, root, scratch)
    inbox = store.read("order_inbox")
    first = sorted(tuple(r) for r in ingest.ingest_inbox(store, inbox, AS_OF, "epoch-7").collect())
    orders_after = store.read("orders").count()
    items_after = store.read("order_items").count()
    again = sorted(tuple(r) for r in ingest.ingest_inbox(store, inbox, AS_OF, "epoch-7").collect())
    assert again == first
    assert store.read("orders").count() == orders_after
    assert store.read("order_items").count() == items_after
    assert store.read("orders").groupBy("order_id").count().where("count > 1").count() == \
        ShopStore(spark, root).read("orders").groupBy("order_id").count().where("count > 1").count()


def test_interrupted_run_is_completed_not_repeated(spark, root, scratch):
    complete = ShopStore(spark, root, f"{scratch}/complete")
    expected = sorted(tuple(r) for r in ingest.ingest_order_batches(complete, AS_OF).collect())
    store = ShopStore(spark, root, f"{scratch}/interrupted")
    # A run that stopped after writing part of its orders and no ledger.
    partial = complete.read("orders").where(F.col("order_id") > store.read("orders").agg(F.max("order_id")).first()[0])
    store.append("orders", partial.limit(10), "ingest-stopped")
    assert ingest.unfinished_run(store) == "ingest-stopped"
    got = sorted(tuple(r) for r in ingest.ingest_order_batches(store, AS_OF).collect())
    assert got == expected
    assert store.read("orders").count() == complete.read("orders").count()
    assert ingest.unfinished_run(store) is None
