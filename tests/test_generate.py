"""Generated tables: counts, keys, domains, references and reproducibility."""

from datetime import datetime, timedelta

import pytest

from shoplake.plans import generate
from shoplake.schema import CARRIERS, CATEGORY_BANDS, ORDER_STATUSES, REVIEW_ADJECTIVES
from tests.fixtures import frames, golden_rows

AS_OF = datetime(2025, 1, 1)


@pytest.fixture(scope="module")
def t(spark):
    return frames(spark, golden_rows())


def test_customers_continue_keys_with_unique_lowercase_emails(t):
    rows = generate.generate_customers(t["customers"], 200, seed=7, as_of=AS_OF).collect()
    assert [r.customer_id for r in sorted(rows, key=lambda r: r.customer_id)] == list(range(5, 205))
    emails = [r.email for r in rows]
    assert len(set(emails)) == 200 and all(e == e.lower() and "@" in e for e in emails)
    assert all(0 < len(r.first_name) <= 50 and 0 < len(r.last_name) <= 50 for r in rows)
    assert all(AS_OF - timedelta(days=730) <= r.created_at <= AS_OF for r in rows)


def test_zero_rows_and_negative_counts(t):
    assert generate.generate_customers(t["customers"], 0, as_of=AS_OF).collect() == []
    with pytest.raises(ValueError):
        generate.generate_products(t["products"], -1, as_of=AS_OF)


def test_products_stay_inside_their_band(t):
    bands = {c: (lo, hi) for c, lo, hi in CATEGORY_BANDS}
    rows = generate.generate_products(t["products"], 300, seed=3, as_of=AS_OF).collect()
    assert {r.product_id for r in rows} == set(range(41, 341))
    for r in rows:
        lo, hi = bands[r.category]
        assert lo <= r.price <= hi and r.price == round(r.price, 2)
        assert len(r.name) <= 100 and r.name.split(" ")[-1][0].isupper()


def test_orders_draw_existing_customers(t):
    rows = generate.generate_orders(t["customers"], t["products"], t["orders"], 100, seed=5, as_of=AS_OF).collect()
    assert {r.order_id for r in rows} == set(range(106, 206))
    assert {r.customer_id for r in rows} <= {1, 2, 3, 4}
    assert {r.status for r in rows} <= set(ORDER_STATUSES)
    assert all(AS_OF - timedelta(days=365) <= r.order_date <= AS_OF for r in rows)


def test_items_are_distinct_existing_products_per_order(spark, t):
    orders = spark.range(1, 2001).withColumnRenamed("id", "order_id")
    items = generate.generate_order_items(orders, t["products"], seed=11).collect()
    per_order = {}
    for r in items:
        per_order.setdefault(r.order_id, []).append(r.product_id)
        assert 1 <= r.quantity <= 5
    assert set(per_order) == set(range(1, 2001))
    assert all(len(p) == len(set(p)) and 1 <= len(p) <= 4 for p in per_order.values())
    assert {p for ps in per_order.values() for p in ps} == {10, 20, 30, 40}
    sizes = [len(p) for p in per_order.values()]
    assert all(sizes.count(k) > 350 for k in (1, 2, 3, 4))


def test_items_with_one_product(spark, t):
    one = t["products"].where("product_id = 20")
    items = generate.generate_order_items(t["orders"], one, seed=1).collect()
    assert sorted((r.order_id, r.product_id) for r in items) == [(o, 20) for o in range(101, 106)]


def test_reviews_use_adjective_phrase(t):
    rows = generate.generate_reviews(t["customers"], t["products"], t["reviews"], 50, seed=2, as_of=AS_OF).collect()
    assert {r.review_id for r in rows} == set(range(6, 56))
    for r in rows:
        head, rest = r.comment.split(". ", 1)
        assert head.removeprefix("This product is ") in REVIEW_ADJECTIVES and rest.endswith(".")
        assert 1 <= r.rating <= 5 and r.product_id in {10, 20, 30, 40}


def test_missing_parents_fail(spark, t):
    empty = t["customers"].limit(0)
    with pytest.raises(RuntimeError):
        generate.generate_orders(empty, t["products"], t["orders"], 1, as_of=AS_OF)
    with pytest.raises(RuntimeError):
        generate.generate_reviews(t["customers"], t["products"].limit(0), t["reviews"], 1, as_of=AS_OF)
    with pytest.raises(RuntimeError):
        generate.generate_shipments(t["orders"].limit(0))


def test_shipment_dates_and_cap(spark):
    day = datetime(2024, 5, 1, 12)
    orders = spark.createDataFrame(
        [(1, 1, day, "pending"), (2, 1, day, "shipped"), (3, 1, day, "delivered"), (4, 1, day, "SHIPPED"), (5, 1, None, "Delivered")],
        "order_id long, customer_id long, order_date timestamp_ntz, status string",
    )
    rows = {r.order_id: r for r in generate.generate_shipments(orders).collect()}
    assert set(rows) == {2, 3, 4, 5}
    for r in rows.values():
        assert r.shipping_method in CARRIERS
        if r.order_id != 5:
            assert timedelta(days=1) <= r.shipped_date - day <= timedelta(days=3)
            assert timedelta(days=1) <= r.delivery_date - r.shipped_date <= timedelta(days=7)
    assert rows[5].shipped_date is None and rows[5].status == "delivered"
    assert rows[2].status == "in_transit"
    assert sorted(r.order_id for r in generate.generate_shipments(orders, n=2).collect()) == [2, 3]
    with pytest.raises(ValueError):
        generate.generate_shipments(orders, n=-1)


def test_same_parameters_same_rows_whatever_the_split(spark, t):
    a = generate.generate_reviews(t["customers"], t["products"], t["reviews"], 300, seed=9, as_of=AS_OF)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = generate.generate_reviews(
            t["customers"].repartition(2), t["products"].repartition(3), t["reviews"], 300, seed=9, as_of=AS_OF
        )
        assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    c = generate.generate_reviews(t["customers"], t["products"], t["reviews"], 300, seed=10, as_of=AS_OF)
    assert sorted(map(tuple, a.collect())) != sorted(map(tuple, c.collect()))
