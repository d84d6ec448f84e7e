"""The shop analytics on a hand-checked fixture: values, NULLs, ties and row order."""

from datetime import datetime
from decimal import Decimal

import pytest

from shoplake.operators import customers, products, sales
from shoplake.plans import generate
from tests.fixtures import frames, golden_rows

JAN, MAR = datetime(2024, 1, 1), datetime(2024, 3, 1)


@pytest.fixture(scope="module")
def t(spark):
    return frames(spark, golden_rows())


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_monthly_revenue_keeps_cancelled_orders_and_puts_null_month_last(t):
    assert rows(sales.monthly_revenue(t)) == [
        (JAN, Decimal("145.48")),
        (MAR, Decimal("22.00")),
        (None, Decimal("59.97")),
    ]


def test_top_customers_and_lifetime_value_leave_out_non_buyers(t):
    expected = [(1, "Ada Stone", Decimal("145.48")), (2, "Ben Ortiz", Decimal("81.97"))]
    assert rows(customers.top_customers(t)) == expected
    assert rows(customers.customer_lifetime_value(t)) == expected


def test_avg_items_per_order_counts_units_of_orders_with_items(t):
    assert rows(sales.avg_items_per_order(t)) == [(2.75,)]


def test_revenue_by_category_keeps_null_category(t):
    assert rows(sales.revenue_by_category(t)) == [
        (None, Decimal("100.00")),
        ("Home", Decimal("99.95")),
        ("Books", Decimal("27.50")),
    ]


def test_best_selling_products_break_ties_by_id(t):
    assert rows(products.best_selling_products(t)) == [(10, "Lamp", 5), (20, "Atlas", 5), (30, "Gizmo", 1)]
    assert rows(products.best_selling_products(t, k=1)) == [(10, "Lamp", 5)]


def test_avg_order_value_is_not_rounded(t):
    assert rows(sales.avg_order_value(t)) == [(56.8625,)]


def test_repeat_customers_need_two_orders(t):
    assert rows(customers.repeat_customers(t)) == [(1, "Ada Stone", 2), (2, "Ben Ortiz", 2)]


def test_product_ratings_put_unrated_first_and_count_unrated_reviews(t):
    assert rows(products.product_ratings(t)) == [(20, "Atlas", None, 1), (10, "Lamp", 4.5, 3), (30, "Gizmo", 2.0, 1)]


def test_shipments_ignore_status_case_and_skip_null_status(t):
    out = {r.order_id: r.status for r in generate.generate_shipments(t["orders"]).collect()}
    assert out == {101: "delivered", 103: "in_transit"}


def test_empty_input_gives_one_null_row_for_means(spark, t):
    empty = {**t, "orders": t["orders"].limit(0)}
    assert rows(sales.avg_items_per_order(empty)) == [(None,)]
    assert rows(sales.avg_order_value(empty)) == [(None,)]
    assert rows(sales.monthly_revenue(empty)) == []


def test_deciles_split_like_ntile(spark):
    from tests.fixtures import d, frames

    # 23 buying customers; customers 22 and 23 spend the same to exercise the tie-break.
    buyers = [(c, "F", "L", f"c{c}@example.com", None) for c in range(1, 24)]
    orders = [(100 + c, c, None, "pending") for c in range(1, 24)]
    items = [(100 + c, 1, min(c, 22)) for c in range(1, 24)]
    t = frames(spark, {
        "customers": buyers, "products": [(1, "Unit", "Home", d("1.00"), None)],
        "orders": orders, "order_items": items, "reviews": [], "shipments": [],
    })
    got = {r.customer_id: r.decile for r in customers.customer_value_deciles(t).collect()}
    ranked = sorted(range(1, 24), key=lambda c: (-min(c, 22), c))
    sizes = [3, 3, 3, 2, 2, 2, 2, 2, 2, 2]
    expected, pos = {}, 0
    for decile, size in enumerate(sizes, start=1):
        for c in ranked[pos:pos + size]:
            expected[c] = decile
        pos += size
    assert got == expected


def test_growth_compares_with_the_calendar_month_before(t):
    # The fixture has sales in January and March only: March has no previous month.
    assert rows(sales.revenue_growth_mom(t)) == [
        (JAN, Decimal("145.48"), None, None),
        (MAR, Decimal("22.00"), None, None),
    ]
    assert rows(sales.cumulative_monthly_revenue(t)) == [
        (JAN, Decimal("145.48"), Decimal("145.48")),
        (MAR, Decimal("22.00"), Decimal("167.48")),
    ]


def test_first_order_categories_ignore_undated_orders(t):
    # Ada starts with order 101 (Home, Books); Ben's undated order 104 is ignored,
    # so he starts with 103 (Books); Cy's first order has no lines.
    got = sorted(rows(customers.first_order_category(t)), key=repr)
    assert got == [("Books", 2), ("Home", 1)]


def test_cohorts_by_month_of_first_order(t):
    assert sorted(rows(customers.cohort_retention(t))) == [
        (JAN, 0, 1, 1, 1.0),
        (MAR, 0, 2, 2, 1.0),
    ]


def test_verified_reviews_need_a_purchase(t):
    # Di never ordered; Ben bought Lamp in his undated order 104, which counts.
    assert rows(products.reviews_without_purchase(t)) == [(4, 4, 20, None)]
    assert rows(products.verified_product_ratings(t)) == [(10, "Lamp", 4.5, 3), (30, "Gizmo", 2.0, 1)]


def test_revenue_by_status_merges_spellings_and_keeps_null(t):
    got = sorted(rows(sales.revenue_by_status(t)), key=repr)
    assert got == sorted([
        ("delivered", 1, Decimal("45.48")),
        ("cancelled", 1, Decimal("100.00")),
        ("shipped", 1, Decimal("22.00")),
        ("pending", 1, Decimal("59.97")),
        (None, 1, None),
    ], key=repr)


def test_unsold_products_and_price_bands(t):
    assert rows(products.products_never_sold(t)) == [(40, "Kite", "Toys")]
    assert rows(products.price_band_violations(t)) == []
