"""Sketch estimates against the exact answers on the test tables."""

from pyspark.sql import functions as F

from shoplake.operators import sales, sketches
from shoplake.sources.store import ShopStore, Tables


def test_distinct_buyers_within_five_percent(spark, root):
    t = Tables(ShopStore(spark, root))
    est = {r.product_id: r.est_buyers for r in sketches.approx_distinct_buyers_per_product(t).collect()}
    exact = {
        r.product_id: r.n
        for r in t["order_items"].join(t["orders"], "order_id").groupBy("product_id")
        .agg(F.countDistinct("customer_id").alias("n")).collect()
    }
    assert set(est) == set(exact)
    assert all(abs(est[p] - n) <= 0.05 * n for p, n in exact.items())


def test_distinct_customers_by_month_within_five_percent(spark, root):
    t = Tables(ShopStore(spark, root))
    est = {r.month: r.est_customers for r in sketches.approx_distinct_customers_by_month(t).collect()}
    from shoplake.operators.customers import monthly_active_customers

    exact = {r.month: r.n_customers for r in monthly_active_customers(t).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[m] - n) <= 0.05 * n for m, n in exact.items())


def test_heavy_hitters_rules(spark, root):
    t = Tables(ShopStore(spark, root))
    items = t["order_items"]
    n = items.count()
    exact = {r.product_id: r["count"] / n for r in items.groupBy("product_id").count().collect()}
    got = {r.product_id: r.est_share for r in sketches.approx_heavy_hitter_products(t).collect()}
    assert {p for p, s in exact.items() if s >= 0.01} <= set(got)
    assert all(exact[p] >= 0.005 and abs(got[p] - exact[p]) <= 0.001 for p in got)


def test_quantiles_within_one_percent_of_rank(spark, root):
    t = Tables(ShopStore(spark, root))
    totals = sorted(float(r.order_total) for r in sales.order_totals(t).where("order_total IS NOT NULL").collect())
    n = len(totals)
    row = sketches.approx_order_value_quantiles(t).first()
    assert row.n_orders == n
    for name, p in sales.PERCENTILES:
        value = row[name]
        assert value in totals
        lo, hi = totals.index(value) + 1, n - totals[::-1].index(value)
        assert lo - 0.01 * n <= p * n <= hi + 0.01 * n
