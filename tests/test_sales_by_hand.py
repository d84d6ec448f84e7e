"""Sales reports against plain Python loops over the stored rows, repeated and odd ones included."""

import os
from collections import defaultdict
from datetime import datetime
from math import ceil

import pyarrow.parquet as pq
import pytest

from shoplake import jobs
from tests.support import assert_same_rows


@pytest.fixture(params=["root", "odd_root"])
def folder(request):
    return request.getfixturevalue(request.param)


def stored(folder, table):
    return pq.read_table(os.path.join(folder, f"shop_{table}.parquet")).to_pylist()


def by_key(rows, key):
    found = defaultdict(list)
    for row in rows:
        if row[key] is not None:
            found[row[key]].append(row)
    return found


def sales(folder):
    """(order, product, quantity, amount) for each time a line meets its order and product."""
    orders, products = by_key(stored(folder, "orders"), "order_id"), by_key(stored(folder, "products"), "product_id")
    for line in stored(folder, "order_items"):
        for order in orders.get(line["order_id"], ()):
            for product in products.get(line["product_id"], ()):
                known = line["quantity"] is not None and product["price"] is not None
                yield order, product, line["quantity"], line["quantity"] * product["price"] if known else None


def month(order):
    at = order["order_date"]
    return at and datetime(at.year, at.month, 1)


def total(values):
    known = [v for v in values if v is not None]
    return sum(known) if known else None


def grouped(pairs):
    found = defaultdict(list)
    for key, value in pairs:
        found[key].append(value)
    return found


def revenue(folder, key):
    return {k: total(v) for k, v in grouped((key(o, p), amount) for o, p, _, amount in sales(folder)).items()}


def test_months(spark, folder):
    months = sorted((m, r) for m, r in revenue(folder, lambda o, p: month(o)).items() if m)
    running, growth, so_far = [], [], 0
    for i, (m, r) in enumerate(months):
        so_far += r or 0
        running.append((m, r, so_far))
        before, last = months[i - 1] if i else (None, None)
        if before is None or (m.year - before.year) * 12 + m.month - before.month != 1:
            last = None
        growth.append((m, r, last, float(r - last) / float(last) if last and r is not None else None))
    assert_same_rows(jobs.cumulative_monthly_revenue(spark, folder).collect(), running, ordered=True)
    assert_same_rows(jobs.revenue_growth_mom(spark, folder).collect(), growth, ordered=True)


def test_categories(spark, folder):
    categories = revenue(folder, lambda o, p: p["category"])
    whole = float(total(categories.values()))
    want = [(c, r, None if r is None else float(r) / whole) for c, r in categories.items()]
    assert_same_rows(jobs.category_revenue_share(spark, folder).collect(), want)
    units = grouped(((month(o), p["category"]), q) for o, p, q, _ in sales(folder))
    cells = revenue(folder, lambda o, p: (month(o), p["category"]))
    want = [(*cell, r, total(units[cell])) for cell, r in cells.items()]
    assert_same_rows(jobs.revenue_by_month_category(spark, folder).collect(), want)


def test_order_values(spark, folder):
    totals = sorted(v for v in revenue(folder, lambda o, p: o["order_id"]).values() if v is not None)
    want = (*(totals[ceil(len(totals) * p / 100) - 1] for p in (50, 90, 99)), len(totals))
    assert_same_rows(jobs.order_value_percentiles(spark, folder).collect(), [want])


def test_customer_deciles(spark, folder):
    copies = {c: len(rows) for c, rows in by_key(stored(folder, "customers"), "customer_id").items()}
    spent = revenue(folder, lambda o, p: o["customer_id"])
    ranked = sorted(
        ((c, None if v is None else v * copies[c]) for c, v in spent.items() if c in copies),
        key=lambda row: (row[1] is None, -(row[1] or 0), row[0]),
    )
    size, more = divmod(len(ranked), 10)
    deciles = [d for d in range(1, 11) for _ in range(size + (d <= more))]
    want = [(*row, d) for row, d in zip(ranked, deciles, strict=True)]
    assert_same_rows(jobs.customer_value_deciles(spark, folder).collect(), want)


def test_best_sellers_of_each_category(spark, folder):
    lines = grouped((line["product_id"], line["quantity"]) for line in stored(folder, "order_items"))
    shelves = defaultdict(list)
    for p in stored(folder, "products"):
        if p["product_id"] in lines:
            shelves[p["category"]].append((p["product_id"], p["name"], total(lines[p["product_id"]])))
    want = []
    for category, shelf in shelves.items():
        shelf.sort(key=lambda row: (row[2] is None, -(row[2] or 0), row[0]))
        want += [(category, rank, *row) for rank, row in enumerate(shelf[:3], start=1)]
    assert_same_rows(jobs.top_products_per_category(spark, folder).collect(), want)
