"""Clean tables, customer segments and demand forecasts."""

from collections import Counter
from datetime import date, datetime

import numpy as np
import pytest

from shoplake import jobs
from shoplake.operators import demand, segments
from shoplake.sources.store import ShopStore
from tests.fixtures import d, frames, write_shop


def test_clean_shop_rejects_what_depends_on_rejected_rows(spark, tmp_path):
    root = write_shop(spark, str(tmp_path / "shop"), {
        "customers": [
            (1, "A", None, "a@x.example", None),  # no last name
            (2, "B", "B", "a@x.example", None), (2, "B", "B", "a@x.example", None),
            (3, "C", "C", "a@x.example", None), (4, "D", "D", "d@x.example", None),
        ],
        "products": [(1, "P", None, d("1.00"), None), (2, "Q" * 101, None, d("1.00"), None)],
        "orders": [(1, 2, None, None), (2, 3, None, None), (3, 9, None, None), (4, 4, None, "x" * 21)],
        "order_items": [(1, 1, 1), (1, 2, 1), (2, 1, 1), (1, 1, 0), (4, 1, 1)],
        "reviews": [(1, 2, 1, None, None, None), (2, 3, 1, 5, None, None), (3, 2, 1, 6, None, None)],
        "shipments": [(1, 1, None, None, None, None), (2, 2, None, None, None, None)],
    })
    out = str(tmp_path / "clean")
    got = {r.table_name: tuple(r)[1:] for r in jobs.build_clean_shop(spark, root, out).collect()}
    assert got == {
        "customers": (5, 1, 2, 2), "products": (2, 0, 1, 1), "orders": (4, 0, 3, 1),
        "order_items": (5, 0, 4, 1), "reviews": (3, 0, 2, 1), "shipments": (2, 0, 1, 1),
    }
    assert jobs.violation_report(spark, out).isEmpty()
    reasons = {r.order_id: r.reasons for r in spark.read.parquet(f"{out}/rejected_orders").collect()}
    assert reasons == {2: ["fk:customer_id->customers"], 3: ["fk:customer_id->customers"], 4: ["length:status"]}


@pytest.mark.parametrize("which", ["root", "odd_root"])
def test_clean_stored_tables_break_no_rule(spark, tmp_path, which, request):
    out = str(tmp_path / "clean")
    for r in jobs.build_clean_shop(spark, request.getfixturevalue(which), out).collect():
        assert r.rows_in == r.rows_repeated + r.rows_rejected + r.rows_kept
        assert r.rows_kept == ShopStore(spark, out).read(r.table_name).count() > 0
    assert jobs.violation_report(spark, out).isEmpty()


def test_segments_group_customers_around_their_centres(spark, root):
    rows = jobs.customer_segments(spark, root).collect()
    assert len(rows) == jobs.customer_rfm(spark, root).count() and {r.segment for r in rows} == {1, 2, 3, 4, 5}
    x = np.log1p([[max(0, float(v or 0)) for v in r[1:4]] for r in rows])
    x = (x - x.mean(axis=0)) / x.std(axis=0)
    own = np.array([r.segment for r in rows]) - 1
    centres = np.stack([x[own == s].mean(axis=0) for s in range(5)])
    nearest = np.linalg.norm(x[:, None] - centres, axis=2).argmin(axis=1)
    assert (nearest != own).mean() <= 0.01


def test_few_different_customers_give_few_segments(spark):
    day = datetime(2024, 5, 1)
    orders = [(i, 1 + i % 12 if i < 12 else 1 + i % 3, day, None) for i in range(24)]
    t = frames(spark, {"orders": orders, "order_items": [], "products": []})
    got = segments.customer_segments(t).collect()
    assert len(got) == 12 and len({r.segment for r in got}) == len({r.frequency for r in got}) == 2
    empty = {**t, "orders": t["orders"].limit(0)}
    assert segments.customer_segments(empty).collect() == []


def test_forecast_uses_only_the_year_before(spark):
    cutoff = date(2024, 12, 2)
    orders = [(1, 1, datetime(2024, 12, 1, 23), None), (2, 1, datetime(2023, 12, 4), None),
              (3, 1, datetime(2023, 12, 3, 23), None), (4, 1, datetime(2024, 12, 2), None), (5, 1, None, None)]
    items = [(1, 7, 8), (2, 7, 44), (2, 8, None), (3, 9, 5), (4, 9, 5), (5, 9, 5), (2, 6, -3), (2, 5, 3)]
    t = frames(spark, {"orders": orders, "order_items": items})
    got = demand.forecast_product_demand(t, cutoff).collect()
    assert Counter(r.product_id for r in got) == {5: 4, 6: 4, 7: 4, 8: 4}
    assert {r.week_start for r in got} == {date(2024, 12, n) for n in (2, 9, 16, 23)}
    # The shop sold 52 units in the year and 8 in the last 8 weeks: it sells as ever.
    assert {r.product_id: round(r.forecast_units, 9) for r in got} == {
        5: round(3 / 52, 9), 6: 0.0, 7: 1.0, 8: 0.0}


def test_forecast_is_about_as_good_as_the_mean_or_better(spark, root):
    cutoff = date(2024, 12, 2)
    t = {name: ShopStore(spark, root).read(name) for name in ("orders", "order_items")}
    sold = t["order_items"].join(t["orders"], "order_id").dropna(subset=["order_date", "quantity"])
    units, year = Counter(), Counter()
    for r in sold.select("product_id", "order_date", "quantity").collect():
        week = (r.order_date.date() - cutoff).days // 7
        units[r.product_id, week] += r.quantity
        year[r.product_id] += r.quantity if -52 <= week < 0 else 0
    error = mean_error = 0.0
    for r in demand.forecast_product_demand(t, cutoff).collect():
        actual = units[r.product_id, (r.week_start - cutoff).days // 7]
        error += (r.forecast_units - actual) ** 2
        mean_error += (year[r.product_id] / 52 - actual) ** 2
    assert error <= 1.1 * mean_error
