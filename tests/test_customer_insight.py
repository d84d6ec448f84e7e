"""Recommendations, purchase sequences, unified accounts and the other learned or derived customer reports."""

import hashlib
import hmac
import random
import tracemalloc
from datetime import datetime, timedelta
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shoplake import jobs
from shoplake.operators import accounts, journeys, pricing, products, trends
from shoplake.schema import PRICE_HISTORY
from shoplake.sources.store import ShopStore, shop_tables
from tests.fixtures import d, frames, golden_rows, ts, write_shop

DAY = datetime(2024, 1, 1)


# -- recommendations ----------------------------------------------------------


def bought_pairs(t):
    rows = t["order_items"].join(t["orders"], "order_id").select("customer_id", "product_id").distinct()
    return {tuple(r) for r in rows.collect()}


# -- purchase sequences and expected orders -----------------------------------


@pytest.mark.parametrize("rows_at_a_time", [1, 2, 3, 100])
def test_followers_are_counted_across_batches(rows_at_a_time):
    """Customers whose purchases run over several batches count once."""
    rows = [(1, [0]), (1, [1]), (1, [0, 2]), (1, [1]), (2, [1]), (2, [0]), (3, [0, 1]), (4, [0]), (4, [2]), (4, [1])]
    batches = [
        pa.record_batch([pa.array([c for c, _ in part]), pa.array([b for _, b in part])], names=["customer_id", "bought"])
        for part in (rows[i : i + rows_at_a_time] for i in range(0, len(rows), rows_at_a_time))
    ]
    asked = [(0,), (0, 1), (0, 1, 0), (0, 1, 0, 1), (0, 2), (0, 2, 1), (1,), (1, 0)]
    (got,) = journeys._count_followers(iter(batches), asked, 3)
    assert got.column(1).to_pylist() == [4, 2, 1, 1, 2, 2, 4, 2]


def test_purchase_sequences_match_a_search_per_customer(spark):
    draw = random.Random(2)
    names = ["Toys", " toys", "Books", "Home", "Beauty", None]
    products = [(i, "P", name, d("1.00"), None) for i, name in enumerate(names)]
    orders = [(i, draw.randrange(30), DAY + timedelta(days=draw.randrange(12)), None) for i in range(160)]
    orders += [orders[0], (500, 1, None, None), (501, 99, DAY, None)]
    items = [(o[0], draw.randrange(len(names) + 1), 1) for o in orders for _ in range(2)]
    t = frames(spark, {"orders": orders, "order_items": items, "products": products})
    category = {i: name.strip().lower() for i, name in enumerate(names) if name}
    dates = {o[0]: o for o in orders}
    history = {}
    for order, product, _ in items:
        if category.get(product) and dates[order][2]:
            history.setdefault(dates[order][1], {}).setdefault(dates[order][2], set()).add(category[product])

    def follows(days, sequence):
        for day in sorted(days):
            if sequence and sequence[0] in days[day]:
                sequence = sequence[1:]
        return not sequence

    want, sequences = {}, [()]
    while sequences:
        longer = [(*s, c) for s in sequences for c in sorted(set(category.values()))]
        n = {s: sum(follows(days, s) for days in history.values()) for s in longer}
        sequences = [s for s in longer if n[s] >= 0.3 * len(history)]
        want |= {s: n[s] for s in sequences if len(s) > 1}
    got = journeys.purchase_sequences(t, 0.3).collect()
    assert {tuple(r.categories): r.n_customers for r in got} == want and max(map(len, want)) > 2
    assert all(r.share == r.n_customers / len(history) for r in got)
    assert journeys.purchase_sequences({**t, "orders": t["orders"].limit(0)}).collect() == []


def test_expected_orders_beat_the_usual_quarter_and_ignore_later_orders(spark, root):
    cutoff = datetime(2024, 10, 1)
    t = dict(shop_tables(spark, root))
    got = {r.customer_id: r for r in journeys.expected_customer_orders(t, cutoff).collect()}
    counts = {c: [0, 0, 0] for c in got}
    for r in journeys.dated_orders(t).collect():
        if r.customer_id in got:
            ago = cutoff - r.order_date
            counts[r.customer_id][0] += ago > timedelta(0)
            counts[r.customer_id][1] += timedelta(0) < ago <= timedelta(days=364)
            counts[r.customer_id][2] += timedelta(days=-91) < ago <= timedelta(0)
    error = usual = 0.0
    for c, (n, year, actual) in counts.items():
        assert got[c].n_orders == n and got[c].expected_orders >= 0
        error += (got[c].expected_orders - actual) ** 2 / (1 + n)
        usual += (year / 4 - actual) ** 2 / (1 + n)
    assert error <= 0.92 * usual
    t["orders"] = t["orders"].where(F.col("order_date") < F.lit(cutoff).cast("timestamp_ntz"))
    again = journeys.expected_customer_orders(t, cutoff).collect()
    assert {r.customer_id: r.expected_orders for r in again} == pytest.approx(
        {c: r.expected_orders for c, r in got.items()})


def test_expected_orders_without_history(spark):
    t = frames(spark, {"orders": [(1, 7, datetime(2024, 9, 1), None), (2, 7, datetime(2024, 8, 1), None)]})
    got = journeys.expected_customer_orders(t, datetime(2024, 10, 1)).collect()
    assert [tuple(r) for r in got] == [(7, 2, 0.5)]


def test_frequent_baskets_match_all_product_sets(spark):
    draw = random.Random(9)
    items = [(order, draw.choice([1, 1, 2, 3, 4, 5, 6]), 1) for order in range(200) for _ in range(5)]
    baskets = {}
    for order, product, _ in items:
        baskets.setdefault(order, set()).add(product)
    sets = [c for size in range(2, 7) for c in combinations(range(1, 7), size)]
    n = {c: sum(set(c) <= own for own in baskets.values()) for c in sets}
    t = frames(spark, {"order_items": items})
    got = {tuple(r.products): r.n_orders for r in products.frequent_baskets(t, 0.05).collect()}
    assert got == {c: k for c, k in n.items() if k >= 10} and max(map(len, got)) > 2
    assert products.frequent_baskets({"order_items": t["order_items"].limit(0)}).collect() == []


# -- accounts -----------------------------------------------------------------


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return len(b) - len(a) == 1 and any(a == b[:i] + b[i + 1:] for i in range(len(b)))


def persons(rows):
    clean = {i: [x and x.strip().lower() for x in own] for i, *own in rows}
    group = {i: {i} for i in clean}
    for a, b in combinations(clean, 2):
        (f, l, e), (g, m, h) = clean[a], clean[b]
        if None not in (f, l, e, g, m, h) and (f, l) == (g, m) and one_apart(*(x.rpartition("@")[0] if "@" in x else x for x in (e, h))):
            joined = group[a] | group[b]
            for i in joined:
                group[i] = joined
    return {(i, min(g), len(g)) for i, g in group.items()}


def test_unified_accounts_match_all_pairs(spark):
    draw = random.Random(6)
    rows = []
    for i in range(400):  # made-up people who share few names
        local = "".join(draw.choice("ab") for _ in range(draw.randrange(1, 8)))
        email = draw.choice([local + "@x.example", f" {local.upper()}@Y.example ", local, "a@b@" + local, "@x.example"])
        rows.append((i, draw.choice(["Ann", "ann ", "Bo"]), draw.choice(["Ö", "ö", "Li", None]), draw.choice([email] * 9 + [None])))
    t = frames(spark, {"customers": [(*r, None) for r in [*rows, rows[5]]]})
    assert {tuple(r) for r in accounts.unify_customer_accounts(t).collect()} == persons(rows)


def test_a_chain_of_accounts_is_one_person(spark):
    rows = [(100 - i, "Ann", "Li", "a" * i + "@x.example") for i in range(40)]
    t = frames(spark, {"customers": [(*r, None) for r in rows]})
    assert {tuple(r)[1:] for r in accounts.unify_customer_accounts(t).collect()} == {(61, 40)}


# -- revenue ------------------------------------------------------------------


def best_cutting(values, penalty):
    n, best = len(values), None
    cut = penalty * np.log(n) * np.mean(np.diff(values) ** 2) / 2
    for k in range(n):
        for starts in combinations(range(1, n), k):
            cost = sum(((p - p.mean()) ** 2).sum() for p in np.split(values, starts)) + k * cut
            if best is None or cost < best[0] - 1e-9:
                best = cost, list(starts)
    return best[1]


def test_level_shifts_match_all_cuttings():
    draw = np.random.default_rng(1)
    for n in range(2, 12):
        values = np.round(draw.normal(size=n) + 6 * (np.arange(n) > n // 2), 1)
        for penalty in (0.2, 1):
            assert trends.level_shifts(values, penalty) == best_cutting(values, penalty)
    assert trends.level_shifts(np.full(50, 3.3), 5) == trends.level_shifts(np.zeros(0), 5) == []


def test_revenue_moves_to_another_level(spark):
    orders = [(i, 1, DAY + timedelta(days=i), None) for i in range(60)]
    items = [(i, 1, 10 + i % 2 if i < 30 else 90 + i % 2) for i in range(60)] + [(5, 2, 1), (7, 3, 1)]
    products = [(1, "P", "Toys ", d("2.00"), None), (2, "Q", None, d("9.00"), None), (3, "R", "home", d("0.00"), None)]
    t = frames(spark, {"orders": orders, "order_items": items, "products": products})
    got = [tuple(r) for r in trends.revenue_level_shifts(t).collect()]
    assert got == [("toys", datetime(2024, 1, 31).date(), 21.0, 181.0)]
    assert trends.revenue_level_shifts({**t, "orders": t["orders"].limit(0)}).collect() == []


def test_prices_of_the_order_date(spark):
    history = [
        (1, 10, d("5.00"), ts("2024-01-15 10:00:00")), (2, 10, d("6.00"), ts("2024-01-15 10:00:00")),
        (3, 10, d("7.00"), ts("2024-01-15 10:00:01")), (4, 20, d("1.00"), None), (5, 99, d("1.00"), ts("2020-01-01")),
    ]
    t = frames(spark, golden_rows()) | {"price_history": spark.createDataFrame(history, PRICE_HISTORY)}
    got = {r.month: tuple(r)[1:] for r in pricing.revenue_as_charged(t).collect()}
    assert got == {  # product 10 was sold at 6.00, the later entry; nothing else has a price
        ts("2024-01-01"): (d("12.00"), d("145.48"), 2), ts("2024-03-01"): (None, d("22.00"), 1),
        None: (None, d("59.97"), 1),
    }


# -- pseudonyms ---------------------------------------------------------------


def test_pseudonymised_copy(spark, scratch):
    root = write_shop(spark, f"{scratch}/shop", golden_rows())
    secret = "made up for this test"
    orders = jobs.pseudonymise_shop(spark, root, secret, f"{scratch}/copy")
    ref = {i: hmac.new(secret.encode(), str(i).encode(), hashlib.sha256).hexdigest() for i in range(9)}
    stored = ShopStore(spark, root).read("orders").collect()
    assert sorted(map(tuple, orders.collect())) == sorted((r[0], ref[r[1]], *r[2:]) for r in stored)
    read = lambda name: spark.read.parquet(f"{scratch}/copy/shop_{name}.parquet")
    assert read("customers").columns == ["customer_ref", "created_at"]
    assert {r.customer_ref for r in read("customers").collect()} == {ref[i] for i in (1, 2, 3, 4)}
    assert "comment" not in read("reviews").columns and read("reviews").count() == 5
    assert read("order_items").count() == 5
    other = jobs.pseudonymise_shop(spark, root).collect()
    assert not {r.customer_ref for r in other} & set(ref.values())
    with pytest.raises(ValueError):
        jobs.pseudonymise_shop(spark, root, "x" * 65)


def test_accounts_with_a_name_of_their_own_are_not_compared(spark, monkeypatch):
    spellings = accounts._spellings
    fail = F.raise_error(F.lit("compared with nobody"))
    monkeypatch.setattr(accounts, "_spellings", lambda c: F.when(F.col(c) == "alone", fail).otherwise(spellings(c)))
    people = [(1, "A", "B", "ann@x", None), (2, "a", "b", "anne@y", None), (3, "C", "D", "alone@x", None)]
    got = accounts.unify_customer_accounts(frames(spark, {"customers": people})).collect()
    assert sorted(map(tuple, got)) == [(1, 1, 2), (2, 1, 2), (3, 3, 1)]
