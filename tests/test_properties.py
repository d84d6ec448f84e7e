"""Property tests of the skew-safe helpers against brute force on random input."""

from collections import Counter
from itertools import combinations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoplake.functions.ordering import top_k_per_group, with_position
from shoplake.operators.products import co_purchased_pairs
from shoplake.schema import TABLES

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

# Values drawn from a tiny range so ties and one dominant key are common.
ROWS = st.lists(st.tuples(st.integers(0, 3), st.integers(-2, 2)), min_size=0, max_size=60)


@SETTINGS
@given(ROWS, st.integers(1, 5))
def test_positions_equal_sorted_order(spark, rows, partitions):
    data = [(i, g, v) for i, (g, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "id long, g long, v long")
    got = {r.id: r.position for r in with_position(df, [F.asc("v"), F.desc("id")], partitions=partitions).collect()}
    expected = sorted(data, key=lambda r: (r[2], -r[0]))
    assert got == {r[0]: n + 1 for n, r in enumerate(expected)}


@SETTINGS
@given(ROWS, st.integers(1, 4))
def test_top_k_equals_sorted_prefix(spark, rows, k):
    data = [(i, g, v) for i, (g, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "id long, g long, v long")
    got = {(r.g, r.rank): r.id for r in top_k_per_group(df, ["g"], [F.desc("v"), F.asc("id")], k).collect()}
    expected = {}
    for g in {r[1] for r in data}:
        ranked = sorted((r for r in data if r[1] == g), key=lambda r: (-r[2], r[0]))[:k]
        expected.update({(g, n + 1): r[0] for n, r in enumerate(ranked)})
    assert got == expected


@SETTINGS
@given(
    st.lists(st.tuples(st.integers(1, 6), st.integers(1, 12)), min_size=0, max_size=80),
    st.integers(1, 5),
    st.integers(1, 3),
)
def test_pairs_equal_brute_force(spark, lines, block, min_orders):
    items = spark.createDataFrame([(o, p, 1) for o, p in lines], TABLES["order_items"].schema)
    got = {(r.product_a, r.product_b): r.n_orders for r in co_purchased_pairs({"order_items": items}, min_orders, block).collect()}
    baskets = {}
    for o, p in lines:
        baskets.setdefault(o, set()).add(p)
    counts = Counter(pair for ps in baskets.values() for pair in combinations(sorted(ps), 2))
    assert got == {pair: n for pair, n in counts.items() if n >= min_orders}
