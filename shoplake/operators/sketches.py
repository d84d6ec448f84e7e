"""One-pass, bounded-memory estimates: quantiles, distinct counts, heavy hitters.

Every estimate is a mergeable sketch aggregate, so Spark computes it with a
partial aggregate per map task and merges the small sketches after the shuffle;
no task ever holds the raw values of a group.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.columns import month_start
from shoplake.operators.sales import PERCENTILES, order_totals

Tables = Mapping[str, DataFrame]

# Rank accuracy of the quantile sketch: rank error at most N / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# log2 of the number of HLL buckets: relative standard error about 1.04 / 2**(14/2) = 0.8%.
HLL_LG_K = 14
# Spark's frequent-items sketch errs by about 3.5 / counters of all rows, and holds
# this many counters at most.
MOST_COUNTERS = 1_000_000


def approx_order_value_quantiles(t: Tables) -> DataFrame:
    """Approximate p50, p90 and p99 of order value plus the exact number of orders."""
    totals = order_totals(t).where(F.col("order_total").isNotNull())
    q = F.percentile_approx(
        F.col("order_total").cast("double"), [p for _, p in PERCENTILES], QUANTILE_ACCURACY
    )
    agg = totals.agg(q.alias("q"), F.count(F.lit(1)).alias("n_orders"))
    return agg.select(
        *[F.col("q")[i].alias(name) for i, (name, _) in enumerate(PERCENTILES)], "n_orders"
    )


def approx_distinct_buyers_per_product(t: Tables) -> DataFrame:
    """Estimated distinct buyers per product (HyperLogLog sketch per product)."""
    buyers = t["orders"].select("order_id", "customer_id")
    lines = t["order_items"].select("order_id", "product_id").join(buyers, "order_id")
    return lines.groupBy("product_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", HLL_LG_K)).cast("double").alias("est_buyers")
    )


def approx_distinct_customers_by_month(t: Tables) -> DataFrame:
    """Estimated distinct ordering customers per month of dated orders."""
    return (
        t["orders"]
        .where(F.col("order_date").isNotNull())
        .groupBy(month_start("order_date").alias("month"))
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", HLL_LG_K))
            .cast("double")
            .alias("est_customers")
        )
        .orderBy("month")
    )


def approx_heavy_hitter_products(t: Tables, min_share: float = 0.01) -> DataFrame:
    """Products on at least ``min_share`` of all order lines, from a frequent-items sketch.

    One pass: the sketch's counters follow from ``min_share``, so that its error
    stays below a quarter of it; a share too small for that fails.  At most ``1 / min_share`` products can reach the
    share, so the sketch is asked for twice that many; products are kept when
    the estimated share reaches the midpoint between ``min_share / 2`` and
    ``min_share``, which the sketch's error bound cannot cross.
    """
    k = int(2 / min_share)
    counters = max(1024, int(16 / min_share))
    if not 0 < min_share <= 1 or counters > MOST_COUNTERS:
        raise ValueError(f"min_share must be from {16 / MOST_COUNTERS} to 1, got {min_share}")
    sketch = t["order_items"].agg(
        F.expr(f"approx_top_k(product_id, {k}, {counters})").alias("top"),
        F.count(F.lit(1)).alias("n"),
    )
    return (
        sketch.select(F.explode("top").alias("e"), "n")
        .select(
            F.col("e.item").alias("product_id"),
            (F.col("e.count") / F.col("n")).cast("double").alias("est_share"),
        )
        .where(F.col("est_share") >= F.lit(0.75 * min_share))
    )
