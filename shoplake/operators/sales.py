"""Revenue and order-value reports.

Revenue is always quantity times the product's current price: order lines
carry no price of their own.  Every report joins lines to orders (lines of
unknown orders drop out) and to products (lines of unknown products drop out),
counts every stored row as often as it matches, and sums money exactly in
decimal.

Scale notes.  A few products (a bestseller) and customers (a reseller) carry a
large share of all lines.  Units are therefore summed per (report key,
product) *before* prices are attached: the partial aggregation collapses a hot
product to one row per map task and report key, so the product join sees a
small input whatever the skew.  Price and units multiply exactly, so
``sum(q * p) = p * sum(q)`` per product.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplake.functions.columns import clean_text, month_start
from shoplake.functions.ordering import with_position
from shoplake.functions.spread import join_parents, spread, tasks_for

Tables = Mapping[str, DataFrame]

REVENUE = "decimal(31,2)"
RUNNING = "decimal(38,2)"


# Optional entry of a table mapping: order lines already joined to their orders.
MATCHED_LINES = "matched_lines"


def matched_lines(t: Tables) -> DataFrame:
    """Order lines joined to their order rows.

    Columns ``order_id, product_id, quantity, customer_id, order_date,
    status``; a line of an order stored twice appears twice and lines of
    unknown orders drop out.  When ``t`` already holds this join under
    :data:`MATCHED_LINES` (computed once for several reports), it is used.
    """
    if MATCHED_LINES in t:
        return t[MATCHED_LINES]
    orders = t["orders"].select("order_id", "customer_id", "order_date", "status")
    items = t["order_items"].select("order_id", "product_id", "quantity")
    tasks = tasks_for(t["order_items"])
    return spread(items, tasks, "order_id").join(spread(orders, tasks, "order_id"), "order_id")


def units_by(t: Tables, **keys: Column) -> DataFrame:
    """Units of matched lines per (``keys``, product_id).

    ``keys`` are expressions over the orders' columns.  ``units`` is the sum
    of quantity (NULL quantities skipped, NULL if all are NULL).  Columns the
    keys do not use are pruned before the join.
    """
    return (
        matched_lines(t)
        .groupBy(*[c.alias(k) for k, c in keys.items()], "product_id")
        .agg(F.sum("quantity").alias("units"))
    )


def priced(units: DataFrame, t: Tables, *product_cols: str) -> DataFrame:
    """Attach price (and ``product_cols``) to per-product units; adds ``amount``."""
    products = t["products"].select("product_id", "price", *product_cols)
    return units.join(products, "product_id").withColumn(
        "amount", F.col("units") * F.col("price")
    )


def revenue_by(t: Tables, **keys: Column) -> DataFrame:
    """Exact revenue per order-side ``keys``: columns ``*keys, revenue``."""
    lines = priced(units_by(t, **keys), t)
    return lines.groupBy(*keys).agg(F.sum("amount").cast(REVENUE).alias("revenue"))


def totals_by(t: Tables, key: str) -> DataFrame:
    """Exact revenue per order or customer: columns ``key, revenue``.

    Hardly two lines share such a key and a product, so every line is priced by
    itself; summing units first would hold nearly all lines in memory.
    """
    lines = matched_lines(t).select(*dict.fromkeys([key, "order_id"]), "product_id", "quantity")
    prices = t["products"].select("product_id", "price")
    amounts = join_parents(lines, prices, "product_id", t["order_items"]).select(
        key, (F.col("quantity").cast("bigint") * F.col("price")).alias("amount")
    )
    if key == "order_id":  # few lines share an order, but many a customer
        amounts = spread(amounts, tasks_for(t["order_items"]), key)
    return amounts.groupBy(key).agg(F.sum("amount").cast(REVENUE).alias("revenue"))


# ---------------------------------------------------------------------------
# Monthly revenue


def monthly_revenue(t: Tables) -> DataFrame:
    """Revenue per calendar month of the order date, oldest first, NULL month last."""
    return (
        revenue_by(t, month=month_start("order_date"))
        .withColumnRenamed("revenue", "total_revenue")
        .orderBy(F.asc_nulls_last("month"))
    )


def cumulative_monthly_revenue(t: Tables) -> DataFrame:
    """Monthly revenue (dated months only) with its running total.

    The running sum is a window over one row per month, so its single
    partition holds a few hundred rows at most.
    """
    monthly = revenue_by(t, month=month_start("order_date")).where(F.col("month").isNotNull())
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select(
        "month",
        "revenue",
        F.sum("revenue").over(w).cast(RUNNING).alias("cumulative_revenue"),
    ).orderBy("month")


def revenue_growth_mom(t: Tables) -> DataFrame:
    """Month-over-month revenue change against the calendar month just before."""
    monthly = revenue_by(t, month=month_start("order_date")).where(F.col("month").isNotNull())
    # One row per month, so the window's single partition stays small.
    by_month = Window.orderBy("month")
    follows = F.lag("month").over(by_month) == F.add_months("month", -1).cast("timestamp_ntz")
    previous = F.when(follows, F.lag("revenue").over(by_month))
    growth = F.when(
        F.col("prev_revenue") != 0,
        (F.col("revenue") - F.col("prev_revenue")).cast("double")
        / F.col("prev_revenue").cast("double"),
    )
    return (
        monthly.withColumn("prev_revenue", previous)
        .select("month", "revenue", "prev_revenue", growth.alias("growth"))
        .orderBy("month")
    )


# ---------------------------------------------------------------------------
# Categories


def category_revenue(t: Tables) -> DataFrame:
    """``category, category_revenue`` over matched lines, category as stored."""
    units = units_by(t)
    return (
        priced(units, t, "category")
        .groupBy("category")
        .agg(F.sum("amount").cast(REVENUE).alias("category_revenue"))
    )


def revenue_by_category(t: Tables) -> DataFrame:
    """Revenue per category as stored, highest first (NULL revenue first)."""
    return category_revenue(t).orderBy(
        F.desc_nulls_first("category_revenue"), F.asc_nulls_last("category")
    )


def category_revenue_share(t: Tables) -> DataFrame:
    """Each category's revenue and its share of the total.

    The total is a sum over one row per category, so the window that spreads
    it holds a handful of rows.
    """
    rev = category_revenue(t)
    total = F.sum("category_revenue").over(Window.partitionBy())
    return rev.select(
        "category",
        "category_revenue",
        F.try_divide(
            F.col("category_revenue").cast("double"), total.cast("double")
        ).alias("share"),
    ).orderBy(F.desc_nulls_first("category_revenue"), F.asc_nulls_last("category"))


def revenue_by_month_category(t: Tables) -> DataFrame:
    """Revenue and units per (month, category): the cube behind both reports."""
    units = units_by(t, month=month_start("order_date"))
    return (
        priced(units, t, "category")
        .groupBy("month", "category")
        .agg(
            F.sum("amount").cast(REVENUE).alias("revenue"),
            F.sum("units").cast("bigint").alias("units"),
        )
        .orderBy(F.asc_nulls_last("month"), F.asc_nulls_last("category"))
    )


# ---------------------------------------------------------------------------
# Order status


def revenue_by_status(t: Tables) -> DataFrame:
    """Orders and revenue per normalised status (trimmed, lower-cased)."""
    orders = t["orders"].select("order_id", clean_text("status").alias("status"))
    n_orders = orders.groupBy("status").agg(F.countDistinct("order_id").alias("n_orders"))
    rev = revenue_by(t, status=clean_text("status"))
    return n_orders.join(rev, n_orders["status"].eqNullSafe(rev["status"]), "left").select(
        n_orders["status"], "n_orders", "revenue"
    )


REVENUE_BY_STATUS_SQL = """
WITH o AS (SELECT order_id, lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) AS status FROM shop_orders),
n AS (SELECT status, COUNT(DISTINCT order_id) AS n_orders FROM o GROUP BY status),
r AS (
  SELECT o.status, CAST(SUM(oi.quantity * p.price) AS DECIMAL(31,2)) AS revenue
  FROM o JOIN shop_order_items oi ON o.order_id = oi.order_id
  JOIN shop_products p ON oi.product_id = p.product_id
  GROUP BY o.status
)
SELECT n.status, n.n_orders, r.revenue
FROM n LEFT JOIN r ON n.status IS NOT DISTINCT FROM r.status
"""


def orders_by_month_status(t: Tables) -> DataFrame:
    """Distinct orders per (month of order date, normalised status): the order funnel over time."""
    return (
        t["orders"]
        .groupBy(month_start("order_date").alias("month"), clean_text("status").alias("status"))
        .agg(F.countDistinct("order_id").alias("n_orders"))
        .orderBy(F.asc_nulls_last("month"), F.asc_nulls_last("status"))
    )


ORDERS_BY_MONTH_STATUS_SQL = r"""
SELECT date_trunc('month', order_date) AS month,
       lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status,
       COUNT(DISTINCT order_id) AS n_orders
FROM shop_orders GROUP BY 1, 2
"""


# ---------------------------------------------------------------------------
# Per-order means and percentiles


def order_units(t: Tables) -> DataFrame:
    """Units per order over matched (order row, item row) pairs.

    Both sides are first reduced to one row per order_id (orders to their
    number of stored copies), so the join is between two tables already
    partitioned by order_id.
    """
    tasks = tasks_for(t["order_items"])
    orders = spread(t["orders"].select("order_id"), tasks, "order_id")
    items = spread(t["order_items"].select("order_id", "quantity"), tasks, "order_id")
    copies = orders.groupBy("order_id").agg(F.count(F.lit(1)).alias("copies"))
    units = items.groupBy("order_id").agg(F.sum("quantity").alias("units"))
    return units.join(copies, "order_id").select(
        "order_id", (F.col("units") * F.col("copies")).alias("units")
    )


def avg_items_per_order(t: Tables) -> DataFrame:
    """Mean units (not lines) per order that has items; one row, NULL if none."""
    return order_units(t).agg(F.avg("units").cast("double").alias("avg_items_per_order"))


def order_totals(t: Tables) -> DataFrame:
    """``order_id, order_total``: exact value of every order with a priced line."""
    return totals_by(t, "order_id").withColumnRenamed("revenue", "order_total")


def avg_order_value(t: Tables) -> DataFrame:
    """Mean order value from the exact sum of totals, as a double; one row."""
    totals = order_totals(t)
    return totals.agg(
        (F.sum("order_total").cast("double") / F.count("order_total")).alias("avg_order_value")
    )


PERCENTILES: tuple[tuple[str, float], ...] = (("p50", 0.5), ("p90", 0.9), ("p99", 0.99))


def order_value_percentiles(t: Tables) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile of order value.

    The value at rank ``ceil(p * N)`` of the sorted totals.  Totals are
    numbered with :func:`with_position` (range partitioning, no single-task
    sort); ties in value are broken by order_id so equal totals spread over
    several range partitions.
    """
    totals = order_totals(t).where(F.col("order_total").isNotNull())
    usual = int(totals.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbered = with_position(
        totals, [F.col("order_total").asc(), F.col("order_id").asc()], partitions=max(usual, tasks_for(t["orders"])))
    n = numbered.agg(F.count(F.lit(1))).scalar()
    picks = [
        numbered.where(F.col("position") == F.ceil(F.lit(p) * n))
        .agg(F.max("order_total"))
        .scalar()
        .cast(REVENUE)
        .alias(name)
        for name, p in PERCENTILES
    ]
    spark = totals.sparkSession
    return spark.range(1).select(*picks, F.when(n > 0, n).alias("n_orders"))
