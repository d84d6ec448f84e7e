"""Revenue at the prices that held when the orders were placed."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.columns import month_start
from shoplake.operators.sales import REVENUE, matched_lines

Tables = Mapping[str, DataFrame]


def prices_in_force(history: DataFrame) -> DataFrame:
    """One row per product: ``prices``, its (valid_from, price) in the order of time.

    Of prices with the same ``valid_from`` the one entered last holds; prices
    without a time never do.
    """
    dated = history.where(F.col("valid_from").isNotNull())
    last = dated.groupBy("product_id", "valid_from").agg(F.max_by("price", "price_id").alias("price"))
    return last.groupBy("product_id").agg(
        F.sort_array(F.collect_list(F.struct("valid_from", "price"))).alias("prices"))


def revenue_as_charged(t: Tables) -> DataFrame:
    """Monthly revenue at the prices of the order date, beside revenue at today's prices.

    Each product brings its prices as one list, so every line meets one row however
    often a bestseller's price changes, and looks up the last price before its order.
    ``unpriced_lines`` counts lines for which the history has none.
    """
    products = t["products"].select("product_id", F.col("price").alias("current")).join(
        prices_in_force(t["price_history"]), "product_id", "left")
    held = F.filter("prices", lambda p: p["valid_from"] <= F.col("order_date"))
    lines = (
        matched_lines(t).select("product_id", "quantity", "order_date").join(products, "product_id")
        .withColumn("charged", F.try_element_at(held, F.lit(-1))["price"])
    )
    return (
        lines.groupBy(month_start("order_date").alias("month"))
        .agg(
            F.sum(F.col("quantity") * F.col("charged")).cast(REVENUE).alias("charged_revenue"),
            F.sum(F.col("quantity") * F.col("current")).cast(REVENUE).alias("current_revenue"),
            F.count(F.when(F.col("charged").isNull(), 1)).alias("unpriced_lines"),
        )
        .orderBy(F.asc_nulls_last("month"))
    )


REVENUE_AS_CHARGED_SQL = """
WITH h AS (
  SELECT product_id, valid_from, arg_max(price, price_id) AS price
  FROM shop_price_history WHERE valid_from IS NOT NULL GROUP BY 1, 2
), v AS (
  SELECT *, LEAD(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS valid_to FROM h
)
SELECT CAST(date_trunc('month', o.order_date) AS TIMESTAMP) AS month,
       CAST(SUM(oi.quantity * v.price) AS DECIMAL(31,2)) AS charged_revenue,
       CAST(SUM(oi.quantity * p.price) AS DECIMAL(31,2)) AS current_revenue,
       COUNT(*) FILTER (WHERE v.price IS NULL) AS unpriced_lines
FROM shop_order_items oi
JOIN shop_orders o ON oi.order_id = o.order_id
JOIN shop_products p ON oi.product_id = p.product_id
LEFT JOIN v ON v.product_id = oi.product_id AND v.valid_from <= o.order_date
  AND (v.valid_to IS NULL OR o.order_date < v.valid_to)
GROUP BY 1
"""
