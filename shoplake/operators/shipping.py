"""Shipment reports and shipment/order consistency signals."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.columns import clean_text, days_between, month_start, share
from shoplake.schema import SHIPPED_STATUSES

Tables = Mapping[str, DataFrame]


def shipping_time_by_carrier(t: Tables) -> DataFrame:
    """Shipment counts and transit days per carrier (case and blanks ignored)."""
    both = F.col("shipped_date").isNotNull() & F.col("delivery_date").isNotNull()
    transit = F.when(both, days_between("shipped_date", "delivery_date"))
    return t["shipments"].groupBy(clean_text("shipping_method").alias("carrier")).agg(
        F.count(F.lit(1)).alias("n_shipments"),
        F.count(F.when(both, 1)).alias("n_delivered_dates"),
        F.avg(transit).alias("avg_transit_days"),
        F.max(transit).alias("max_transit_days"),
    )


SHIPPING_TIME_BY_CARRIER_SQL = r"""
SELECT lower(regexp_replace(shipping_method, '^\s+|\s+$', '', 'g')) AS carrier,
       COUNT(*) AS n_shipments,
       COUNT(*) FILTER (WHERE shipped_date IS NOT NULL AND delivery_date IS NOT NULL) AS n_delivered_dates,
       AVG((epoch(delivery_date) - epoch(shipped_date)) / 86400.0) AS avg_transit_days,
       MAX((epoch(delivery_date) - epoch(shipped_date)) / 86400.0) AS max_transit_days
FROM shop_shipments GROUP BY 1
"""


def late_deliveries(t: Tables, sla_days: float = 7) -> DataFrame:
    """Shipments delivered more than ``sla_days`` days after the order."""
    orders = t["orders"].select("order_id", "order_date").distinct()
    days = days_between("order_date", "delivery_date")
    return (
        t["shipments"]
        .select("shipment_id", "order_id", "delivery_date")
        .join(orders, "order_id")
        .where(F.col("order_date").isNotNull() & F.col("delivery_date").isNotNull())
        .select("shipment_id", "order_id", "order_date", "delivery_date", days.alias("days_to_deliver"))
        .where(F.col("days_to_deliver") > F.lit(float(sla_days)))
    )


LATE_DELIVERIES_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_date FROM shop_orders)
SELECT s.shipment_id, s.order_id, o.order_date, s.delivery_date,
       (epoch(s.delivery_date) - epoch(o.order_date)) / 86400.0 AS days_to_deliver
FROM shop_shipments s JOIN o ON s.order_id = o.order_id
WHERE o.order_date IS NOT NULL AND s.delivery_date IS NOT NULL
  AND (epoch(s.delivery_date) - epoch(o.order_date)) / 86400.0 > 7
"""


def _shipped(status_col: str = "status"):
    return clean_text(status_col).isin(*SHIPPED_STATUSES)


def shipped_orders_missing_shipment(t: Tables) -> DataFrame:
    """Orders marked shipped or delivered that have no shipment row."""
    shipped = t["shipments"].select("order_id").distinct()
    return (
        t["orders"]
        .where(_shipped())
        .join(shipped, "order_id", "left_anti")
        .select("order_id", "customer_id", "order_date", "status")
        .distinct()
    )


SHIPPED_ORDERS_MISSING_SHIPMENT_SQL = r"""
SELECT DISTINCT o.order_id, o.customer_id, o.order_date, o.status FROM shop_orders o
WHERE lower(regexp_replace(o.status, '^\s+|\s+$', '', 'g')) IN ('shipped', 'delivered')
  AND NOT EXISTS (SELECT 1 FROM shop_shipments s WHERE s.order_id = o.order_id)
"""


def shipment_status_mismatch(t: Tables) -> DataFrame:
    """Shipments whose state contradicts their order's status, one row per reason."""
    orders = t["orders"].select("order_id", clean_text("status").alias("order_status")).distinct()
    ships = t["shipments"].select(
        "shipment_id", "order_id", clean_text("status").alias("shipment_status")
    )
    o, s = F.col("order_status"), F.col("shipment_status")
    not_shipped = F.when(
        o.isNull() | ~o.isin(*SHIPPED_STATUSES), F.lit("order_not_shipped")
    )
    disagrees = F.when(
        ((s == "delivered") & (o == "shipped")) | ((s == "in_transit") & (o == "delivered")),
        F.lit("status_disagrees"),
    )
    reasons = F.filter(F.array(not_shipped, disagrees), lambda r: r.isNotNull())
    return (
        ships.join(orders, "order_id")
        .select("shipment_id", "order_id", "shipment_status", "order_status", F.explode(reasons).alias("reason"))
    )


SHIPMENT_STATUS_MISMATCH_SQL = r"""
WITH o AS (SELECT DISTINCT order_id, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS order_status FROM shop_orders),
s AS (SELECT shipment_id, order_id, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS shipment_status FROM shop_shipments),
j AS (SELECT s.shipment_id, s.order_id, s.shipment_status, o.order_status FROM s JOIN o ON s.order_id = o.order_id)
SELECT *, 'order_not_shipped' AS reason FROM j
WHERE order_status IS NULL OR order_status NOT IN ('shipped', 'delivered')
UNION ALL
SELECT *, 'status_disagrees' AS reason FROM j
WHERE (shipment_status = 'delivered' AND order_status = 'shipped')
   OR (shipment_status = 'in_transit' AND order_status = 'delivered')
"""


def duplicate_shipments(t: Tables) -> DataFrame:
    """Orders shipped more than once, with their sorted shipment ids."""
    return (
        t["shipments"]
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("n_shipments"),
            F.array_sort(F.collect_list("shipment_id")).alias("shipment_ids"),
        )
        .where(F.col("n_shipments") >= 2)
    )


DUPLICATE_SHIPMENTS_SQL = """
SELECT order_id, COUNT(*) AS n_shipments, list_sort(list(shipment_id)) AS shipment_ids
FROM shop_shipments GROUP BY order_id HAVING COUNT(*) >= 2
"""


def carrier_on_time_rate(t: Tables, sla_days: float = 7) -> DataFrame:
    """Per carrier and month of shipping: deliveries within ``sla_days`` of the order.

    Counts shipments whose order is known and whose order and delivery dates
    are both present; ``on_time_rate`` is the share delivered within the SLA.
    """
    orders = t["orders"].select("order_id", "order_date").distinct()
    days = days_between("order_date", "delivery_date")
    dated = (
        t["shipments"]
        .join(orders, "order_id")
        .where(F.col("order_date").isNotNull() & F.col("delivery_date").isNotNull())
    )
    return (
        dated.groupBy(clean_text("shipping_method").alias("carrier"), month_start("shipped_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_delivered"),
            F.count(F.when(days <= F.lit(float(sla_days)), 1)).alias("n_on_time"),
        )
        .select("carrier", "month", "n_delivered", "n_on_time", share("n_on_time", "n_delivered").alias("on_time_rate"))
    )


CARRIER_ON_TIME_RATE_SQL = r"""
WITH o AS (SELECT DISTINCT order_id, order_date FROM shop_orders)
SELECT lower(regexp_replace(s.shipping_method, '^\s+|\s+$', '', 'g')) AS carrier,
       date_trunc('month', s.shipped_date) AS month,
       COUNT(*) AS n_delivered,
       COUNT(*) FILTER (WHERE (epoch(s.delivery_date) - epoch(o.order_date)) / 86400.0 <= 7) AS n_on_time,
       CAST(COUNT(*) FILTER (WHERE (epoch(s.delivery_date) - epoch(o.order_date)) / 86400.0 <= 7) AS DOUBLE) / COUNT(*) AS on_time_rate
FROM shop_shipments s JOIN o ON s.order_id = o.order_id
WHERE o.order_date IS NOT NULL AND s.delivery_date IS NOT NULL
GROUP BY 1, 2
"""
