"""Demand forecasts for restocking."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Tables = Mapping[str, DataFrame]

HISTORY_WEEKS = 52
#: The shop's present level of sales is taken from so many last weeks.
RECENT_WEEKS = 8


def forecast_product_demand(t: Tables, cutoff: date, weeks: int = 4) -> DataFrame:
    """Units of each product expected in each of the ``weeks`` from ``cutoff`` on.

    A product's weekly mean over the year before is scaled by how the whole
    shop has sold lately against that year: single products sell too few units
    a week to show a trend of their own.  Only orders before ``cutoff`` are
    used.  Products without a dated order line in that year get no rows.
    """
    def before(n: int):
        return F.lit((cutoff - timedelta(weeks=n)).isoformat()).cast("timestamp_ntz")

    orders = t["orders"].where(
        (F.col("order_date") >= before(HISTORY_WEEKS)) & (F.col("order_date") < before(0))
    ).select("order_id", (F.col("order_date") >= before(RECENT_WEEKS)).alias("recent"))
    sold = (
        t["order_items"].join(orders, "order_id").groupBy("product_id")
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"),
             F.coalesce(F.sum(F.when(F.col("recent"), F.col("quantity"))), F.lit(0)).alias("recent_units"))
    )
    total = sold.agg(F.sum("units").alias("units"), F.sum("recent_units").alias("recent")).first()
    level = 1.0
    if (total["units"] or 0) > 0 and total["recent"] > 0:
        level = (total["recent"] / RECENT_WEEKS) / (total["units"] / HISTORY_WEEKS)
    starts = [F.lit((cutoff + timedelta(weeks=n)).isoformat()).cast("date") for n in range(weeks)]
    return sold.select(
        "product_id", F.explode(F.array(*starts)).alias("week_start"),
        (F.greatest("units", F.lit(0)) * F.lit(level / HISTORY_WEEKS)).alias("forecast_units"),
    )
