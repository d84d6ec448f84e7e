"""Taking in the night's orders and bringing the nine reports up to date.

All nine reports follow from sums and counts per month, category, customer and
product.  These are kept beside the tables: once for the stored history, and once
for each night, from that night's rows alone.  Added up they give the reports, so
a night costs what its orders cost, plus one row per customer and product.

New orders get ids above every stored order and order line.  So no old line can
join a new order, and the sums of a night never change later.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.columns import customer_name, month_start
from shoplake.operators import customers, sales
from shoplake.operators.sales import REVENUE
from shoplake.plans import ingest
from shoplake.schema import TABLE_NAMES
from shoplake.sources.store import ShopStore, Tables as StoredTables

Tables = Mapping[str, DataFrame]

RUN_PREFIX = "nightly-"
REPORTS = "nightly_reports"
#: One row of sums: what it is of, and up to three numbers.
SUMS = "kind string, id bigint, name string, month timestamp_ntz, total decimal(38,2), n bigint, all bigint"
_KEYS = ("kind", "id", "name", "month")


def _sums(kind: str, rows: DataFrame, **columns: Column | str) -> DataFrame:
    fields = [f.split() for f in SUMS.split(", ")]
    given = {"kind": F.lit(kind), **{k: F.col(c) if isinstance(c, str) else c for k, c in columns.items()}}
    return rows.select(*(given.get(name, F.lit(None)).cast(kind_).alias(name) for name, kind_ in fields))


def order_sums(t: Tables) -> DataFrame:
    """What the orders and lines of ``t`` add to the reports."""
    orders = t["orders"].groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    units = t["order_items"].groupBy("product_id").agg(F.sum("quantity").alias("units"))
    per_order = sales.order_units(t).agg(F.sum("units").alias("total"), F.count("units").alias("n"))
    totals = sales.order_totals(t).agg(F.sum("order_total").alias("total"), F.count("order_total").alias("n"))
    return reduce(DataFrame.unionByName, [
        _sums("month", sales.revenue_by(t, month=month_start("order_date")), month="month", total="revenue"),
        _sums("category", sales.category_revenue(t), name="category", total="category_revenue"),
        _sums("spend", sales.totals_by(t, "customer_id"), id="customer_id", total="revenue"),
        _sums("orders", orders, id="customer_id", n="n"),
        _sums("units", units, id="product_id", total="units"),
        _sums("order units", per_order, total="total", n="n"),
        _sums("order totals", totals, total="total", n="n"),
    ])


def review_sums(t: Tables) -> DataFrame:
    reviews = t["reviews"].groupBy("product_id").agg(
        F.sum("rating").alias("total"), F.count("rating").alias("n"), F.count(F.lit(1)).alias("all"))
    return _sums("reviews", reviews, id="product_id", total="total", n="n", all="all")


def reports_from_sums(sums: DataFrame, t: Tables) -> dict[str, DataFrame]:
    """The nine reports, as the jobs of the same names give them."""
    sums = sums.groupBy(*_KEYS).agg(*(F.sum(c).alias(c) for c in ("total", "n", "all")))

    def of(kind: str) -> DataFrame:
        return sums.where(F.col("kind") == kind)

    mean = F.try_divide(F.col("total").cast("double"), F.col("n"))
    spend = of("spend").select(F.col("id").alias("customer_id"), F.col("total").alias("revenue"))
    spend = customers.named_spend(spend, t)
    products = t["products"].select(F.col("product_id"), F.col("name").alias("product_name"))
    name = F.col("product_name").alias("name")
    repeat = (
        of("orders").withColumnRenamed("id", "customer_id").join(customers.customer_copies(t), "customer_id")
        .select("customer_id", customer_name().alias("customer_name"), (F.col("n") * F.col("copies")).alias("orders_count"))
    )
    units = of("units").withColumnRenamed("id", "product_id").join(products, "product_id")
    reviews = of("reviews").withColumnRenamed("id", "product_id").join(products, "product_id")
    return {
        "monthly_revenue": of("month").select("month", F.col("total").cast(REVENUE).alias("total_revenue")),
        "top_customers": spend.withColumnRenamed("spend", "total_spent")
        .orderBy(F.desc_nulls_first("total_spent"), "customer_id").limit(10),
        "avg_items_per_order": of("order units").select(mean.alias("avg_items_per_order")),
        "revenue_by_category": of("category").select(
            F.col("name").alias("category"), F.col("total").cast(REVENUE).alias("category_revenue")),
        "best_selling_products": units.select(
            "product_id", name, F.col("total").cast("bigint").alias("total_units_sold"))
        .orderBy(F.desc_nulls_first("total_units_sold"), "product_id").limit(10),
        "avg_order_value": of("order totals").select(mean.alias("avg_order_value")),
        "repeat_customers": repeat.where(F.col("orders_count") >= 2),
        "product_ratings": reviews.select(
            "product_id", name, mean.alias("avg_rating"), F.col("all").alias("review_count")),
        "customer_lifetime_value": spend.withColumnRenamed("spend", "lifetime_value"),
    }


def measures(report: str, rows: DataFrame) -> DataFrame:
    """``report, key, measure, value``: a row per report row and numeric column."""
    columns = dict(rows.dtypes)
    keys = {
        "month": F.date_format("month", "yyyy-MM-dd"), "category": F.col("category"),
        "customer_id": F.col("customer_id").cast("string"), "product_id": F.col("product_id").cast("string"),
    } if len(columns) > 1 else {}
    key = next((expression for name, expression in keys.items() if name in columns), F.lit(""))
    numbers = [c for c, kind in columns.items() if kind != "string" and c not in keys]
    value = F.explode(F.array(*(
        F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in numbers)))
    return rows.select(F.lit(report).alias("report"), key.alias("key"), value.alias("m")).select("report", "key", "m.*")


def _tags(paths: list[str]) -> set[str]:
    return {p.rstrip("/").rsplit("/", 1)[-1] for p in paths}


def _history(store: ShopStore) -> tuple[str, tuple[str, ...]]:
    """Where the sums of the present history are kept, and the tags of all nights.

    Rows that other jobs append may touch old orders, and a new price changes all
    revenue: both call for new sums of the whole history, under another name.
    """
    tags = set().union(*(_tags(store.parts(name)) for name in TABLE_NAMES if name != "shipments"))
    nights = tuple(sorted(t for t in tags if t.startswith(RUN_PREFIX)))
    prices = store.read("products").agg(
        F.count(F.lit(1)), F.bit_xor(F.xxhash64("product_id", "price", "category"))).first()
    state = repr((sorted(tags - set(nights)), *prices))
    return f"report_sums_{hashlib.sha256(state.encode()).hexdigest()[:16]}", nights


def nightly_shop_update(store: ShopStore, as_of: datetime) -> DataFrame:
    """Append the inbox's new orders and write the nine updated reports.

    Accepted and rejected orders are handled as in
    :func:`shoplake.plans.ingest.ingest_inbox`.  A run stopped anywhere is finished
    by the next one: its rows and sums are written again under the same tag.
    Returns every report's numbers, one a row.
    """
    spark = store.spark
    run = ingest.unfinished_run(store, RUN_PREFIX) or f"{RUN_PREFIX}{uuid.uuid4().hex[:12]}"
    ingest.ingest_inbox(store, store.read("order_inbox"), as_of, run, past_stray_lines=True)

    kept, nights = _history(store)
    known = _tags(store.fs.children(store.side_root(kept)))
    if "history" not in known:
        before = StoredTables(store, exclude=nights)
        store.write_side(kept, order_sums(before).unionByName(review_sums(before)), "history")
    for night in nights:
        if night not in known:
            own = {
                name: spark.read.schema(store.table(name).schema).parquet(f"{store.append_root(name)}/{night}")
                for name in ("orders", "order_items")
            }
            store.write_side(kept, order_sums({**own, "products": store.read("products")}), night)

    t = {name: store.read(name) for name in ("customers", "products")}
    written = [
        measures(name, spark.read.parquet(store.write_side(REPORTS, rows, name)))
        for name, rows in reports_from_sums(store.read_side(kept, SUMS), t).items()
    ]
    return reduce(DataFrame.unionByName, written)
