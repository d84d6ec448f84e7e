"""Jobs that clean, validate, extend and publish the shop tables.

Every job that writes takes a :class:`~shoplake.sources.store.ShopStore`
with a warehouse folder.  Appends go to tagged parts of the warehouse; the
source folder is never modified.  Batches that a job both appends and returns
are checkpointed first, so the returned rows are the written ones and not a
re-evaluation against the grown table.
"""

from __future__ import annotations

import uuid
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.columns import key_text
from shoplake.functions.ordering import with_position
from shoplake.functions.spread import spread, tasks_for
from shoplake.operators import customers, products, quality, sales
from shoplake.plans import generate
from shoplake.schema import REFERENCES, SHIPPED_STATUSES, TABLE_NAMES, TABLES
from shoplake.session import checkpoint_root, scratch_path
from shoplake.sources.store import ShopStore, Tables
from shoplake.sources.tables import session_of


def _tag(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex[:12]}"


def _count(df: DataFrame) -> int:
    return int(df.agg(F.count(F.lit(1))).first()[0])


# ---------------------------------------------------------------------------
# Shipping


def unshipped_orders(t: Tables) -> DataFrame:
    """``order_id, order_date, status`` of shipped/delivered orders without a shipment.

    Eligible statuses are compared lower-cased but not trimmed.  An order
    stored twice appears once.
    """
    tasks = tasks_for(t["orders"])
    shipped = spread(t["shipments"].select("order_id"), tasks, "order_id")
    return (
        spread(t["orders"].where(F.lower("status").isin(*SHIPPED_STATUSES)), tasks, "order_id")
        .groupBy("order_id")
        .agg(
            F.min("order_date").alias("order_date"),
            F.max(F.lower("status") == "delivered").alias("_delivered"),
        )
        .join(shipped, "order_id", "left_anti")
        .select(
            "order_id",
            "order_date",
            F.when(F.col("_delivered"), F.lit("delivered")).otherwise(F.lit("shipped")).alias("status"),
        )
    )


def ship_unshipped_orders(store: ShopStore, n: int = 0, seed: int = 42) -> DataFrame:
    """Create and append one shipment for every eligible order that has none.

    ``n > 0`` ships only the ``n`` lowest order ids.  Shipment ids continue
    after the stored maximum in order_id order.  A re-run finds the appended
    shipments and adds nothing for the same orders.  Returns the new rows.
    """
    if n < 0:
        raise ValueError(f"n must be >= 0, got {n}")
    t = Tables(store)
    if t["orders"].isEmpty():
        raise RuntimeError("table orders has no rows, so nothing can be shipped")
    eligible = unshipped_orders(t)
    if n > 0:
        eligible = with_position(eligible, [F.asc("order_id")], name="_r").where(F.col("_r") <= n).drop("_r")
    rows = generate.shipment_rows(eligible, seed)
    keyed = quality.assign_ids(rows, t["shipments"], "shipment_id", [F.asc("order_id")])
    batch = keyed.select(*TABLES["shipments"].columns).checkpoint(eager=True)
    store.append("shipments", batch, _tag("shipments"))
    return batch


# ---------------------------------------------------------------------------
# Cleaning


def dedupe_tables(t: Tables) -> dict[str, DataFrame]:
    """Customers and orders without exact copies; order lines with one row per key.

    Lines repeating an (order_id, product_id) pair with different quantities
    become one line with the summed quantity (NULLs ignored, NULL if all are).
    Nothing else changes: orphans, NULLs and bad values are left for the checks.
    """
    def dealt(name: str, key: str) -> DataFrame:
        return spread(t[name], tasks_for(t[name]), key)

    items = (
        dealt("order_items", "order_id")
        .distinct()
        .groupBy("order_id", "product_id")
        .agg(F.sum("quantity").cast("int").alias("quantity"))
    )
    return {
        "customers": dealt("customers", "customer_id").distinct(),
        "orders": dealt("orders", "order_id").distinct(),
        "order_items": items.select(*TABLES["order_items"].columns),
    }


def dedupe_shop_rows(store: ShopStore, out: str) -> DataFrame:
    """Write clean copies of customers, orders and order items under ``out``.

    Returns ``table_name, rows_in, rows_out`` with rows_out read back from the
    written tables.
    """
    t = Tables(store)
    rows = []
    for name, df in dedupe_tables(t).items():
        path = f"{out}/{TABLES[name].file_name}.parquet"
        df.write.mode("overwrite").parquet(path)
        written = store.spark.read.parquet(path)
        rows.append(
            store.spark.range(1).select(
                F.lit(name).alias("table_name"),
                t[name].agg(F.count(F.lit(1))).scalar().alias("rows_in"),
                written.agg(F.count(F.lit(1))).scalar().alias("rows_out"),
            )
        )
    return reduce(DataFrame.unionByName, rows)


DEDUPE_SHOP_ROWS_SQL = """
SELECT 'customers' AS table_name, (SELECT COUNT(*) FROM shop_customers) AS rows_in,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_customers)) AS rows_out
UNION ALL SELECT 'orders', (SELECT COUNT(*) FROM shop_orders),
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_orders))
UNION ALL SELECT 'order_items', (SELECT COUNT(*) FROM shop_order_items),
       (SELECT COUNT(*) FROM (SELECT DISTINCT order_id, product_id FROM shop_order_items))
"""


# Reasons an order line is quarantined, in the order they are checked.
REASONS = ("orphan_order", "unknown_product", "bad_quantity", "repeated_key")


def classify_order_items(t: Tables) -> DataFrame:
    """Order lines with ``reasons``: the rules each line fails (empty when clean)."""
    items = t["order_items"]
    order_ids = t["orders"].select("order_id").distinct().withColumn("_has_order", F.lit(True))
    product_ids = t["products"].select("product_id").distinct().withColumn("_has_product", F.lit(True))
    key_rows = items.groupBy("order_id", "product_id").agg(F.count(F.lit(1)).alias("_key_rows"))
    flagged = (
        items.join(key_rows, ["order_id", "product_id"])
        .join(order_ids, "order_id", "left")
        .join(product_ids, "product_id", "left")
    )
    failing = [
        F.col("_has_order").isNull(),
        F.col("_has_product").isNull(),
        F.col("quantity").isNull() | (F.col("quantity") <= 0),
        F.col("_key_rows") > 1,
    ]
    checks = list(zip(REASONS, failing))
    reasons = F.filter(F.array(*[F.when(c, F.lit(r)) for r, c in checks]), lambda r: r.isNotNull())
    return flagged.select("order_id", "product_id", "quantity", reasons.alias("reasons"))


def quarantine_bad_order_items(t: Tables, out: str) -> DataFrame:
    """Write clean lines and quarantined lines (with reasons) under ``out``.

    Returns the quarantine summary: one row per distinct (order_id,
    product_id, quantity, reason) with the number of stored lines behind it.
    """
    path = f"{out}/classified_order_items"
    classify_order_items(t).write.mode("overwrite").parquet(path)
    classified = session_of(t).read.parquet(path)
    clean_path = f"{out}/clean_order_items"
    bad_path = f"{out}/quarantined_order_items"
    classified.where(F.size("reasons") == 0).select(*TABLES["order_items"].columns).write.mode(
        "overwrite"
    ).parquet(clean_path)
    (
        classified.where(F.size("reasons") > 0)
        .select("order_id", "product_id", "quantity", F.explode("reasons").alias("reason"))
        .groupBy("order_id", "product_id", "quantity", "reason")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .write.mode("overwrite")
        .parquet(bad_path)
    )
    return classified.sparkSession.read.parquet(bad_path)


QUARANTINE_BAD_ORDER_ITEMS_SQL = """
WITH k AS (SELECT order_id, product_id, COUNT(*) AS n FROM shop_order_items GROUP BY 1, 2),
f AS (
  SELECT i.order_id, i.product_id, i.quantity,
         NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id) AS orphan_order,
         NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.product_id = i.product_id) AS unknown_product,
         (i.quantity IS NULL OR i.quantity <= 0) AS bad_quantity,
         k.n > 1 AS repeated_key
  FROM shop_order_items i JOIN k ON i.order_id = k.order_id AND i.product_id = k.product_id
), r AS (
  SELECT order_id, product_id, quantity, 'orphan_order' AS reason FROM f WHERE orphan_order
  UNION ALL SELECT order_id, product_id, quantity, 'unknown_product' FROM f WHERE unknown_product
  UNION ALL SELECT order_id, product_id, quantity, 'bad_quantity' FROM f WHERE bad_quantity
  UNION ALL SELECT order_id, product_id, quantity, 'repeated_key' FROM f WHERE repeated_key
)
SELECT order_id, product_id, quantity, reason, COUNT(*) AS n_rows FROM r GROUP BY 1, 2, 3, 4
"""


# ---------------------------------------------------------------------------
# Validation


class ConstraintViolation(RuntimeError):
    """Raised when the shop tables break a declared rule."""


def validate_shop_tables(t: Tables, report_path: str, fail_on_violation: bool = True) -> DataFrame:
    """Write the report of every declared-rule violation; fail if asked and not empty."""
    quality.all_violations(t).write.mode("overwrite").parquet(report_path)
    spark = next(iter(t.values())).sparkSession
    report = spark.read.parquet(report_path)
    if fail_on_violation and not report.isEmpty():
        raise ConstraintViolation(f"constraint violations found; report at {report_path}")
    return report


def _new_batch_violations(name: str, batch: DataFrame, parents: dict[str, DataFrame], stored: DataFrame) -> DataFrame:
    """Violations of a batch about to be appended to table ``name``.

    Row rules (NOT NULL, ranges, types) are checked on the batch; keys must be
    unique within the batch and absent from the stored table; references must
    name a parent among ``parents`` (stored plus new rows).
    """
    view = {name: batch}
    checks = [quality.check_not_null(view), quality.check_ranges(view), quality.check_types(view),
              quality.check_primary_keys(view)]
    key = list(TABLES[name].key)
    tasks = tasks_for(stored)
    clash = batch.join(spread(stored.select(*key), tasks, *key), key, "left_semi")
    checks.append(
        clash.groupBy(*key).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"),
            F.lit("primary_key").alias("rule"),
            key_text(*key).alias("key"),
            "n_rows",
        )
    )
    if name == "customers":
        checks.append(quality.check_unique_email(view))
        emails = spread(stored.select("email").where(F.col("email").isNotNull()), tasks, "email")
        checks.append(
            batch.join(emails, "email", "left_semi").groupBy("email").agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(name).alias("table_name"), F.lit("unique:email").alias("rule"),
                    F.col("email").alias("key"), "n_rows")
        )
    for ref in REFERENCES:
        if ref.table == name and ref.parent in parents:
            checks.append(quality.check_foreign_keys({name: batch, ref.parent: parents[ref.parent]})
                          .where(F.col("rule") == f"fk:{ref.column}->{ref.parent}"))
    return reduce(DataFrame.unionByName, checks)


# ---------------------------------------------------------------------------
# Populate

POPULATE_PREFIX = "populate-"
POPULATE_RUNS = "populate_runs"


def unfinished_populate(store: ShopStore) -> str | None:
    """The tag of a populate run that appended parts but recorded no summary."""
    tags = set()
    for name in TABLE_NAMES:
        tags |= {p.rstrip("/").rsplit("/", 1)[-1] for p in store.parts(name)}
    done = {p.rstrip("/").rsplit("/", 1)[-1] for p in store.fs.children(store.side_root(POPULATE_RUNS))}
    pending = sorted(t for t in tags - done if t.startswith(POPULATE_PREFIX))
    if len(pending) > 1:
        raise RuntimeError(f"several unfinished populate runs: {pending}")
    return pending[0] if pending else None


def populate_shop(
    store: ShopStore,
    nc: int = 0,
    np: int = 0,
    no: int = 0,
    nr: int = 0,
    ns: int | None = None,
    seed: int = 42,
    as_of: datetime | None = None,
) -> DataFrame:
    """Append synthetic customers, products, orders with items, reviews and shipments.

    Steps run in that order; a count of 0 skips its step and later steps draw
    on stored and new rows alike. ``ns`` caps the shipments; left out, every
    eligible order without one is shipped. Every batch is generated,
    checkpointed and validated before anything is written; parents are written
    before children, all under one run tag, and the run's summary is recorded
    last. A run stopped before its summary is finished by the next run: it
    reads the tables without that run's parts, so the same parameters give the
    same rows, and rewrites them under the same tag. Returns
    ``table_name, rows_before, rows_added, row_count``.
    """
    for label, value in (("nc", nc), ("np", np), ("no", no), ("nr", nr), ("ns", ns or 0)):
        if value < 0:
            raise ValueError(f"{label} must be >= 0, got {value}")
    as_of = as_of or datetime.now().replace(microsecond=0)
    checkpoint_root(store.spark)
    run = unfinished_populate(store) or _tag(POPULATE_PREFIX.rstrip("-"))
    t = Tables(store, exclude=(run,))
    before = {name: _count(t[name]) for name in TABLE_NAMES}
    current = {name: t[name] for name in TABLE_NAMES}
    batches: dict[str, DataFrame] = {}

    def add(name: str, batch: DataFrame) -> None:
        batch = batch.select(*TABLES[name].columns).checkpoint(eager=True)
        batches[name] = batch
        current[name] = current[name].unionByName(batch)

    if (no > 0 or nr > 0) and before["customers"] + nc == 0:
        raise RuntimeError("table customers has no rows, which new orders and reviews need")
    if (no > 0 or nr > 0) and before["products"] + np == 0:
        raise RuntimeError("table products has no rows, which new orders and reviews need")
    if ns != 0 and before["orders"] + no == 0:
        raise RuntimeError("table orders has no rows, so nothing can be shipped")

    if nc:
        add("customers", generate.generate_customers(t["customers"], nc, seed, as_of))
    if np:
        add("products", generate.generate_products(t["products"], np, seed, as_of))
    if no:
        orders = generate.generate_orders(current["customers"], current["products"], t["orders"], no, seed, as_of)
        add("orders", orders)
        add("order_items", generate.generate_order_items(batches["orders"], current["products"], seed))
    if nr:
        add("reviews", generate.generate_reviews(current["customers"], current["products"], t["reviews"], nr, seed, as_of))
    if ns != 0:
        view = {"orders": current["orders"], "shipments": t["shipments"]}
        eligible = unshipped_orders(view)
        if ns is not None:
            eligible = with_position(eligible, [F.asc("order_id")], name="_r").where(F.col("_r") <= ns).drop("_r")
        ships = quality.assign_ids(generate.shipment_rows(eligible, seed), t["shipments"], "shipment_id", [F.asc("order_id")])
        add("shipments", ships)

    problems = [
        _new_batch_violations(name, batch, current, t[name]) for name, batch in batches.items()
    ]
    if problems:
        _refuse_violations(reduce(DataFrame.unionByName, problems))

    for name in TABLE_NAMES:
        # A stopped run may have left a part of a table that this run doesn't fill.
        left_over = any(p.rstrip("/").endswith(f"/{run}") for p in store.parts(name))
        if name in batches:
            store.append(name, batches[name], run)
        elif left_over:
            store.append(name, store.spark.createDataFrame([], TABLES[name].schema), run)

    spark = store.spark
    rows = [
        (name, before[name], _count(batches[name]) if name in batches else 0)
        for name in TABLE_NAMES
    ]
    summary = spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_added bigint")
    store.write_side(POPULATE_RUNS, summary, run)
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_added bigint").select(
        "table_name", "rows_before", "rows_added", (F.col("rows_before") + F.col("rows_added")).alias("row_count")
    )


def _refuse_violations(problems: DataFrame) -> None:
    """Fail if new rows break a rule; every violation is in the report that the error names."""
    path = scratch_path(problems.sparkSession, "refused_rows")
    problems.write.parquet(path)
    if not problems.sparkSession.read.parquet(path).isEmpty():
        raise ConstraintViolation(f"new rows break declared rules; all violations are in {path}")


# ---------------------------------------------------------------------------
# Reports


REPORTS = {
    "monthly_revenue": sales.monthly_revenue,
    "top_customers": customers.top_customers,
    "avg_items_per_order": sales.avg_items_per_order,
    "revenue_by_category": sales.revenue_by_category,
    "best_selling_products": products.best_selling_products,
    "avg_order_value": sales.avg_order_value,
    "repeat_customers": customers.repeat_customers,
    "product_ratings": products.product_ratings,
    "customer_lifetime_value": customers.customer_lifetime_value,
}


def refresh_shop_reports(t: Tables, out: str) -> DataFrame:
    """Recompute the nine shop analytics and write each as a Parquet folder under ``out``.

    Order lines are joined to their orders once and checkpointed; the reports
    that need that join (revenue by month and category, spend per customer,
    order values) aggregate the checkpointed lines instead of each shuffling
    both tables again.  Returns ``report, path, row_count`` read back from the
    written folders.
    """
    spark = next(iter(t.values())).sparkSession
    checkpoint_root(spark)
    shared = {name: t[name] for name in TABLE_NAMES}
    shared[sales.MATCHED_LINES] = sales.matched_lines(t).checkpoint(eager=True)
    rows = []
    for name, report in REPORTS.items():
        path = f"{out}/{name}"
        report(shared).write.mode("overwrite").parquet(path)
        rows.append(
            spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("report"), F.lit(path).alias("path"), "row_count"
            )
        )
    return reduce(DataFrame.unionByName, rows)


# ---------------------------------------------------------------------------
# Appending rows


def append_rows(
    store: ShopStore, table: str, rows: DataFrame, as_of: datetime | None = None, tag: str | None = None
) -> DataFrame:
    """Append ``rows`` to ``table`` the way the declared schema requires.

    Omitted columns get their defaults, the serial key (when the rows carry
    none) continues after the stored maximum in the order of the rows' columns,
    NULL last, and the batch is checked against
    every declared rule (keys also against the stored table, references
    against the stored parents) before it is written.  Returns the written
    rows with their keys; empty input writes nothing.
    """
    if table not in TABLES:
        raise KeyError(f"unknown shop table {table!r}")
    spec = TABLES[table]
    spark = store.spark
    if rows.isEmpty():
        return spark.createDataFrame([], spec.schema)
    checkpoint_root(spark)
    as_of = as_of or datetime.now().replace(microsecond=0)
    stored = store.read(table)
    prepared = quality.apply_defaults(rows, table, as_of)
    if spec.serial and spec.serial not in rows.columns:
        order = [F.asc_nulls_last(c) for c in rows.columns]
        prepared = quality.assign_ids(prepared, stored, spec.serial, order)
    batch = prepared.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields]
    ).checkpoint(eager=True)
    parents = {r.parent: store.read(r.parent) for r in REFERENCES if r.table == table}
    problems = _new_batch_violations(table, batch, parents, stored)
    _refuse_violations(problems)
    store.append(table, batch, tag or _tag(f"append-{table}"))
    return batch
