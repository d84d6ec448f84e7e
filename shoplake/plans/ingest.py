"""Appending the order inbox to the order tables.

Senders deliver orders in batches of up to 200 (``batch_id``, ``line_no``);
a batch may arrive twice.  Ingesting a set of inbox rows:

1. collapses redeliveries: per (batch_id, line_no) the copy with the earliest
   ``received_at`` is kept;
2. skips orders a previous run already ingested (the *ledger* of order keys),
   so a batch redelivered after its first copy was ingested adds nothing;
3. rejects orders with a NULL or unknown customer, no lines, a line with a
   NULL or non-positive quantity or an unknown product, or a product twice;
4. numbers accepted orders after the largest stored order_id in
   (batch_id, line_no) order and fills NULL status and order_date;
5. appends orders, then items, then the accepted-order log and the quarantine,
   and records the ingested order keys in the ledger last.

All writes of one run share one tag, and a tag rewritten replaces its parts,
so a replayed micro-batch (same tag) rewrites rather than duplicates.  The
ledger is written last and marks a run as complete: a batch run stopped before
it is finished by the next run, under the same tag.  The
streaming job (:mod:`shoplake.streaming.jobs`) runs the same steps per
micro-batch.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from shoplake.functions.ordering import with_position
from shoplake.operators.quality import max_key
from shoplake.schema import INBOX, TABLES
from shoplake.session import checkpoint_root
from shoplake.sources.store import ShopStore

LEDGER = "ingest_ledger"
LOG = "ingest_log"
QUARANTINE = "ingest_quarantine"

LEDGER_SCHEMA = StructType(
    [
        StructField("batch_id", LongType()),
        StructField("line_no", IntegerType()),
        StructField("order_id", LongType()),
        StructField("tag", StringType()),
    ]
)
LOG_COLUMNS = ["order_id", "batch_id", "line_no", "customer_id", "order_date", "status", "item_count", "units"]

# Reasons an inbox order is rejected, in the order they are checked.
REJECT_REASONS = ("unknown_customer", "no_lines", "bad_quantity", "unknown_product", "repeated_product")


def collapse_redeliveries(inbox: DataFrame) -> DataFrame:
    """One row per (batch_id, line_no): the copy with the earliest received_at."""
    rest = [c for c in INBOX.columns if c not in ("batch_id", "line_no", "received_at")]
    first = F.min(F.struct("received_at", *rest)).alias("_first")
    return inbox.groupBy("batch_id", "line_no").agg(first).select(
        "batch_id", "line_no", *[F.col(f"_first.{c}").alias(c) for c in ["received_at", *rest]]
    )


def screen_orders(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``reasons`` (rules failed, empty if accepted), ``item_count`` and ``units``."""
    known_products = products.select("product_id").distinct().withColumn("_known", F.lit(True))
    lines = (
        orders.select("batch_id", "line_no", F.explode("lines").alias("l"))
        .select("batch_id", "line_no", "l.product_id", "l.quantity")
        .join(known_products, "product_id", "left")
    )
    per_order = lines.groupBy("batch_id", "line_no").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(F.when(F.col("quantity").isNull() | (F.col("quantity") <= 0), 1)).alias("_bad_qty"),
        F.count(F.when(F.col("_known").isNull(), 1)).alias("_unknown"),
        F.countDistinct("product_id").alias("_distinct"),
        F.count("product_id").alias("_with_product"),
        F.sum("quantity").cast("bigint").alias("units"),
    )
    known_customers = customers.select("customer_id").distinct().withColumn("_customer", F.lit(True))
    screened = orders.join(per_order, ["batch_id", "line_no"], "left").join(
        known_customers, "customer_id", "left"
    )
    failing = [
        F.col("_customer").isNull(),
        F.col("lines").isNull() | (F.size("lines") == 0),
        F.col("_bad_qty") > 0,
        F.col("_unknown") > 0,
        F.col("_distinct") < F.col("_with_product"),
    ]
    checks = list(zip(REJECT_REASONS, failing))
    reasons = F.filter(F.array(*[F.when(c, F.lit(r)) for r, c in checks]), lambda r: r.isNotNull())
    return screened.withColumn("reasons", reasons).withColumn(
        "item_count", F.coalesce(F.col("_n"), F.lit(0)).cast("int")
    ).drop("_n", "_bad_qty", "_unknown", "_distinct", "_with_product", "_customer")


def ingest_inbox(
    store: ShopStore, inbox: DataFrame, as_of: datetime, tag: str, past_stray_lines: bool = False
) -> DataFrame:
    """Ingest ``inbox`` rows into ``store`` under ``tag``; returns the accepted orders.

    Orders are numbered after the largest order_id stored now, whoever appended
    it, ignoring any earlier attempt under the same tag.  With ``past_stray_lines``
    the order ids on stored lines count too, so that no line left behind by an
    unknown order joins a new one.
    """
    checkpoint_root(store.spark)
    exclude = (tag,)
    ledger = store.read_side(LEDGER, LEDGER_SCHEMA, exclude)
    collapsed = collapse_redeliveries(inbox)
    keys = ["batch_id", "line_no"]
    # Parts of the ledger that hold none of these batches are skipped by their statistics.
    first, last = inbox.agg(F.min("batch_id"), F.max("batch_id")).first()
    known = ledger.where(F.col("batch_id").between(first, last)).select(*keys)
    fresh = collapsed.join(known, keys, "left_anti")
    screened = screen_orders(fresh, store.read("customers"), store.read("products"))
    screened = screened.checkpoint(eager=True)

    accepted = screened.where(F.size("reasons") == 0)
    base = max_key(store.read("orders", exclude), "order_id").scalar()
    if past_stray_lines:
        base = F.greatest(base, max_key(store.read("order_items", exclude), "order_id").scalar())
    previous = F.coalesce(ledger.agg(F.max("order_id")).scalar(), F.lit(0))
    numbered = with_position(accepted, [F.asc("batch_id"), F.asc("line_no")], name="_r")
    keyed = (
        numbered.withColumn("order_id", F.greatest(base, previous) + F.col("_r"))
        .withColumn("status", F.coalesce(F.col("status"), F.lit(TABLES["orders"].defaults["status"])))
        .withColumn("order_date", F.coalesce(F.col("order_date"), F.lit(as_of).cast("timestamp_ntz")))
        .drop("_r")
        .checkpoint(eager=True)
    )

    store.append("orders", keyed, tag)
    items = keyed.select("order_id", F.explode("lines").alias("l")).select(
        "order_id", "l.product_id", "l.quantity"
    )
    store.append("order_items", items, tag)
    log_path = store.write_side(LOG, keyed.select(*LOG_COLUMNS), tag)
    store.write_side(
        QUARANTINE,
        screened.where(F.size("reasons") > 0).select(
            "batch_id", "line_no", "customer_id", "received_at", F.explode("reasons").alias("reason")
        ),
        tag,
    )
    store.write_side(
        LEDGER,
        screened.select(*keys).join(keyed.select(*keys, "order_id"), keys, "left").withColumn("tag", F.lit(tag)),
        tag,
    )
    return store.spark.read.parquet(log_path)


RUN_PREFIX = "ingest-"


def _tags(paths: list[str]) -> set[str]:
    return {p.rstrip("/").rsplit("/", 1)[-1] for p in paths}


def unfinished_run(store: ShopStore, prefix: str = RUN_PREFIX) -> str | None:
    """The tag of an ingest run that wrote parts but never recorded its ledger.

    The ledger is written last, so it marks a run as complete.  A run that
    stopped earlier left parts under its tag; the next run takes that tag over
    and rewrites those parts instead of adding to them.
    """
    if not store.warehouse:
        return None
    written = _tags(store.parts("orders")) | _tags(store.parts("order_items"))
    written |= _tags(store.fs.children(store.side_root(LOG)))
    done = _tags(store.fs.children(store.side_root(LEDGER)))
    pending = sorted(t for t in written - done if t.startswith(prefix))
    if len(pending) > 1:
        raise RuntimeError(f"several unfinished ingest runs: {pending}")
    return pending[0] if pending else None


def ingest_order_batches(store: ShopStore, as_of: datetime, tag: str | None = None) -> DataFrame:
    """Append every not yet ingested inbox order of ``store`` to its order tables.

    A run interrupted before it finished is completed under its own tag.
    """
    tag = tag or unfinished_run(store) or f"{RUN_PREFIX}{uuid.uuid4().hex[:12]}"
    return ingest_inbox(store, store.read("order_inbox"), as_of, tag)


# The accepted orders of a first ingest of the whole inbox, as SQL over the
# stored tables, with NULL dates taking the default reporting time.
INGEST_ORDER_BATCHES_SQL = """
WITH c AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY batch_id, line_no ORDER BY received_at) AS rn
    FROM shop_order_inbox) WHERE rn = 1
), l AS (
  SELECT batch_id, line_no, UNNEST(lines) AS l FROM c
), a AS (
  SELECT l.batch_id, l.line_no, COUNT(*) AS n,
         COUNT(*) FILTER (WHERE l.l.quantity IS NULL OR l.l.quantity <= 0) AS bad,
         COUNT(*) FILTER (WHERE p.product_id IS NULL) AS unknown,
         COUNT(DISTINCT l.l.product_id) AS d, COUNT(l.l.product_id) AS nn,
         SUM(l.l.quantity) AS units
  FROM l LEFT JOIN (SELECT DISTINCT product_id FROM shop_products) p ON l.l.product_id = p.product_id
  GROUP BY 1, 2
), ok AS (
  SELECT c.*, a.n, a.units FROM c JOIN a ON c.batch_id = a.batch_id AND c.line_no = a.line_no
  WHERE c.customer_id IN (SELECT customer_id FROM shop_customers)
    AND a.bad = 0 AND a.unknown = 0 AND a.d = a.nn
)
SELECT (SELECT COALESCE(MAX(order_id), 0) FROM shop_orders)
         + ROW_NUMBER() OVER (ORDER BY batch_id, line_no) AS order_id,
       batch_id, line_no, customer_id,
       COALESCE(order_date, TIMESTAMP '2025-01-01 00:00:00') AS order_date,
       COALESCE(status, 'pending') AS status,
       CAST(n AS INTEGER) AS item_count, CAST(units AS BIGINT) AS units
FROM ok
"""
