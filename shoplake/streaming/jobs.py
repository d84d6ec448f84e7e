"""Structured Streaming versions of the shop jobs.

Each job reads a shop table as a file stream, keeps its progress (and any
aggregation state) in a checkpoint folder, and publishes its result through
``foreachBatch`` under a tag derived from the micro-batch id.  A micro-batch
replayed after a failure rewrites its own tagged output, and a restarted query
resumes from the checkpoint, so no row is lost or counted twice.

The jobs run with ``trigger(availableNow=True)``: they process everything
present when started and stop, which is how a scheduled incremental job runs;
``trigger`` can be changed to ``processingTime`` for an always-on query.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType, TimestampNTZType

from shoplake.functions.columns import clean_text, month_start
from shoplake.plans import ingest
from shoplake.operators.sales import REVENUE, priced, units_by
from shoplake.sources.store import ShopStore


def table_stream(store: ShopStore, name: str, max_files: int | None = None) -> DataFrame:
    """A file stream over the source table ``name`` of ``store``.

    A table stored as a folder is streamed as that folder (new files are new
    rows); a table stored as one file is streamed from its parent folder
    filtered to that file name.
    """
    path = store.source_path(name)
    reader = store.spark.readStream.schema(store.table(name).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if not store.fs.is_file(path):
        return reader.parquet(path)
    parent, file_name = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", file_name).parquet(parent)


def _epoch_tag(epoch_id: int) -> str:
    return f"epoch-{epoch_id:012d}"


def _run(stream: DataFrame, mode: str, handler, checkpoint: str) -> None:
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception():
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def _latest(store: ShopStore, kind: str) -> DataFrame | None:
    parts = store.fs.children(store.side_root(kind))
    return store.spark.read.parquet(parts[-1]) if parts else None


# ---------------------------------------------------------------------------
# Monthly revenue


def stream_monthly_revenue(store: ShopStore, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Monthly revenue kept up to date while order lines stream in.

    The checkpoint folder also keeps the units sold per month and product.  A
    micro-batch adds its own to those left by the one before, so a bestseller
    meets the prices as one row per month.  Of the stored orders it reads the range
    of ids that its lines name: new lines belong to recent orders, and a file holds
    neighbouring ids.  Each micro-batch publishes the complete, updated month totals
    as a new tagged version.  Returns the latest one.
    """
    sums = f"{checkpoint}/units_sold"

    def publish(batch: DataFrame, epoch_id: int) -> None:
        tag = _epoch_tag(epoch_id)
        first, last = batch.agg(F.min("order_id"), F.max("order_id")).first()
        orders = store.read("orders").where(F.col("order_id").between(first, last))
        units = units_by({"orders": orders, "order_items": batch}, month=month_start("order_date"))
        earlier = [path for path in store.fs.children(sums) if path.rsplit("/", 1)[-1] < tag]
        if earlier:
            units = units.unionByName(store.spark.read.parquet(earlier[-1]))
            units = units.groupBy("month", "product_id").agg(F.sum("units").alias("units"))
        units.write.mode("overwrite").parquet(f"{sums}/{tag}")
        amounts = priced(store.spark.read.parquet(f"{sums}/{tag}"), {"products": store.read("products")})
        totals = amounts.groupBy("month").agg(F.sum("amount").cast(REVENUE).alias("total_revenue"))
        store.write_side("monthly_revenue", totals, tag)

    _run(table_stream(store, "order_items", max_files), "append", publish, checkpoint)
    latest = _latest(store, "monthly_revenue")
    if latest is None:
        latest = store.spark.createDataFrame([], "month timestamp_ntz, total_revenue decimal(31,2)")
    return latest.orderBy(F.asc_nulls_last("month"))


# ---------------------------------------------------------------------------
# Shipment counts


def stream_shipment_counts(store: ShopStore, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Daily shipment counts per carrier, late rows included.

    No watermark drops late rows: the state holds one row per (day, carrier),
    a few thousand a year, and every micro-batch publishes the full counts.
    """
    ships = table_stream(store, "shipments", max_files)
    counts = ships.groupBy(
        F.to_date("shipped_date").alias("ship_day"), clean_text("shipping_method").alias("carrier")
    ).agg(
        F.count(F.lit(1)).alias("n_shipments"),
        F.count(F.when(clean_text("status") == "delivered", 1)).alias("n_delivered"),
    )

    def publish(batch: DataFrame, epoch_id: int) -> None:
        store.write_side("shipment_counts", batch, _epoch_tag(epoch_id))

    _run(counts, "complete", publish, checkpoint)
    latest = _latest(store, "shipment_counts")
    if latest is None:
        latest = store.spark.createDataFrame(
            [], "ship_day date, carrier string, n_shipments bigint, n_delivered bigint"
        )
    return latest


# ---------------------------------------------------------------------------
# Inbox arrivals

ARRIVALS = "inbox_arrivals"
ARRIVAL_SCHEMA = StructType(
    [
        StructField("batch_id", LongType()),
        StructField("line_no", IntegerType()),
        StructField("received_at", TimestampNTZType()),
        StructField("order_date", TimestampNTZType()),
    ]
)


def stream_inbox_arrivals(store: ShopStore, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Per arrival day, new inbox orders and how many of them arrived late.

    Every micro-batch records its earliest copy of each (batch_id, line_no) under
    its own tag, and the earliest of all recorded copies counts, in whichever
    file it came.  Late means the order was placed more than 24 hours before it
    arrived.
    """
    inbox = table_stream(store, "order_inbox", max_files)

    def record(batch: DataFrame, epoch_id: int) -> None:
        tag = _epoch_tag(epoch_id)
        first = ingest.collapse_redeliveries(batch).select(*ARRIVAL_SCHEMA.names)
        store.write_side(ARRIVALS, first, tag)

    _run(inbox, "append", record, checkpoint)
    first = F.min(F.struct("received_at", "order_date")).alias("first")
    late = F.col("first.order_date") < F.timestamp_add("HOUR", F.lit(-24), F.col("first.received_at"))
    return (
        store.read_side(ARRIVALS, ARRIVAL_SCHEMA)
        .groupBy("batch_id", "line_no").agg(first)
        .groupBy(F.to_date("first.received_at").alias("arrival_day"))
        .agg(F.count(F.lit(1)).alias("n_orders"), F.count(F.when(late, 1)).alias("n_late"))
    )


INBOX_ARRIVALS_SQL = """
WITH f AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY batch_id, line_no ORDER BY received_at) AS rn
    FROM shop_order_inbox) WHERE rn = 1
)
SELECT CAST(received_at AS DATE) AS arrival_day, COUNT(*) AS n_orders,
       COUNT(*) FILTER (WHERE order_date IS NOT NULL AND order_date < received_at - INTERVAL 24 HOUR) AS n_late
FROM f GROUP BY 1
"""


# ---------------------------------------------------------------------------
# Order ingest


def stream_order_ingest(
    store: ShopStore, checkpoint: str, as_of: datetime, max_files: int | None = None
) -> DataFrame:
    """Append inbox orders micro-batch by micro-batch, exactly once.

    Each micro-batch runs :func:`shoplake.plans.ingest.ingest_inbox` under a
    tag made from its batch id; the ledger of ingested batches makes a
    redelivered batch add nothing, and a replayed micro-batch rewrites its own
    parts.  Returns every order appended so far.
    """
    inbox = table_stream(store, "order_inbox", max_files)

    def append(batch: DataFrame, epoch_id: int) -> None:
        ingest.ingest_inbox(store, batch, as_of, _epoch_tag(epoch_id))

    _run(inbox, "append", append, checkpoint)
    log = store.read_side(
        ingest.LOG,
        "order_id bigint, batch_id bigint, line_no int, customer_id bigint, "
        "order_date timestamp_ntz, status string, item_count int, units bigint",
    )
    return log.select("order_id", "batch_id", "line_no", "customer_id", "status", "item_count", "units")


SHIPMENT_COUNTS_SQL = r"""
SELECT CAST(shipped_date AS DATE) AS ship_day,
       lower(regexp_replace(shipping_method, '^\s+|\s+$', '', 'g')) AS carrier,
       COUNT(*) AS n_shipments,
       COUNT(*) FILTER (WHERE lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'delivered') AS n_delivered
FROM shop_shipments GROUP BY 1, 2
"""


# ---------------------------------------------------------------------------
# Overdue orders

OVERDUE = "overdue_orders"
OVERDUE_SCHEMA = "order_id bigint, customer_id bigint, order_date timestamp_ntz, due_at timestamp_ntz"
#: Statuses of orders that nobody waits for.
CALLED_OFF = ("cancelled", "returned")


#: Side tables of the job's state: orders not judged yet, the shipments' times, and how
#: far both streams have come.
WAITING, SHIPPED, PROGRESS = "overdue_waiting", "overdue_shipped", "overdue_progress"
WAITING_SCHEMA = f"{OVERDUE_SCHEMA}, status string"
SHIPPED_SCHEMA = "order_id bigint, shipped_date timestamp_ntz"
PROGRESS_SCHEMA = "ordered timestamp_ntz, shipped timestamp_ntz"


def _last_part(store: ShopStore, kind: str, schema: str, before: str) -> DataFrame:
    """The latest part of a side table tagged earlier than ``before``."""
    parts = [p for p in store.fs.children(store.side_root(kind)) if p.rsplit("/", 1)[-1] < before]
    return store.spark.read.schema(schema).parquet(parts[-1]) if parts else store.spark.createDataFrame([], schema)


def _report_overdue(store: ShopStore, due: DataFrame, tag: str) -> None:
    """Write those of the ``due`` orders that weren't shipped in time nor reported before.

    Of the stored shipments and reports only the range of ids that ``due`` spans is
    read: orders due together are neighbours, and so are the rows of a file.
    """
    first, last = due.agg(F.min("order_id"), F.max("order_id")).first()
    near = F.col("order_id").between(first, last)
    shipped = store.read_side(SHIPPED, SHIPPED_SCHEMA).where(near)
    shipped = shipped.groupBy("order_id").agg(F.min("shipped_date").alias("shipped_date"))
    reported = store.read_side(OVERDUE, OVERDUE_SCHEMA, exclude=(tag,)).where(near).select("order_id")
    overdue = (
        due.where(~F.coalesce(clean_text("status").isin(*CALLED_OFF), F.lit(False)))
        .dropDuplicates(["order_id"]).join(shipped, "order_id", "left")
        .where(F.coalesce(F.col("shipped_date") > F.col("due_at"), F.lit(True)))
        .join(reported, "order_id", "left_anti")
    )
    store.write_side(OVERDUE, overdue.select("order_id", "customer_id", "order_date", "due_at"), tag)


def stream_overdue_orders(store: ShopStore, checkpoint: str, days: int = 3, max_files: int | None = None) -> DataFrame:
    """Orders that weren't shipped within ``days`` days, reported once each.

    Orders and shipments stream in by time.  A micro-batch judges the orders that
    were due before the time which both streams have passed; the others wait for a
    later one.  When everything present has been read, orders due before the latest
    order are judged too, so that a shop which ships nothing at all is reported.
    Kept beside the tables are the orders still waiting, and the times of all
    shipments, since a stored shipment may be dated long before its order.  Returns
    every order reported so far.
    """
    due_at = (F.col("order_date") + F.make_dt_interval(days=F.lit(days))).alias("due_at")
    none = F.lit(None)
    orders = table_stream(store, "orders", max_files).where(F.col("order_date").isNotNull()).select(
        "order_id", "customer_id", "order_date", due_at, "status", none.cast("timestamp_ntz").alias("shipped_date"))
    shipments = table_stream(store, "shipments", max_files).where(F.col("shipped_date").isNotNull()).select(
        "order_id", none.cast("bigint").alias("customer_id"), none.cast("timestamp_ntz").alias("order_date"),
        none.cast("timestamp_ntz").alias("due_at"), none.cast("string").alias("status"), "shipped_date")

    def judge(batch: DataFrame, epoch_id: int) -> None:
        tag = _epoch_tag(epoch_id)
        shipped = batch.where(F.col("shipped_date").isNotNull())
        store.write_side(SHIPPED, shipped.select("order_id", "shipped_date"), tag)
        before = _last_part(store, PROGRESS, PROGRESS_SCHEMA, tag)
        now = batch.select(F.col("order_date").alias("ordered"), F.col("shipped_date").alias("shipped"))
        ordered, shipped = before.unionByName(now).agg(F.max("ordered"), F.max("shipped")).first()
        store.write_side(PROGRESS, store.spark.createDataFrame([(ordered, shipped)], PROGRESS_SCHEMA), tag)

        waiting = batch.where(F.col("order_date").isNotNull()).drop("shipped_date").unionByName(
            _last_part(store, WAITING, WAITING_SCHEMA, tag))
        passed = F.lit(min(ordered, shipped).isoformat() if ordered and shipped else None).cast("timestamp_ntz")
        is_due = F.coalesce(F.col("due_at") < passed, F.lit(False))
        _report_overdue(store, waiting.where(is_due), tag)
        store.write_side(WAITING, waiting.where(~is_due), tag)

    _run(orders.unionByName(shipments), "append", judge, checkpoint)
    end = _epoch_tag(10**12 - 1)
    ordered = _last_part(store, PROGRESS, PROGRESS_SCHEMA, end).agg(F.max("ordered")).scalar()
    late = _last_part(store, WAITING, WAITING_SCHEMA, end).where(F.col("due_at") < ordered)
    if not late.isEmpty():
        _report_overdue(store, late, f"end-{uuid.uuid4().hex[:12]}")
    return store.read_side(OVERDUE, OVERDUE_SCHEMA)


OVERDUE_ORDERS_SQL = r"""
SELECT DISTINCT order_id, customer_id, order_date, order_date + INTERVAL 72 HOUR AS due_at
FROM shop_orders o
WHERE order_date + INTERVAL 72 HOUR < (SELECT MAX(order_date) FROM shop_orders)
  AND COALESCE(lower(regexp_replace(status, '^\s+|\s+$', '', 'g')), '') NOT IN ('cancelled', 'returned')
  AND NOT EXISTS (SELECT 1 FROM shop_shipments s
                  WHERE s.order_id = o.order_id AND s.shipped_date <= o.order_date + INTERVAL 72 HOUR)
"""
