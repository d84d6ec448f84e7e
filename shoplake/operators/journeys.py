"""How customers move on after an order: when they return, and to which categories."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from datetime import datetime, timedelta
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.columns import clean_text
from shoplake.functions.ordering import top_k_per_group
from shoplake.functions.spread import tasks_for
from shoplake.operators.sales import matched_lines
from shoplake.session import checkpoint_root, scratch_path

Tables = Mapping[str, DataFrame]

QUARTER_DAYS = 91


def dated_orders(t: Tables) -> DataFrame:
    """``order_id, customer_id, order_date``: every order with a date once."""
    dated = t["orders"].where(F.col("order_date").isNotNull())
    return dated.select("order_id", "customer_id", "order_date").distinct()


def time_to_second_order(t: Tables) -> DataFrame:
    """The share of customers who still haven't reordered after so many days.

    Customers without a second order count as waiting until the latest order of
    all, so recent ones don't pass for lost.  Each row multiplies the shares that
    waited on at this and all shorter lengths.  One row per length at which anybody
    reordered, so the final windows hold a few thousand rows at most.
    """
    orders = dated_orders(t)
    latest = t["orders"].agg(F.max("order_date")).scalar()
    first_two = top_k_per_group(orders, ["customer_id"], [F.asc("order_date"), F.asc("order_id")], 2)
    waits = first_two.groupBy("customer_id").agg(
        F.min("order_date").alias("first"), F.max("order_date").alias("last"),
        (F.count(F.lit(1)) == 2).alias("again"),
    )
    end = F.when(F.col("again"), F.col("last")).otherwise(latest)
    lengths = (
        waits.select(F.timestamp_diff("DAY", F.col("first"), end).cast("int").alias("days"), "again")
        .groupBy("days").agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("again"), 1)).alias("reordered"))
    )
    longer = Window.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0)
    shorter = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    return (
        lengths.withColumn("at_risk", F.sum("n").over(longer)).where(F.col("reordered") > 0)
        .withColumn("share_waiting", F.product(1 - F.col("reordered") / F.col("at_risk")).over(shorter))
        .select("days", "at_risk", "reordered", "share_waiting")
    )


TIME_TO_SECOND_ORDER_SQL = """
WITH o AS (SELECT DISTINCT order_id, customer_id, order_date FROM shop_orders WHERE order_date IS NOT NULL),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS n FROM o),
w AS (
  SELECT a.customer_id, b.order_id IS NOT NULL AS again,
         CAST(floor(epoch(COALESCE(b.order_date, (SELECT MAX(order_date) FROM o)) - a.order_date) / 86400) AS INTEGER) AS days
  FROM r a LEFT JOIN r b ON a.customer_id = b.customer_id AND b.n = 2 WHERE a.n = 1
), d AS (SELECT days, COUNT(*) AS n, COUNT(*) FILTER (WHERE again) AS reordered FROM w GROUP BY days),
k AS (SELECT days, CAST(SUM(n) OVER (ORDER BY days DESC) AS BIGINT) AS at_risk, reordered FROM d)
SELECT days, at_risk, reordered,
       product(1 - reordered::DOUBLE / at_risk) OVER (ORDER BY days) AS share_waiting
FROM k WHERE reordered > 0
"""


# ---------------------------------------------------------------------------
# Sequences of categories


def _count_followers(
    batches: Iterator[pa.RecordBatch], sequences: list[tuple[int, ...]], categories: int
) -> Iterator[pa.RecordBatch]:
    """``sequence, n``: how many customers follow each sequence.

    ``batches`` hold ``customer_id`` and the numbers of the categories bought at one
    time, sorted by customer and time.  ``sequences`` are sorted and hold the beginnings
    of all, so each continues one just before it.  A customer may run over any number
    of batches: only the sequences completed so far are kept of the earlier ones.
    """
    counts, before = np.zeros(len(sequences), np.int64), np.zeros(len(sequences), bool)
    customer = None
    for batch in batches:
        ids, bought = batch.column(0).to_numpy(), batch.column(1)
        n = len(ids)
        if not n:
            continue
        first = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
        end = np.append(first[1:], n)
        row = np.repeat(np.arange(n), np.diff(bought.offsets.to_numpy()))
        following = np.full((categories, n + 1), n)  # the next row, from each on, with a category
        following[bought.flatten().to_numpy(), row] = row
        following = np.minimum.accumulate(following[:, ::-1], axis=1)[:, ::-1]
        if ids[0] != customer:
            counts += before
            before[:] = False
        since = [first]  # for each beginning: the row from which on later purchases count
        for i, sequence in enumerate(sequences):
            del since[len(sequence):]
            at = following[sequence[-1]][since[-1]]
            done = at < end
            at = np.where(done, at + 1, n)
            if before[i]:
                at[0], done[0] = 0, True
            since.append(at)
            counts[i] += np.count_nonzero(done[:-1])
            before[i] = done[-1]
        customer = ids[-1]
    yield pa.record_batch([pa.array(range(len(sequences)), pa.int32()), pa.array(counts + before)], names=["sequence", "n"])


def purchase_sequences(t: Tables, min_share: float = 0.1) -> DataFrame:
    """Category sequences of two or more that at least ``min_share`` of buyers follow.

    A sequence is followed if its categories were bought at ever later order
    times; others may lie between.  Purchases are dealt and sorted by customer once.
    Each pass over them counts the sequences that are longer by one and whose shorter
    parts are all frequent, and only the counts leave the tasks.
    """
    spark = t["orders"].sparkSession
    checkpoint_root(spark)
    products = t["products"].select("product_id", clean_text("category").alias("category"))
    bought = (
        matched_lines(t).where(F.col("order_date").isNotNull())
        .join(products.where(F.col("category").isNotNull()), "product_id")
        .groupBy("customer_id", "order_date").agg(F.collect_set("category").alias("bought"))
    )
    times = scratch_path(spark, "purchase_times")
    bought.write.parquet(times)
    bought = spark.read.parquet(times)
    n = bought.select("customer_id").distinct().count()
    least = max(1, ceil(Fraction(str(min_share)) * n))
    frequent = [
        r.category for r in
        bought.select("customer_id", F.explode("bought").alias("category")).distinct()
        .groupBy("category").count().where(F.col("count") >= least).orderBy("category").collect()
    ]
    numbers = F.array(*(F.when(F.array_contains("bought", c), F.lit(i)) for i, c in enumerate(frequent)))
    tasks = max(tasks_for(bought), int(spark.conf.get("spark.sql.shuffle.partitions")))
    by_customer = (
        bought.where(F.col("customer_id").isNotNull())
        .select("customer_id", "order_date", F.array_compact(numbers.cast("array<int>")).alias("bought"))
        .repartition(tasks, "customer_id").sortWithinPartitions("customer_id", "order_date")
        .select("customer_id", "bought").checkpoint(eager=True)
    )
    found: dict[tuple[int, ...], int] = {}
    known = longest = {(i,) for i in range(len(frequent))}
    while longest:
        longer = {
            s + (c,) for s in longest for c in range(len(frequent))
            if all(s[:i] + s[i + 1:] + (c,) in known for i in range(len(s)))
        }
        asked = sorted(known | longer)

        def count(batches: Iterator[pa.RecordBatch], asked=asked) -> Iterator[pa.RecordBatch]:
            return _count_followers(batches, asked, len(frequent))

        counts = by_customer.mapInArrow(count, "sequence int, n long").groupBy("sequence").agg(F.sum("n").alias("n"))
        new = {asked[r.sequence]: r.n for r in counts.where(F.col("n") >= least).collect()}
        longest = longer & new.keys()
        found |= {s: new[s] for s in longest}
        known = known | longest
    rows = [([frequent[i] for i in s], count, count / n) for s, count in found.items()]
    return spark.createDataFrame(rows, "categories array<string>, n_customers bigint, share double")


# ---------------------------------------------------------------------------
# Expected orders


def _order_counts(orders: DataFrame, cutoff: Column) -> DataFrame:
    """Orders before ``cutoff`` per customer: all of them, and by how long ago they were."""
    ago = F.timestamp_diff("SECOND", F.col("order_date"), cutoff) / 86400
    spans = [(0, QUARTER_DAYS), (QUARTER_DAYS, 2 * QUARTER_DAYS), (2 * QUARTER_DAYS, 4 * QUARTER_DAYS)]
    counts = [F.count(F.when((ago > lo) & (ago <= hi), 1)) for lo, hi in spans]
    counts.append(F.count(F.when(ago > 4 * QUARTER_DAYS, 1)))
    return (
        orders.where(F.col("order_date") < cutoff).groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("n_orders"), F.array(*(c.cast("double") for c in counts)).alias("counts"))
    )


def expected_customer_orders(t: Tables, cutoff: datetime) -> DataFrame:
    """Orders each customer will place in the 91 days from ``cutoff`` on.

    How much recent and old orders tell is learned from the quarter before the
    cutoff, for which the outcome is known: a linear fit in which customers with
    many orders weigh less, as their counts vary more.  Orders from ``cutoff`` on
    are never read.  Without an earlier history to learn from, a customer's mean
    quarter of the last year is expected.
    """
    def at(days: int) -> Column:
        return F.lit((cutoff - timedelta(days=days)).isoformat()).cast("timestamp_ntz")

    orders = dated_orders(t).where(F.col("order_date") < at(0))
    path = scratch_path(t["orders"].sparkSession, "dated_orders")
    orders.write.parquet(path)
    orders = t["orders"].sparkSession.read.parquet(path)
    quarter = orders.where(F.col("order_date") >= at(QUARTER_DAYS)).groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("double").alias("actual"))
    known = (
        _order_counts(orders, at(QUARTER_DAYS)).join(quarter, "customer_id", "left").fillna(0.0, ["actual"])
        .select(array_to_vector("counts").alias("features"), "actual", (1 / (1 + F.col("n_orders"))).alias("weight"))
    )
    now = _order_counts(orders, at(0))
    if known.isEmpty():
        counts = F.col("counts")
        expected = (counts[0] + counts[1] + counts[2]) / 4
    else:
        model = LinearRegression(labelCol="actual", weightCol="weight", regParam=1e-6).fit(known)
        expected = F.lit(float(model.intercept))
        for i, c in enumerate(model.coefficients):
            expected = expected + F.lit(float(c)) * F.col("counts")[i]
    return now.select("customer_id", "n_orders", F.greatest(expected, F.lit(0.0)).alias("expected_orders"))
