"""Positions and ranks over large, possibly skewed data.

``with_position`` numbers rows 1..N in a total order without funnelling all
rows through one task, which a window without ``partitionBy`` would do: the
rows are range-partitioned on the sort key, each partition is counted, the
few counts are prefix-summed, and every row adds its partition's offset to its
index inside the partition.

``top_k_per_group`` keeps the best ``k`` rows of each group.  Spark plans a
``row_number() <= k`` filter as a partial group limit before the shuffle and a
final one after it, so a hot group sends at most ``k`` rows per map task
instead of all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.session import checkpoint_root


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_position(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``.

    ``order`` must be a total order (end it with a unique key) so that the
    numbering does not depend on how the data is split.  The range-partitioned
    rows are checkpointed to the shared checkpoint folder: the counts and the
    rows are then read from the same materialised data, and a lost executor
    re-reads it instead of re-sampling the range bounds.
    """
    checkpoint_root(df.sparkSession)
    n = partitions or _partitions(df)
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_rid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # One row per partition: small by construction, so it is broadcast.
    counts = ranged.groupBy("_pid").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_first")
    )
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_pid", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")
    )
    return (
        ranged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_before") + (F.col("_rid") - F.col("_first")) + F.lit(1))
        .drop("_pid", "_rid", "_first", "_before")
    )


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str | Column],
    order: Sequence[Column],
    k: int,
    name: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k (no gaps, ``row_number``) within each group."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
