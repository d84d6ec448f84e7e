"""Dealing large tables over as many tasks as their rows need.

A session has one number of shuffle partitions for tables of any size, so a task's
share of a large table grows with it.  Rows grouped or joined by a key that few of
them share are therefore dealt by that key first, a bounded number to each task.
Keys with many rows are left to Spark, which sums them up before it deals them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 1_000_000


def tasks_for(stored: DataFrame) -> int:
    """How many tasks the rows of a stored table need; Parquet files know their number."""
    return tasks_for_rows(stored.count())


def tasks_for_rows(n: int) -> int:
    """How many tasks ``n`` rows need."""
    return -(-n // ROWS_PER_TASK)


def spread(df: DataFrame, tasks: int, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` over ``tasks`` tasks or more, if its rows need several.

    The number is given to Spark even where its usual one would do: adaptive execution
    merges partitions of the usual number by their size on disk, which is small for keys
    that compress well, until a few tasks hold all rows.
    """
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(tasks, usual), *keys) if tasks > 1 else df


def join_parents(rows: DataFrame, parents: DataFrame, key: str, stored: DataFrame) -> DataFrame:
    """``rows`` joined to ``parents`` by ``key``, however many rows name one parent.

    ``stored`` is the table that ``rows`` come from.  The rows of a parent that more
    of its rows name than a task should hold are dealt over several tasks, each with a
    copy of the parent.  Such parents are fewer than the tasks, so their list is broadcast.
    """
    tasks = tasks_for(stored)
    if tasks <= 1:
        return rows.join(parents, key)
    busy = F.broadcast(
        stored.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / ROWS_PER_TASK).alias("_shares")).where("_shares > 1")
    )
    shares = F.coalesce("_shares", F.lit(1))
    dealt = rows.join(busy, key, "left").withColumn("_share", F.pmod(F.xxhash64(*rows.columns), shares))
    copies = parents.join(busy, key, "left").withColumn("_share", F.explode(F.sequence(F.lit(0).cast("bigint"), shares - 1)))
    return (
        spread(dealt.drop("_shares"), tasks, key, "_share")
        .join(spread(copies.drop("_shares"), tasks, key, "_share"), [key, "_share"])
        .drop("_share")
    )
