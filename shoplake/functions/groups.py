"""Groups of rows that links join, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.session import scratch_path


def linked_groups(links: DataFrame) -> DataFrame:
    """``node, group`` for every node of the links ``a, b``; the group is its least node.

    Each round gives a node the least group among its own, its neighbours' and
    that of the node its group is named after, which halves long chains.  Rounds
    are written to the shared folder, so a lost executor costs one of them at most.
    """
    spark = links.sparkSession
    path = scratch_path(spark, "links")
    links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(
    ).write.parquet(path)
    both = spark.read.parquet(path)
    groups = both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("group"))
    while True:
        path = scratch_path(spark, "groups")
        groups.write.parquet(path)
        groups = spark.read.parquet(path)
        near = (
            both.join(groups.select(F.col("node").alias("b"), "group"), "b")
            .groupBy(F.col("a").alias("node")).agg(F.min("group").alias("near"))
        )
        named = spark.read.parquet(path).select(F.col("node").alias("group"), F.col("group").alias("further"))
        better = (
            groups.join(near, "node").join(named, "group")
            .select("node", F.least("near", "further", "group").alias("group"), F.col("group").alias("before"))
        )
        path = scratch_path(spark, "better_groups")
        better.write.parquet(path)
        better = spark.read.parquet(path)
        if better.where(F.col("group") != F.col("before")).isEmpty():
            return better.select("node", "group")
        groups = better.select("node", "group")
