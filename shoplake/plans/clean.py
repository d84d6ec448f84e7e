"""Build shop tables in which every declared rule holds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.spread import spread, tasks_for
from shoplake.operators import quality
from shoplake.schema import REFERENCES, TABLES
from shoplake.session import scratch_path
from shoplake.sources.store import ShopStore, Tables


def _with_reason(rows: DataFrame, fails: Column, reason: str) -> DataFrame:
    more = F.when(fails, F.array(F.lit(reason))).otherwise(F.array().cast("array<string>"))
    return rows.withColumn("reasons", F.concat("reasons", more))


def judge_rows(name: str, rows: DataFrame, kept: dict[str, DataFrame]) -> DataFrame:
    """The distinct ``rows`` of a table with ``reasons`` why each can't be kept, if any.

    Rows that break a rule by themselves are out first and don't count against
    others.  Of customers with one email the lowest id stays; order lines that
    share a key all go.  ``kept`` holds the kept rows of the tables referred to.
    """
    spec = TABLES[name]
    tasks = tasks_for(rows)
    rows = spread(rows, tasks, spec.key[0]).distinct().withColumn("reasons", quality.failed_rules(quality.row_rules(name)))
    sound = F.size("reasons") == 0
    if name == "customers":
        first = rows.where(sound).groupBy("email").agg(F.min("customer_id").alias("_first"))
        rows = _with_reason(
            rows.join(first, "email", "left"), sound & (F.col("customer_id") != F.col("_first")), "unique:email"
        )
    elif name == "order_items":
        key = list(spec.key)
        sizes = rows.where(sound).groupBy(*key).agg(F.count(F.lit(1)).alias("_rows"))
        rows = _with_reason(rows.join(sizes, key, "left"), sound & (F.col("_rows") > 1), "primary_key")
    for ref in REFERENCES:
        if ref.table == name:
            parents = kept[ref.parent].select(F.col(ref.parent_column).alias(f"_{ref.parent}"))
            parents = spread(parents, max(tasks, tasks_for(kept[ref.parent])), f"_{ref.parent}").distinct()
            rows = _with_reason(
                rows.join(parents, F.col(ref.column) == F.col(f"_{ref.parent}"), "left"),
                F.col(f"_{ref.parent}").isNull(), f"fk:{ref.column}->{ref.parent}",
            )
    return rows.select(*spec.columns, "reasons")


def build_clean_shop(store: ShopStore, out: str) -> DataFrame:
    """Write the six tables without the rows that break a rule, and those rows apart.

    ``out`` becomes a shop folder; ``rejected_<table>`` beside each table holds
    the rows left out with all ``reasons``.  Repeated rows become one.  A row
    that names a rejected customer, product or order is rejected too; parents
    come before children, so one pass settles all.  Fails if ``out`` already
    holds these tables.  Returns ``table_name, rows_in, rows_repeated,
    rows_rejected, rows_kept``.
    """
    spark, t = store.spark, Tables(store)
    kept: dict[str, DataFrame] = {}
    counts = []
    for name, spec in TABLES.items():
        path = scratch_path(spark, f"judged_{name}")
        judge_rows(name, t[name], kept).write.parquet(path)
        judged = spark.read.parquet(path)
        clean = f"{out}/{spec.file_name}.parquet"
        judged.where(F.size("reasons") == 0).drop("reasons").write.parquet(clean)
        judged.where(F.size("reasons") > 0).write.parquet(f"{out}/rejected_{name}")
        kept[name] = spark.read.parquet(clean)
        n = judged.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.size("reasons") > 0).alias("bad")).first()
        rows_in = t[name].count()
        counts.append((name, rows_in, rows_in - n["n"], n["bad"], n["n"] - n["bad"]))
    return spark.createDataFrame(
        counts, "table_name string, rows_in long, rows_repeated long, rows_rejected long, rows_kept long"
    )
