"""Large tables are dealt over more tasks than the session's usual number, with the same results."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from shoplake.functions import spread
from shoplake.operators import customers, products, quality, sales, sketches
from shoplake.plans import clean, generate, maintenance, nightly
from shoplake.sources.store import shop_tables
from tests.support import assert_same_rows

AS_OF = datetime(2025, 1, 1)

REPORTS = {
    # The estimates themselves may differ within their error.
    "approx_order_value_quantiles": lambda t: sketches.approx_order_value_quantiles(t).select("n_orders"),
    "avg_order_value": sales.avg_order_value,
    "order_value_percentiles": sales.order_totals,
    "nightly_shop_update": nightly.order_sums,
    "check_foreign_keys": quality.check_foreign_keys,
    "dedupe_shop_rows": lambda t: maintenance.dedupe_tables(t)["order_items"],
    "product_reorder_rate": products.product_reorder_rate,
    "validate_shop_tables": quality.all_violations,
    "populate_shop": maintenance.unshipped_orders,
    "build_clean_shop": lambda t: clean.judge_rows("orders", t["orders"], {"customers": t["customers"]}),
    "check_primary_keys": quality.check_primary_keys,
    "refresh_shop_reports": customers.customer_lifetime_value,
    "generate_orders": lambda t: generate.generate_orders(
        t["customers"], t["products"], t["orders"], 4000, as_of=AS_OF),
    "generate_order_items": lambda t: generate.generate_order_items(t["orders"], t["products"]),
    "generate_reviews": lambda t: generate.generate_reviews(
        t["customers"], t["products"], t["reviews"], 4000, as_of=AS_OF),
}


@pytest.mark.parametrize("name", REPORTS)
def test_tasks_grow_with_the_tables(spark, root, name, monkeypatch, capsys):
    expected = REPORTS[name](shop_tables(spark, root)).collect()
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 1500)
    got = REPORTS[name](shop_tables(spark, root))
    got.explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out
    assert_same_rows(got.collect(), expected)


def test_rows_of_one_busy_parent_are_dealt_over_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 100)
    lines = spark.range(3000).selectExpr("id AS order_id", "IF(id % 10 = 0, id, 7) AS product_id")
    # Product 7 is stored twice, and most others aren't stored.
    prices = spark.createDataFrame([(7, 1), (7, 2), (10, 3)], "product_id bigint, price int")
    got = spread.join_parents(lines, prices, "product_id", lines)
    assert_same_rows(got.select("order_id", "product_id", "price").collect(),
                     lines.join(prices, "product_id").select("order_id", "product_id", "price").collect())
    most = got.where("product_id = 7").groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert most < 2000


def test_bestsellers_lines_are_dealt_for_order_totals(spark, root, monkeypatch, capsys):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 100)
    sales.avg_order_value(shop_tables(spark, root)).explain()
    assert "_share" in capsys.readouterr().out


def test_percentiles_of_orders_that_all_name_one_product(spark, monkeypatch):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 10)
    dealt = []
    join = sales.join_parents
    monkeypatch.setattr(sales, "join_parents", lambda *a: dealt.append(join(*a)) or dealt[-1])
    ids = spark.range(1, 101)
    t = {
        "orders": ids.selectExpr("id AS order_id", "1L AS customer_id", "NULL AS order_date", "'paid' AS status"),
        "order_items": ids.selectExpr("id AS order_id", "7L AS product_id", "CAST(id AS int) AS quantity"),
        "products": spark.range(7, 8).selectExpr("id AS product_id", "CAST(2 AS decimal(10,2)) AS price"),
    }
    assert [int(x) for x in sales.order_value_percentiles(t).first()] == [100, 180, 198, 100]
    assert dealt[0].select(F.spark_partition_id()).distinct().count() > 1


def test_rows_are_not_merged_again_where_the_usual_number_of_tasks_is_enough(spark, monkeypatch):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 1000)
    rows = spark.range(4000).selectExpr("id * 2 AS id")
    tasks = spread.tasks_for(rows)
    assert 1 < tasks < int(spark.conf.get("spark.sql.shuffle.partitions"))
    counted = spread.spread(rows, tasks, "id").groupBy("id").count()
    assert counted.groupBy(F.spark_partition_id()).count().count() >= tasks


def test_unshipped_orders_stay_dealt_where_the_usual_number_of_tasks_is_enough(spark, root, monkeypatch):
    t = shop_tables(spark, root)
    monkeypatch.setattr(spread, "ROWS_PER_TASK", t["orders"].count() // 4)
    assert 1 < spread.tasks_for(t["orders"]) < int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = maintenance.unshipped_orders(t)
    assert found.select(F.spark_partition_id()).distinct().count() >= spread.tasks_for(t["orders"])
