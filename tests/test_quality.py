"""Constraint checks on planted defects: each defect is reported exactly once."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoplake.operators import products, quality, sales
from shoplake.schema import TABLES
from tests.fixtures import frames, golden_rows


def report(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture()
def base():
    return golden_rows()


def test_clean_fixture_has_no_violations(spark, base):
    assert quality.all_violations(frames(spark, base)).collect() == []


def test_null_last_name(spark, base):
    base["customers"][3] = (4, "Di", None, "di@example.com", None)
    assert report(quality.check_not_null(frames(spark, base))) == [("customers", "not_null:last_name", "4", 1)]


def test_repeated_order_line(spark, base):
    base["order_items"].append((101, 10, 9))
    assert report(quality.check_primary_keys(frames(spark, base))) == [("order_items", "primary_key", "101,10", 2)]


def test_email_clash_is_case_sensitive(spark, base):
    base["customers"][3] = (4, "Di", "Quinn", "ada@example.com", None)
    assert report(quality.check_unique_email(frames(spark, base))) == [("customers", "unique:email", "ada@example.com", 2)]
    base["customers"][3] = (4, "Di", "Quinn", "ADA@example.com", None)
    assert report(quality.check_unique_email(frames(spark, base))) == []


def test_orphan_line_changes_units_but_not_category_revenue(spark, base):
    clean = frames(spark, base)
    base["order_items"].append((999, 10, 1))
    t = frames(spark, base)
    assert report(quality.check_foreign_keys(t)) == [("order_items", "fk:order_id->orders", "999", 1)]
    assert report(sales.revenue_by_category(t)) == report(sales.revenue_by_category(clean))
    assert products.best_selling_products(t, k=1).first()["total_units_sold"] == 6


def test_ranges_let_null_pass(spark, base):
    base["order_items"][0] = (101, 10, 0)
    base["reviews"][0] = (1, 1, 10, 6, None, None)
    assert report(quality.check_ranges(frames(spark, base))) == [
        ("order_items", "check:quantity", "101,10", 1),
        ("reviews", "check:rating", "1", 1),
    ]


def test_lengths_and_price_precision(spark, base):
    base["customers"][0] = (1, "A" * 51, "Stone", "ada@example.com", None)
    base["customers"][1] = (2, "B" * 50, "Ortiz  ", "ben@example.com", None)
    t = frames(spark, base)
    assert report(quality.check_types(t)) == [("customers", "length:first_name", "1", 1)]
    wide_schema = "product_id bigint, name string, category string, price decimal(12,2), created_at timestamp_ntz"
    wide = t["products"].withColumn("price", F.col("price").cast("decimal(12,2)")).union(
        spark.createDataFrame([(50, "Vault", "Home", Decimal("100000000.00"), None)], wide_schema)
    )
    assert report(quality.check_types({**t, "products": wide})) == [
        ("customers", "length:first_name", "1", 1),
        ("products", "decimal:price", "50", 1),
    ]


def test_defaults_apply_only_to_omitted_columns(spark):
    as_of = datetime(2025, 1, 1)
    omitted = spark.createDataFrame([(7, 1)], "order_ref int, customer_id bigint")
    got = quality.apply_defaults(omitted, "orders", as_of).collect()[0]
    assert (got["status"], got["order_date"]) == ("pending", as_of)
    explicit = spark.createDataFrame([(7, 1, None)], "order_ref int, customer_id bigint, status string")
    assert quality.apply_defaults(explicit, "orders", as_of).collect()[0]["status"] is None


def test_serial_keys_continue_after_stored_maximum(spark, base):
    t = frames(spark, base)
    new = spark.createDataFrame([(1, "x"), (2, "y")], "customer_id long, tag string")
    ids = quality.assign_ids(new, t["orders"], "order_id", [F.asc("tag")]).orderBy("tag").collect()
    assert [r["order_id"] for r in ids] == [106, 107]
    assert set(TABLES["orders"].columns) - set(ids[0].asDict()) == {"order_date", "status"}
