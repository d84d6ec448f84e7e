"""Physical plans: no cross joins, no Python rows, bounded top-k, pruned scans."""

import pytest

from shoplake import jobs

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")

REPORTS = [
    "monthly_revenue", "top_customers", "avg_items_per_order", "revenue_by_category",
    "best_selling_products", "avg_order_value", "repeat_customers", "product_ratings",
    "customer_lifetime_value", "revenue_by_month_category", "cumulative_monthly_revenue",
    "revenue_growth_mom", "category_revenue_share", "revenue_by_status", "orders_by_month_status",
    "order_value_percentiles", "monthly_active_customers", "cohort_retention", "customer_rfm",
    "days_between_orders", "top_customers_by_month", "customer_value_deciles", "first_order_category",
    "top_products_per_category", "co_purchased_pairs", "price_band_violations", "product_return_rate",
    "product_reorder_rate", "reviews_without_purchase", "verified_product_ratings",
    "shipment_status_mismatch", "late_deliveries", "check_foreign_keys", "check_not_null",
    "approx_distinct_buyers_per_product", "approx_heavy_hitter_products", "assign_ids",
]


def executed(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_cross_join_or_python_rows(spark, root, name):
    plan = executed(getattr(jobs, name)(spark, root))
    assert not [node for node in FORBIDDEN if node in plan]


@pytest.mark.parametrize("name", ["top_customers", "best_selling_products"])
def test_top_k_keeps_only_k_rows_per_task(spark, root, name):
    assert "TakeOrderedAndProject" in executed(getattr(jobs, name)(spark, root))


@pytest.mark.parametrize("name", ["top_customers_by_month", "top_products_per_category"])
def test_group_top_k_limits_before_the_shuffle(spark, root, name):
    df = getattr(jobs, name)(spark, root)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scans_read_only_needed_columns(spark, root):
    plan = executed(jobs.monthly_revenue(spark, root))
    assert "ReadSchema: struct<order_id:bigint,order_date:timestamp_ntz>" in plan
    assert "ReadSchema: struct<product_id:bigint,price:decimal(10,2)>" in plan
    assert "status" not in plan
