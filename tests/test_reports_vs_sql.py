"""Every report with a SQL statement of its result is compared with DuckDB.

The statements live beside the reports they describe; here each one runs in
DuckDB over the same Parquet files the Spark job reads.
"""

import pytest

from shoplake import jobs
from shoplake.operators import customers, journeys, pricing, products, sales, shipping
from shoplake.sources import tables
from tests.support import assert_same_rows, duckdb_rows

CASES = {
    "revenue_by_status": (jobs.revenue_by_status, sales.REVENUE_BY_STATUS_SQL, False),
    "orders_by_month_status": (jobs.orders_by_month_status, sales.ORDERS_BY_MONTH_STATUS_SQL, False),
    "customer_rfm": (jobs.customer_rfm, customers.CUSTOMER_RFM_SQL, False),
    "cohort_retention": (jobs.cohort_retention, customers.COHORT_RETENTION_SQL, False),
    "days_between_orders": (jobs.days_between_orders, customers.DAYS_BETWEEN_ORDERS_SQL, False),
    "monthly_active_customers": (jobs.monthly_active_customers, customers.MONTHLY_ACTIVE_CUSTOMERS_SQL, True),
    "new_customers_by_month": (jobs.new_customers_by_month, customers.NEW_CUSTOMERS_BY_MONTH_SQL, False),
    "customers_without_orders": (jobs.customers_without_orders, customers.CUSTOMERS_WITHOUT_ORDERS_SQL, False),
    "orders_before_signup": (jobs.orders_before_signup, customers.ORDERS_BEFORE_SIGNUP_SQL, False),
    "email_domain_counts": (jobs.email_domain_counts, customers.EMAIL_DOMAIN_COUNTS_SQL, False),
    "customer_email_duplicates": (jobs.customer_email_duplicates, customers.CUSTOMER_EMAIL_DUPLICATES_SQL, False),
    "first_order_category": (jobs.first_order_category, customers.FIRST_ORDER_CATEGORY_SQL, False),
    "top_customers_by_month": (jobs.top_customers_by_month, customers.TOP_CUSTOMERS_BY_MONTH_SQL, True),
    "co_purchased_pairs": (jobs.co_purchased_pairs, products.CO_PURCHASED_PAIRS_SQL, False),
    "price_band_violations": (jobs.price_band_violations, products.PRICE_BAND_VIOLATIONS_SQL, False),
    "products_never_sold": (jobs.products_never_sold, products.PRODUCTS_NEVER_SOLD_SQL, False),
    "product_return_rate": (jobs.product_return_rate, products.PRODUCT_RETURN_RATE_SQL, False),
    "product_reorder_rate": (jobs.product_reorder_rate, products.PRODUCT_REORDER_RATE_SQL, False),
    "rating_histogram": (jobs.rating_histogram, products.RATING_HISTOGRAM_SQL, False),
    "comment_adjective_vs_rating": (jobs.comment_adjective_vs_rating, products.COMMENT_ADJECTIVE_VS_RATING_SQL, False),
    "reviews_without_purchase": (jobs.reviews_without_purchase, products.REVIEWS_WITHOUT_PURCHASE_SQL, False),
    "verified_product_ratings": (jobs.verified_product_ratings, products.VERIFIED_PRODUCT_RATINGS_SQL, True),
    "shipping_time_by_carrier": (jobs.shipping_time_by_carrier, shipping.SHIPPING_TIME_BY_CARRIER_SQL, False),
    "late_deliveries": (jobs.late_deliveries, shipping.LATE_DELIVERIES_SQL, False),
    "shipped_orders_missing_shipment": (jobs.shipped_orders_missing_shipment, shipping.SHIPPED_ORDERS_MISSING_SHIPMENT_SQL, False),
    "shipment_status_mismatch": (jobs.shipment_status_mismatch, shipping.SHIPMENT_STATUS_MISMATCH_SQL, False),
    "duplicate_shipments": (jobs.duplicate_shipments, shipping.DUPLICATE_SHIPMENTS_SQL, False),
    "carrier_on_time_rate": (jobs.carrier_on_time_rate, shipping.CARRIER_ON_TIME_RATE_SQL, False),
    "basket_size_distribution": (jobs.basket_size_distribution, products.BASKET_SIZE_DISTRIBUTION_SQL, True),
    "review_rating_trend": (jobs.review_rating_trend, products.REVIEW_RATING_TREND_SQL, False),
    "review_after_purchase": (jobs.review_after_purchase, products.REVIEW_AFTER_PURCHASE_SQL, False),
    "table_counts": (jobs.table_counts, tables.TABLE_COUNTS_SQL, True),
    "load_shop_tables": (jobs.load_shop_tables, tables.LOAD_SHOP_TABLES_SQL, False),
    "entity_ids": (jobs.entity_ids, tables.ENTITY_IDS_SQL, False),
    "revenue_as_charged": (jobs.revenue_as_charged, pricing.REVENUE_AS_CHARGED_SQL, False),
    "time_to_second_order": (jobs.time_to_second_order, journeys.TIME_TO_SECOND_ORDER_SQL, False),
    "order_info": (jobs.order_info, tables.ORDER_INFO_SQL, False),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, root, name):
    job, sql, ordered = CASES[name]
    assert_same_rows(job(spark, root).collect(), duckdb_rows(root, sql), ordered=ordered)


ODD = [
    "days_between_orders",
    "revenue_by_status",
    "orders_by_month_status",
    "shipment_status_mismatch",
    "customer_email_duplicates",
    "email_domain_counts",
    "comment_adjective_vs_rating",
]


@pytest.mark.parametrize("name", ODD)
def test_odd_rows_match_sql(spark, odd_root, name):
    job, sql, ordered = CASES[name]
    assert_same_rows(job(spark, odd_root).collect(), duckdb_rows(odd_root, sql), ordered=ordered)


def test_pairs_of_large_baskets_match_brute_force(spark):
    from itertools import combinations

    from shoplake.schema import TABLES

    # Two large orders sharing products, and small ones; blocks of 8 products.
    lines = [(1, p, 1) for p in range(1, 61)] + [(2, p, 1) for p in range(30, 95)]
    lines += [(3, 5, 1), (3, 40, 2), (3, 40, 1), (4, 1, 1), (4, 2, 1), (4, 90, 1)]
    items = spark.createDataFrame(lines, TABLES["order_items"].schema)
    got = {(r.product_a, r.product_b): r.n_orders for r in products.co_purchased_pairs({"order_items": items}, block=8).collect()}
    baskets = {}
    for o, p, _ in lines:
        baskets.setdefault(o, set()).add(p)
    counts = {}
    for ps in baskets.values():
        for pair in combinations(sorted(ps), 2):
            counts[pair] = counts.get(pair, 0) + 1
    assert got == {k: v for k, v in counts.items() if v >= 2}
