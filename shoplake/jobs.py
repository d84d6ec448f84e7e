"""One entry point per shop job: ``job(spark, root, **params) -> DataFrame``.

``root`` is a shop folder holding ``shop_<table>.parquet`` for each table.
Report jobs read it and return their result.  Jobs that write take an
``out`` folder (a warehouse the appended parts and outputs go to); when it is
omitted they write under a fresh folder in the session's shared checkpoint
folder, so running a job never modifies ``root``.
"""

from __future__ import annotations

import os
import secrets
import uuid
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import (
    accounts,
    customers,
    demand,
    journeys,
    pricing,
    products,
    quality,
    recommend,
    sales,
    segments,
    shipping,
    sketches,
    trends,
)
from shoplake.plans import clean, generate, ingest, maintenance, nightly, privacy
from shoplake.schema import REPORT_AS_OF
from shoplake.session import scratch_path
from shoplake.sources import jdbc, layout
from shoplake.sources import tables as source_tables
from shoplake.sources.store import ShopStore, Tables
from shoplake.streaming import jobs as streams


def _tables(spark: SparkSession, root: str) -> Tables:
    return Tables(ShopStore(spark, root))


# -- sources -----------------------------------------------------------------


def load_shop_tables(spark: SparkSession, root: str) -> DataFrame:
    return source_tables.load_shop_tables(ShopStore(spark, root))


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    return source_tables.table_counts(ShopStore(spark, root))


def entity_ids(spark: SparkSession, root: str) -> DataFrame:
    return source_tables.entity_ids(_tables(spark, root))


def order_info(spark: SparkSession, root: str, ids=None) -> DataFrame:
    return source_tables.order_info(_tables(spark, root), ids)


# -- sales -------------------------------------------------------------------


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return sales.monthly_revenue(_tables(spark, root))


def cumulative_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return sales.cumulative_monthly_revenue(_tables(spark, root))


def revenue_growth_mom(spark: SparkSession, root: str) -> DataFrame:
    return sales.revenue_growth_mom(_tables(spark, root))


def revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    return sales.revenue_by_category(_tables(spark, root))


def category_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    return sales.category_revenue_share(_tables(spark, root))


def revenue_by_month_category(spark: SparkSession, root: str) -> DataFrame:
    return sales.revenue_by_month_category(_tables(spark, root))


def revenue_by_status(spark: SparkSession, root: str) -> DataFrame:
    return sales.revenue_by_status(_tables(spark, root))


def orders_by_month_status(spark: SparkSession, root: str) -> DataFrame:
    return sales.orders_by_month_status(_tables(spark, root))


def avg_items_per_order(spark: SparkSession, root: str) -> DataFrame:
    return sales.avg_items_per_order(_tables(spark, root))


def avg_order_value(spark: SparkSession, root: str) -> DataFrame:
    return sales.avg_order_value(_tables(spark, root))


def order_value_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return sales.order_value_percentiles(_tables(spark, root))


def revenue_as_charged(spark: SparkSession, root: str) -> DataFrame:
    store = ShopStore(spark, root)
    return pricing.revenue_as_charged({**Tables(store), "price_history": store.read("price_history")})


def revenue_level_shifts(spark: SparkSession, root: str, penalty: float = 5) -> DataFrame:
    return trends.revenue_level_shifts(_tables(spark, root), penalty)


# -- customers ---------------------------------------------------------------


def unify_customer_accounts(spark: SparkSession, root: str) -> DataFrame:
    return accounts.unify_customer_accounts(_tables(spark, root))


def time_to_second_order(spark: SparkSession, root: str) -> DataFrame:
    return journeys.time_to_second_order(_tables(spark, root))


def purchase_sequences(spark: SparkSession, root: str, min_share: float = 0.1) -> DataFrame:
    return journeys.purchase_sequences(_tables(spark, root), min_share)


def expected_customer_orders(spark: SparkSession, root: str, cutoff: datetime = datetime(2024, 10, 1)) -> DataFrame:
    return journeys.expected_customer_orders(_tables(spark, root), cutoff)


def top_customers(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return customers.top_customers(_tables(spark, root), k)


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_lifetime_value(_tables(spark, root))


def repeat_customers(spark: SparkSession, root: str, min_orders: int = 2) -> DataFrame:
    return customers.repeat_customers(_tables(spark, root), min_orders)


def customer_value_deciles(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_value_deciles(_tables(spark, root))


def customer_rfm(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    return customers.customer_rfm(_tables(spark, root), as_of)


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return customers.cohort_retention(_tables(spark, root))


def days_between_orders(spark: SparkSession, root: str) -> DataFrame:
    return customers.days_between_orders(_tables(spark, root))


def monthly_active_customers(spark: SparkSession, root: str) -> DataFrame:
    return customers.monthly_active_customers(_tables(spark, root))


def new_customers_by_month(spark: SparkSession, root: str) -> DataFrame:
    return customers.new_customers_by_month(_tables(spark, root))


def customers_without_orders(spark: SparkSession, root: str) -> DataFrame:
    return customers.customers_without_orders(_tables(spark, root))


def orders_before_signup(spark: SparkSession, root: str) -> DataFrame:
    return customers.orders_before_signup(_tables(spark, root))


def email_domain_counts(spark: SparkSession, root: str) -> DataFrame:
    return customers.email_domain_counts(_tables(spark, root))


def customer_email_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_email_duplicates(_tables(spark, root))


def first_order_category(spark: SparkSession, root: str) -> DataFrame:
    return customers.first_order_category(_tables(spark, root))


def top_customers_by_month(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    return customers.top_customers_by_month(_tables(spark, root), k)


# -- products and reviews ----------------------------------------------------


def best_selling_products(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return products.best_selling_products(_tables(spark, root), k)


def top_products_per_category(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    return products.top_products_per_category(_tables(spark, root), k)


def product_ratings(spark: SparkSession, root: str) -> DataFrame:
    return products.product_ratings(_tables(spark, root))


def co_purchased_pairs(spark: SparkSession, root: str, min_orders: int = 2) -> DataFrame:
    return products.co_purchased_pairs(_tables(spark, root), min_orders)


def price_band_violations(spark: SparkSession, root: str) -> DataFrame:
    return products.price_band_violations(_tables(spark, root))


def products_never_sold(spark: SparkSession, root: str) -> DataFrame:
    return products.products_never_sold(_tables(spark, root))


def product_return_rate(spark: SparkSession, root: str) -> DataFrame:
    return products.product_return_rate(_tables(spark, root))


def product_reorder_rate(spark: SparkSession, root: str) -> DataFrame:
    return products.product_reorder_rate(_tables(spark, root))


def rating_histogram(spark: SparkSession, root: str) -> DataFrame:
    return products.rating_histogram(_tables(spark, root))


def comment_adjective_vs_rating(spark: SparkSession, root: str) -> DataFrame:
    return products.comment_adjective_vs_rating(_tables(spark, root))


def reviews_without_purchase(spark: SparkSession, root: str) -> DataFrame:
    return products.reviews_without_purchase(_tables(spark, root))


def verified_product_ratings(spark: SparkSession, root: str) -> DataFrame:
    return products.verified_product_ratings(_tables(spark, root))


def basket_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    return products.basket_size_distribution(_tables(spark, root))


def review_rating_trend(spark: SparkSession, root: str) -> DataFrame:
    return products.review_rating_trend(_tables(spark, root))


def frequent_baskets(spark: SparkSession, root: str, min_share: float = 0.001) -> DataFrame:
    return products.frequent_baskets(_tables(spark, root), min_share)


def review_after_purchase(spark: SparkSession, root: str) -> DataFrame:
    return products.review_after_purchase(_tables(spark, root))


def recommend_products(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return recommend.recommend_products(_tables(spark, root), k)


# -- shipping ----------------------------------------------------------------


def carrier_on_time_rate(spark: SparkSession, root: str, sla_days: float = 7) -> DataFrame:
    return shipping.carrier_on_time_rate(_tables(spark, root), sla_days)


def shipping_time_by_carrier(spark: SparkSession, root: str) -> DataFrame:
    return shipping.shipping_time_by_carrier(_tables(spark, root))


def late_deliveries(spark: SparkSession, root: str, sla_days: float = 7) -> DataFrame:
    return shipping.late_deliveries(_tables(spark, root), sla_days)


def shipped_orders_missing_shipment(spark: SparkSession, root: str) -> DataFrame:
    return shipping.shipped_orders_missing_shipment(_tables(spark, root))


def shipment_status_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return shipping.shipment_status_mismatch(_tables(spark, root))


def duplicate_shipments(spark: SparkSession, root: str) -> DataFrame:
    return shipping.duplicate_shipments(_tables(spark, root))


# -- sketches ----------------------------------------------------------------


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_order_value_quantiles(_tables(spark, root))


def approx_distinct_buyers_per_product(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_distinct_buyers_per_product(_tables(spark, root))


def approx_distinct_customers_by_month(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_distinct_customers_by_month(_tables(spark, root))


def approx_heavy_hitter_products(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_heavy_hitter_products(_tables(spark, root))


# -- constraint checks -------------------------------------------------------


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_not_null(_tables(spark, root))


def check_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_primary_keys(_tables(spark, root))


def check_unique_email(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_unique_email(_tables(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_foreign_keys(_tables(spark, root))


def check_ranges(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_ranges(_tables(spark, root))


def check_types(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_types(_tables(spark, root))


def assign_ids(spark: SparkSession, root: str) -> DataFrame:
    """Serial order ids for every inbox row, continuing after the stored orders."""
    store = ShopStore(spark, root)
    inbox = store.read("order_inbox").select("batch_id", "line_no", "received_at")
    order = [F.asc("batch_id"), F.asc("line_no"), F.asc("received_at")]
    return quality.assign_ids(inbox, store.read("orders"), "order_id", order)


# -- generation --------------------------------------------------------------


def _stored_count(df: DataFrame, n: int | None) -> int:
    """``n``, or as many rows as ``df`` holds when ``n`` is None."""
    if n is not None:
        return n
    return int(df.agg(F.count(F.lit(1))).first()[0])


def generate_customers(spark: SparkSession, root: str, n: int | None = None, seed: int = 42,
                       as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """``n`` new customers (default: as many as stored) keyed after the stored ones."""
    stored = _tables(spark, root)["customers"]
    return generate.generate_customers(stored, _stored_count(stored, n), seed, as_of)


def generate_products(spark: SparkSession, root: str, n: int | None = None, seed: int = 42,
                      as_of: datetime = REPORT_AS_OF) -> DataFrame:
    stored = _tables(spark, root)["products"]
    return generate.generate_products(stored, _stored_count(stored, n), seed, as_of)


def generate_orders(spark: SparkSession, root: str, n: int | None = None, seed: int = 42,
                    as_of: datetime = REPORT_AS_OF) -> DataFrame:
    t = _tables(spark, root)
    return generate.generate_orders(
        t["customers"], t["products"], t["orders"], _stored_count(t["orders"], n), seed, as_of
    )


def generate_order_items(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    t = _tables(spark, root)
    return generate.generate_order_items(t["orders"], t["products"], seed)


def generate_reviews(spark: SparkSession, root: str, n: int | None = None, seed: int = 42,
                     as_of: datetime = REPORT_AS_OF) -> DataFrame:
    t = _tables(spark, root)
    return generate.generate_reviews(
        t["customers"], t["products"], t["reviews"], _stored_count(t["reviews"], n), seed, as_of
    )


def generate_shipments(spark: SparkSession, root: str, n: int = 0, seed: int = 42) -> DataFrame:
    return generate.generate_shipments(_tables(spark, root)["orders"], n, seed)


# -- jobs that write ---------------------------------------------------------


def _warehouse(spark: SparkSession, root: str, out: str | None, purpose: str) -> ShopStore:
    return ShopStore(spark, root, out or scratch_path(spark, purpose))


def populate_shop(spark: SparkSession, root: str, nc: int | None = None, np: int | None = None,
                  no: int | None = None, nr: int | None = None, ns: int | None = None, seed: int = 42,
                  as_of: datetime = REPORT_AS_OF, out: str | None = None) -> DataFrame:
    """Append synthetic rows to every table; counts default to a tenth of the stored rows.

    ``ns`` caps the shipments; by default every eligible order is shipped.
    """
    store = _warehouse(spark, root, out, "populate")
    pending = maintenance.unfinished_populate(store)
    t = Tables(store, exclude=(pending,) if pending else ())
    counts = {
        name: value if value is not None else max(1, _stored_count(t[name], None) // 10)
        for name, value in (("customers", nc), ("products", np), ("orders", no), ("reviews", nr))
    }
    return maintenance.populate_shop(
        store, counts["customers"], counts["products"], counts["orders"], counts["reviews"], ns, seed, as_of
    )


def ship_unshipped_orders(spark: SparkSession, root: str, n: int = 0, seed: int = 42,
                          out: str | None = None) -> DataFrame:
    return maintenance.ship_unshipped_orders(_warehouse(spark, root, out, "shipping"), n, seed)


def ingest_order_batches(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF,
                         out: str | None = None) -> DataFrame:
    return ingest.ingest_order_batches(_warehouse(spark, root, out, "ingest"), as_of)


def nightly_shop_update(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF,
                        out: str | None = None) -> DataFrame:
    return nightly.nightly_shop_update(_warehouse(spark, root, out, "nightly"), as_of)


def dedupe_shop_rows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return maintenance.dedupe_shop_rows(ShopStore(spark, root), out or scratch_path(spark, "dedupe"))


def quarantine_bad_order_items(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return maintenance.quarantine_bad_order_items(_tables(spark, root), out or scratch_path(spark, "quarantine"))


def validate_shop_tables(spark: SparkSession, root: str, out: str | None = None,
                         fail_on_violation: bool = True) -> DataFrame:
    """Write the violation report; fail when it is not empty and failing is asked for."""
    path = out or scratch_path(spark, "violations")
    return maintenance.validate_shop_tables(_tables(spark, root), path, fail_on_violation)


def violation_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The violation report of :func:`validate_shop_tables`, returned instead of failing."""
    return validate_shop_tables(spark, root, out, fail_on_violation=False)


def refresh_shop_reports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return maintenance.refresh_shop_reports(_tables(spark, root), out or scratch_path(spark, "reports"))


def write_bucketed_orders(spark: SparkSession, root: str, buckets: int | None = None,
                          out: str | None = None) -> DataFrame:
    """Orders clustered by order_id, in as many buckets as the session has shuffle partitions."""
    t = _tables(spark, root)
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    orders, _ = layout.write_bucketed_orders(
        t["orders"], t["order_items"], out or scratch_path(spark, "bucketed"), buckets
    )
    return orders


def write_partitioned_products(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    path = out or scratch_path(spark, "products_by_category")
    return layout.write_partitioned_products(_tables(spark, root)["products"], path)


def publish_tables_jdbc(spark: SparkSession, root: str, url: str | None = None,
                        properties: dict[str, str] | None = None, num_partitions: int = 8) -> DataFrame:
    """Copy the six tables to a database and back.

    Without ``url`` the copy goes to an in-memory embedded Derby database,
    which only the current process can see: a local check of the round trip.
    """
    if url is None:
        url = f"jdbc:derby:memory:shop_{uuid.uuid4().hex[:12]};create=true"
        properties = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver", **(properties or {})}
        system = spark.sparkContext._jvm.java.lang.System
        if system.getProperty("derby.stream.error.file") is None:
            log_dir = scratch_path(spark, "jdbc").removeprefix("file:")
            os.makedirs(log_dir, exist_ok=True)
            system.setProperty("derby.stream.error.file", f"{log_dir}/derby.log")
    t = _tables(spark, root)
    return jdbc.publish_tables({name: t[name] for name in t}, url, properties or {}, num_partitions)


def append_rows(spark: SparkSession, root: str, table: str, rows: str, out: str | None = None,
                as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Append the Parquet rows in the folder ``rows`` to ``table``; returns them with their keys."""
    store = ShopStore(spark, root, out or scratch_path(spark, "append"))
    return maintenance.append_rows(store, table, spark.read.parquet(rows), as_of)


def customer_churn_by_cohort(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF,
                             days: int = 90) -> DataFrame:
    return customers.customer_churn_by_cohort(_tables(spark, root), as_of, days)


def category_affinity(spark: SparkSession, root: str) -> DataFrame:
    return products.category_affinity(_tables(spark, root))


def customer_segments(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return segments.customer_segments(_tables(spark, root), k)


def forecast_product_demand(spark: SparkSession, root: str, cutoff: date = date(2024, 12, 2)) -> DataFrame:
    return demand.forecast_product_demand(_tables(spark, root), cutoff)


def build_clean_shop(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write tables that keep every declared rule, and the rejected rows with their reasons."""
    return clean.build_clean_shop(ShopStore(spark, root), out or scratch_path(spark, "clean_shop"))


def pseudonymise_shop(spark: SparkSession, root: str, secret: str | None = None, out: str | None = None) -> DataFrame:
    """Copy the shop without personal data; without ``secret``, one that nobody keeps is used."""
    path = out or scratch_path(spark, "pseudonymised")
    return privacy.pseudonymise_shop(ShopStore(spark, root), secret or secrets.token_hex(32), path)


# -- streaming ---------------------------------------------------------------


def _stream_dirs(spark: SparkSession, root: str, out: str | None, purpose: str) -> tuple[ShopStore, str]:
    base = out or scratch_path(spark, purpose)
    return ShopStore(spark, root, f"{base}/warehouse"), f"{base}/checkpoint"


def stream_monthly_revenue(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    store, checkpoint = _stream_dirs(spark, root, out, "stream_monthly_revenue")
    return streams.stream_monthly_revenue(store, checkpoint)


def stream_shipment_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    store, checkpoint = _stream_dirs(spark, root, out, "stream_shipment_counts")
    return streams.stream_shipment_counts(store, checkpoint)


def stream_inbox_arrivals(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    store, checkpoint = _stream_dirs(spark, root, out, "stream_inbox_arrivals")
    return streams.stream_inbox_arrivals(store, checkpoint)


def stream_order_ingest(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF,
                        out: str | None = None) -> DataFrame:
    store, checkpoint = _stream_dirs(spark, root, out, "stream_order_ingest")
    return streams.stream_order_ingest(store, checkpoint, as_of)


def stream_overdue_orders(spark: SparkSession, root: str, days: int = 3, out: str | None = None) -> DataFrame:
    store, checkpoint = _stream_dirs(spark, root, out, "stream_overdue_orders")
    return streams.stream_overdue_orders(store, checkpoint, days)
