"""Customer reports: spend, loyalty, cohorts and customer-data signals.

Spend is summed per customer_id over orders first and names are attached
afterwards: the key is unique in the result, so the join with customers is one
row per key on both sides however many orders a reseller places.  Customers
stored twice are promised to be exact copies; their rows are reduced to one
row per key plus the number of copies, and spend is multiplied by that number
to count each stored row as the joins would.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.columns import (
    clean_text,
    customer_name,
    days_between,
    month_start,
    share,
)
from shoplake.functions.ordering import top_k_per_group, with_position
from shoplake.functions.spread import spread, tasks_for
from shoplake.operators.sales import REVENUE, priced, revenue_by, totals_by
from shoplake.schema import REPORT_AS_OF

Tables = Mapping[str, DataFrame]


def customer_copies(t: Tables) -> DataFrame:
    """One row per customer_id: names and the number of stored copies."""
    return spread(t["customers"], tasks_for(t["customers"]), "customer_id").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.any_value("first_name").alias("first_name"),
        F.any_value("last_name").alias("last_name"),
    )


def customer_spend(t: Tables) -> DataFrame:
    """``customer_id, customer_name, spend`` for customers with matched lines."""
    return named_spend(totals_by(t, "customer_id"), t)


def named_spend(spend: DataFrame, t: Tables) -> DataFrame:
    """Customers' names and stored copies put to their ``revenue``."""
    return spend.join(customer_copies(t), "customer_id").select(
        "customer_id",
        customer_name().alias("customer_name"),
        (F.col("revenue") * F.col("copies")).cast(REVENUE).alias("spend"),
    )


def customer_lifetime_value(t: Tables) -> DataFrame:
    """All-time spend per customer, highest first (a historical sum, not a forecast)."""
    return (
        customer_spend(t)
        .withColumnRenamed("spend", "lifetime_value")
        .orderBy(F.desc_nulls_first("lifetime_value"), F.asc("customer_id"))
    )


def top_customers(t: Tables, k: int = 10) -> DataFrame:
    """The ``k`` customers who spent most; ties by customer_id."""
    return (
        customer_spend(t)
        .withColumnRenamed("spend", "total_spent")
        .orderBy(F.desc_nulls_first("total_spent"), F.asc("customer_id"))
        .limit(k)
    )


def repeat_customers(t: Tables, min_orders: int = 2) -> DataFrame:
    """Customers with at least ``min_orders`` (customer row, order row) pairs."""
    per_customer = t["orders"].groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_customer.join(customer_copies(t), "customer_id")
        .select(
            "customer_id",
            customer_name().alias("customer_name"),
            (F.col("n") * F.col("copies")).alias("orders_count"),
        )
        .where(F.col("orders_count") >= min_orders)
        .orderBy(F.desc("orders_count"), F.asc("customer_id"))
    )


def customer_value_deciles(t: Tables) -> DataFrame:
    """Lifetime-value decile per buying customer, 1 for the top tenth.

    Positions come from :func:`with_position`, so no single task sorts every
    customer.  With N rows the first ``N mod 10`` deciles get one extra row.
    """
    clv = customer_spend(t).select("customer_id", F.col("spend").alias("lifetime_value"))
    numbered = with_position(
        clv, [F.desc_nulls_last("lifetime_value"), F.asc("customer_id")], name="r"
    )
    n = numbered.agg(F.count(F.lit(1))).scalar()
    big = F.floor(n / 10) + 1
    rem = F.pmod(n, F.lit(10))
    head = rem * big
    decile = F.when(F.col("r") <= head, F.ceil(F.col("r") / big)).otherwise(
        rem + F.ceil((F.col("r") - head) / (big - 1))
    )
    return numbered.select("customer_id", "lifetime_value", decile.cast("int").alias("decile"))


def customer_rfm(t: Tables, as_of: datetime | Column = REPORT_AS_OF) -> DataFrame:
    """Recency, frequency and monetary value of every customer with a dated order.

    Monetary value counts each distinct (order, product, quantity) line once.
    """
    orders = t["orders"]
    per_customer = orders.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        F.countDistinct("order_id").alias("frequency"),
    ).where(F.col("last_order_date").isNotNull())
    order_owner = orders.select("order_id", "customer_id").distinct()
    lines = t["order_items"].select("order_id", "product_id", "quantity").distinct()
    units = (
        lines.join(order_owner, "order_id")
        .groupBy("customer_id", "product_id")
        .agg(F.sum("quantity").alias("units"))
    )
    monetary = (
        priced(units, t)
        .groupBy("customer_id")
        .agg(F.sum("amount").cast(REVENUE).alias("monetary"))
    )
    as_of_date = F.lit(as_of).cast("timestamp_ntz").cast("date")
    return per_customer.join(monetary, "customer_id", "left").select(
        "customer_id",
        "last_order_date",
        F.datediff(as_of_date, F.col("last_order_date").cast("date")).cast("int").alias("recency_days"),
        "frequency",
        "monetary",
    )


CUSTOMER_RFM_SQL = """
WITH c AS (
  SELECT customer_id, MAX(order_date) AS last_order_date, COUNT(DISTINCT order_id) AS frequency
  FROM shop_orders GROUP BY customer_id HAVING MAX(order_date) IS NOT NULL
), l AS (
  SELECT DISTINCT order_id, product_id, quantity FROM shop_order_items
), o AS (SELECT DISTINCT order_id, customer_id FROM shop_orders),
m AS (
  SELECT o.customer_id, CAST(SUM(l.quantity * p.price) AS DECIMAL(31,2)) AS monetary
  FROM l JOIN o ON l.order_id = o.order_id JOIN shop_products p ON l.product_id = p.product_id
  GROUP BY o.customer_id
)
SELECT c.customer_id, c.last_order_date,
       CAST(date_diff('day', CAST(c.last_order_date AS DATE), DATE '{as_of_date}') AS INTEGER) AS recency_days,
       c.frequency, m.monetary
FROM c LEFT JOIN m ON c.customer_id = m.customer_id
""".replace("{as_of_date}", REPORT_AS_OF.date().isoformat())


def _month_index(c) -> F.Column:
    return F.year(c) * 12 + F.month(c)


def cohort_retention(t: Tables) -> DataFrame:
    """Share of each first-order-month cohort still ordering k months later."""
    active = (
        t["orders"]
        .where(F.col("order_date").isNotNull())
        .select("customer_id", month_start("order_date").alias("month"))
        .distinct()
    )
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    by_offset = (
        active.join(cohorts, "customer_id")
        .withColumn(
            "month_offset",
            (_month_index(F.col("month")) - _month_index(F.col("cohort_month"))).cast("int"),
        )
        .groupBy("cohort_month", "month_offset")
        .agg(F.count(F.lit(1)).alias("n_active"))
    )
    return (
        by_offset.join(sizes, "cohort_month")
        .select(
            "cohort_month",
            "month_offset",
            "cohort_size",
            "n_active",
            (F.col("n_active") / F.col("cohort_size")).cast("double").alias("retention"),
        )
        .orderBy("cohort_month", "month_offset")
    )


COHORT_RETENTION_SQL = """
WITH a AS (
  SELECT DISTINCT customer_id, date_trunc('month', order_date) AS month
  FROM shop_orders WHERE order_date IS NOT NULL
), c AS (SELECT customer_id, MIN(month) AS cohort_month FROM a GROUP BY customer_id),
s AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY cohort_month),
x AS (
  SELECT c.cohort_month,
         CAST((year(a.month) * 12 + month(a.month)) - (year(c.cohort_month) * 12 + month(c.cohort_month)) AS INTEGER) AS month_offset,
         COUNT(*) AS n_active
  FROM a JOIN c ON a.customer_id = c.customer_id GROUP BY 1, 2
)
SELECT x.cohort_month, x.month_offset, s.cohort_size, x.n_active,
       CAST(x.n_active AS DOUBLE) / s.cohort_size AS retention
FROM x JOIN s ON x.cohort_month = s.cohort_month
"""


def days_between_orders(t: Tables) -> DataFrame:
    """Average and longest gap between a customer's consecutive dated orders.

    A window per customer would put a reseller's whole history in one task.
    Instead every distinct (customer, date, order) gets a global position and
    each row is joined to the row right after it: an equi-join on a unique
    number, which no hot customer can skew.
    """
    dated = (
        t["orders"]
        .where(F.col("order_date").isNotNull())
        .select("customer_id", "order_id", "order_date")
        .distinct()
    )
    numbered = with_position(
        dated, [F.asc("customer_id"), F.asc("order_date"), F.asc("order_id")], name="pos"
    )
    nxt = numbered.select(
        (F.col("pos") - 1).alias("pos"),
        F.col("customer_id").alias("next_customer"),
        F.col("order_date").alias("next_date"),
    )
    gaps = (
        numbered.join(nxt, "pos")
        .where(F.col("customer_id") == F.col("next_customer"))
        .select("customer_id", days_between("order_date", "next_date").alias("gap"))
        .groupBy("customer_id")
        .agg(F.max("gap").alias("max_gap_days"))
    )
    spans = dated.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.min("order_date").alias("first"),
        F.max("order_date").alias("last"),
    ).where(F.col("n_orders") >= 2)
    return spans.join(gaps, "customer_id").select(
        "customer_id",
        "n_orders",
        (days_between("first", "last") / (F.col("n_orders") - 1)).alias("avg_gap_days"),
        "max_gap_days",
    )


DAYS_BETWEEN_ORDERS_SQL = """
WITH d AS (
  SELECT DISTINCT customer_id, order_id, order_date FROM shop_orders WHERE order_date IS NOT NULL
), g AS (
  SELECT customer_id, order_date,
         epoch(order_date) - epoch(LAG(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, order_id)) AS gap_s
  FROM d
)
SELECT customer_id, COUNT(*) AS n_orders,
       (epoch(MAX(order_date)) - epoch(MIN(order_date))) / 86400.0 / (COUNT(*) - 1) AS avg_gap_days,
       MAX(gap_s) / 86400.0 AS max_gap_days
FROM g GROUP BY customer_id HAVING COUNT(*) >= 2
"""


def monthly_active_customers(t: Tables) -> DataFrame:
    """Distinct ordering customers and orders per month of order date."""
    return (
        t["orders"]
        .where(F.col("order_date").isNotNull())
        .groupBy(month_start("order_date").alias("month"))
        .agg(
            F.countDistinct("customer_id").alias("n_customers"),
            F.countDistinct("order_id").alias("n_orders"),
        )
        .orderBy("month")
    )


MONTHLY_ACTIVE_CUSTOMERS_SQL = """
SELECT date_trunc('month', order_date) AS month,
       COUNT(DISTINCT customer_id) AS n_customers, COUNT(DISTINCT order_id) AS n_orders
FROM shop_orders WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def new_customers_by_month(t: Tables) -> DataFrame:
    """Distinct customers per month of signup; NULL signup is one NULL month."""
    return (
        t["customers"]
        .groupBy(month_start("created_at").alias("month"))
        .agg(F.countDistinct("customer_id").alias("n_customers"))
        .orderBy(F.asc_nulls_last("month"))
    )


NEW_CUSTOMERS_BY_MONTH_SQL = """
SELECT date_trunc('month', created_at) AS month, COUNT(DISTINCT customer_id) AS n_customers
FROM shop_customers GROUP BY 1
"""


def customers_without_orders(t: Tables) -> DataFrame:
    """Registered customers who never placed an order, one row per customer_id."""
    buyers = t["orders"].select("customer_id").distinct()
    return (
        t["customers"]
        .join(buyers, "customer_id", "left_anti")
        .dropDuplicates(["customer_id"])
        .select("customer_id", "first_name", "last_name", "email", "created_at")
    )


CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT DISTINCT customer_id, first_name, last_name, email, created_at
FROM shop_customers c
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.customer_id = c.customer_id)
"""


def orders_before_signup(t: Tables) -> DataFrame:
    """Orders dated before their customer's signup time."""
    signups = t["customers"].select("customer_id", "created_at").distinct()
    orders = t["orders"].select("order_id", "customer_id", "order_date").distinct()
    return (
        orders.join(signups, "customer_id")
        .where(F.col("order_date") < F.col("created_at"))
        .select("order_id", "customer_id", "order_date", "created_at")
    )


ORDERS_BEFORE_SIGNUP_SQL = """
SELECT DISTINCT o.order_id, o.customer_id, o.order_date, c.created_at
FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
WHERE o.order_date < c.created_at
"""


def email_domain_counts(t: Tables) -> DataFrame:
    """Distinct customers per email domain (after the last '@', cleaned)."""
    email = F.col("email")
    domain = F.when(email.contains("@"), clean_text(F.substring_index(email, "@", -1)))
    return (
        t["customers"]
        .groupBy(domain.alias("domain"))
        .agg(F.countDistinct("customer_id").alias("n_customers"))
    )


EMAIL_DOMAIN_COUNTS_SQL = r"""
SELECT CASE WHEN contains(email, '@')
            THEN lower(regexp_replace(split_part(email, '@', -1), '^\s+|\s+$', '', 'g')) END AS domain,
       COUNT(DISTINCT customer_id) AS n_customers
FROM shop_customers GROUP BY 1
"""


def customer_email_duplicates(t: Tables) -> DataFrame:
    """Addresses shared by different customers once case and blanks are ignored.

    (address, customer) pairs are made distinct before grouping, so a group
    holds one entry per customer sharing the address, never the raw rows.
    """
    pairs = (
        t["customers"]
        .where(F.col("email").isNotNull())
        .select(clean_text("email").alias("email_norm"), "customer_id")
        .distinct()
    )
    return (
        pairs.groupBy("email_norm")
        .agg(
            F.count(F.lit(1)).alias("n_customers"),
            F.array_sort(F.collect_list("customer_id")).alias("customer_ids"),
        )
        .where(F.col("n_customers") >= 2)
    )


CUSTOMER_EMAIL_DUPLICATES_SQL = r"""
WITH p AS (
  SELECT DISTINCT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_norm, customer_id
  FROM shop_customers WHERE email IS NOT NULL
)
SELECT email_norm, COUNT(*) AS n_customers, list_sort(list(customer_id)) AS customer_ids
FROM p GROUP BY email_norm HAVING COUNT(*) >= 2
"""


def first_order_category(t: Tables) -> DataFrame:
    """Customers per category of the lines of their first dated order."""
    first = (
        t["orders"]
        .where(F.col("order_date").isNotNull())
        .groupBy("customer_id")
        .agg(F.min(F.struct("order_date", "order_id")).alias("first"))
        .select("customer_id", F.col("first.order_id").alias("order_id"))
    )
    lines = t["order_items"].select("order_id", "product_id").distinct()
    products = t["products"].select("product_id", "category")
    return (
        first.join(lines, "order_id")
        .join(products, "product_id")
        .select("customer_id", "category")
        .distinct()
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("n_customers"))
    )


FIRST_ORDER_CATEGORY_SQL = """
WITH f AS (
  SELECT customer_id, arg_min(order_id, (order_date, order_id)) AS order_id
  FROM shop_orders WHERE order_date IS NOT NULL GROUP BY customer_id
)
SELECT p.category, COUNT(DISTINCT f.customer_id) AS n_customers
FROM f JOIN shop_order_items oi ON f.order_id = oi.order_id
JOIN shop_products p ON oi.product_id = p.product_id
GROUP BY p.category
"""


def top_customers_by_month(t: Tables, k: int = 3) -> DataFrame:
    """The ``k`` biggest spenders of every month (unknown customers included)."""
    spend = revenue_by(
        t, month=month_start("order_date"), customer_id=F.col("customer_id")
    ).where(F.col("month").isNotNull())
    ranked = top_k_per_group(
        spend, ["month"], [F.desc_nulls_last("revenue"), F.asc("customer_id")], k
    )
    return ranked.select(
        "month", F.col("rank").cast("int").alias("rank"), "customer_id", F.col("revenue").alias("spend")
    ).orderBy("month", "rank")


TOP_CUSTOMERS_BY_MONTH_SQL = """
WITH s AS (
  SELECT date_trunc('month', o.order_date) AS month, o.customer_id,
         CAST(SUM(oi.quantity * p.price) AS DECIMAL(31,2)) AS spend
  FROM shop_orders o
  JOIN shop_order_items oi ON o.order_id = oi.order_id
  JOIN shop_products p ON oi.product_id = p.product_id
  WHERE o.order_date IS NOT NULL
  GROUP BY 1, 2
), r AS (
  SELECT month, CAST(ROW_NUMBER() OVER (PARTITION BY month ORDER BY spend DESC NULLS LAST, customer_id) AS INTEGER) AS rank,
         customer_id, spend
  FROM s
)
SELECT * FROM r WHERE rank <= 3 ORDER BY month, rank
"""


def customer_churn_by_cohort(t: Tables, as_of: datetime, days: int = 90) -> DataFrame:
    """Per month of signup, the customers without an order in the ``days`` before ``as_of``.

    Customers who never ordered have churned.  Customers without a signup time
    form one cohort; one stored twice counts once.
    """
    end = F.lit(as_of).cast("timestamp_ntz")
    recent = (F.col("order_date") < end) & (F.col("order_date") >= F.timestamp_add("DAY", F.lit(-days), end))
    active = t["orders"].where(recent).select("customer_id").distinct().withColumn("active", F.lit(1))
    signups = t["customers"].groupBy("customer_id").agg(month_start(F.min("created_at")).alias("cohort_month"))
    return (
        signups.join(active, "customer_id", "left").groupBy("cohort_month")
        .agg(F.count(F.lit(1)).alias("n_customers"),
             F.count(F.when(F.col("active").isNull(), 1)).alias("n_churned"))
        .withColumn("churn_rate", share("n_churned", "n_customers"))
    )
