"""Synthetic shop tables of any size, generated as Spark jobs.

Rows come from ``spark.range`` and column expressions, so generation runs on
every executor and never builds rows in the driver.  Every random choice is a
hash draw of (seed, column tag, row key) (:mod:`shoplake.functions.draw`):
the same parameters give the same rows whatever the number of partitions, and
draws are keyed on the final serial key, so a second append does not repeat
the first.

Parents (customers for orders, products for items and reviews) are drawn by
position: the distinct parent keys are numbered 1..P with
:func:`~shoplake.functions.ordering.with_position` and each child draws a
position, which is then joined back, so a draw is uniform even when parent keys
have gaps.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.draw import choice, uniform_int
from shoplake.functions.ordering import with_position
from shoplake.functions.spread import spread, tasks_for, tasks_for_rows
from shoplake.operators.quality import max_key
from shoplake.schema import (
    CARRIERS,
    CATEGORY_BANDS,
    MONEY,
    ORDER_STATUSES,
    REVIEW_ADJECTIVES,
    SHIPPED_STATUSES,
)

# Given names and family names of generated customers.
FIRST_NAMES = (
    "Ada", "Ben", "Chloe", "Daniel", "Elena", "Farid", "Grace", "Hugo", "Ines", "Jonas",
    "Keiko", "Liam", "Maya", "Noah", "Olga", "Pedro", "Quinn", "Rosa", "Samir", "Tara",
    "Umar", "Vera", "Wen", "Yusuf", "Zoe",
)
LAST_NAMES = (
    "Abbott", "Becker", "Castro", "Dubois", "Evans", "Fischer", "Garcia", "Hansen", "Ito",
    "Jensen", "Kowalski", "Larsen", "Moreau", "Novak", "Okafor", "Petrov", "Quintero",
    "Rossi", "Silva", "Tanaka", "Ueda", "Varga", "Weber", "Young", "Zimmer",
)
# Domains of generated email addresses (reserved example domains).
EMAIL_DOMAINS = ("example.com", "example.org", "example.net")
# First word of generated company names.
COMPANY_NAMES = (
    "Acme", "Bluebird", "Cobalt", "Driftwood", "Evergreen", "Foxglove", "Granite", "Harbor",
    "Ironwood", "Juniper", "Kestrel", "Lumen", "Meridian", "Northwind", "Orchard", "Pinecrest",
)
COMPANY_SUFFIXES = ("Ltd", "Group", "and Sons", "Works", "Trading", "Supply")
# Words for product names and review sentences.
WORDS = (
    "anchor", "basket", "candle", "drum", "engine", "feather", "garden", "harbor", "island",
    "jacket", "kettle", "ladder", "marble", "needle", "orbit", "pillow", "quartz", "river",
    "saddle", "tunnel", "umbrella", "velvet", "window", "yarn", "zephyr", "arrives", "works",
    "looks", "feels", "lasts", "quickly", "nicely", "really", "quite", "every", "morning",
    "after", "before", "with", "friends",
)
SECONDS_PER_DAY = 86400


def _check_count(n: int, what: str) -> None:
    if n < 0:
        raise ValueError(f"{what} must be >= 0, got {n}")


def _new_keys(spark: SparkSession, stored: DataFrame, column: str, n: int) -> DataFrame:
    """``n`` rows with ``column`` = M+1 .. M+n, M the largest stored key (0 if none)."""
    base = max_key(stored, column).scalar()
    return spark.range(1, n + 1).select((base + F.col("id")).alias(column))


def _instant_before(as_of: datetime, days: int, seed: int, tag: str, key: str) -> Column:
    """A whole-second instant between ``as_of - days`` and ``as_of`` (inclusive)."""
    back = uniform_int(seed, tag, 0, days * SECONDS_PER_DAY, key)
    return F.timestamp_add("SECOND", -back, F.lit(as_of).cast("timestamp_ntz"))


def _numbered_ids(df: DataFrame, column: str) -> tuple[DataFrame, Column, int]:
    """Distinct keys numbered 1..P as ``(_pos, column)``, P as a scalar column, and the tasks they need."""
    tasks = tasks_for(df)
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = spread(df.select(column).where(F.col(column).isNotNull()), tasks, column).distinct()
    numbered = with_position(ids, [F.asc(column)], name="_pos", partitions=max(usual, tasks))
    return numbered, numbered.agg(F.count(F.lit(1))).scalar(), tasks


def _draw_parent(
    rows: DataFrame, n: int, parents: DataFrame, column: str, seed: int, tag: str, key: str
) -> DataFrame:
    """Add ``column``: a uniformly drawn key of ``parents`` for each of the ``n`` rows."""
    numbered, count, tasks = _numbered_ids(parents, column)
    drawn = rows.withColumn("_pos", uniform_int(seed, tag, 1, count, key))
    return _at_position(drawn, numbered, max(tasks, tasks_for_rows(n)))


def _at_position(drawn: DataFrame, numbered: DataFrame, tasks: int) -> DataFrame:
    """Replace ``_pos`` by the key numbered so; uniform draws are dealt evenly by it."""
    return spread(drawn, tasks, "_pos").join(spread(numbered, tasks, "_pos"), "_pos").drop("_pos")


def _require_rows(df: DataFrame, table: str, step: str) -> None:
    if df.isEmpty():
        raise RuntimeError(f"table {table} has no rows, which {step} draws on")


def generate_customers(
    stored: DataFrame, n: int, seed: int = 42, as_of: datetime | None = None
) -> DataFrame:
    """``n`` customers keyed after the stored ones, with unique lower-case emails."""
    _check_count(n, "n")
    as_of = as_of or datetime.now().replace(microsecond=0)
    rows = _new_keys(stored.sparkSession, stored, "customer_id", n)
    first = choice(seed, "first_name", FIRST_NAMES, "customer_id")
    last = choice(seed, "last_name", LAST_NAMES, "customer_id")
    with_names = rows.select("customer_id", first.alias("first_name"), last.alias("last_name"))
    email = F.concat(
        F.lower("first_name"),
        F.lit("."),
        F.lower("last_name"),
        F.col("customer_id").cast("string"),
        F.lit("@"),
        choice(seed, "domain", EMAIL_DOMAINS, "customer_id"),
    )
    return with_names.select(
        "customer_id",
        "first_name",
        "last_name",
        email.alias("email"),
        _instant_before(as_of, 730, seed, "created_at", "customer_id").alias("created_at"),
    )


def generate_products(
    stored: DataFrame, n: int, seed: int = 42, as_of: datetime | None = None
) -> DataFrame:
    """``n`` products keyed after the stored ones, priced inside their category's band."""
    _check_count(n, "n")
    as_of = as_of or datetime.now().replace(microsecond=0)
    rows = _new_keys(stored.sparkSession, stored, "product_id", n)
    pick = (uniform_int(seed, "category", 0, len(CATEGORY_BANDS) - 1, "product_id") + 1).cast("int")
    names = F.array(*[F.lit(c) for c, _, _ in CATEGORY_BANDS])
    lows = F.array(*[F.lit(lo * 100) for _, lo, _ in CATEGORY_BANDS])
    highs = F.array(*[F.lit(hi * 100) for _, _, hi in CATEGORY_BANDS])
    banded = rows.select(
        "product_id",
        F.element_at(names, pick).alias("category"),
        F.element_at(lows, pick).alias("_lo"),
        F.element_at(highs, pick).alias("_hi"),
    )
    cents = uniform_int(seed, "price", F.col("_lo"), F.col("_hi"), "product_id")
    name = F.concat(
        choice(seed, "company", COMPANY_NAMES, "product_id"),
        F.lit(" "),
        choice(seed, "company_suffix", COMPANY_SUFFIXES, "product_id"),
        F.lit(" "),
        F.initcap(choice(seed, "product_word", WORDS, "product_id")),
    )
    return banded.select(
        "product_id",
        name.alias("name"),
        "category",
        (cents.cast("decimal(12,0)") / F.lit(100)).cast(MONEY).alias("price"),
        _instant_before(as_of, 730, seed, "product_created_at", "product_id").alias("created_at"),
    )


def generate_orders(
    customers: DataFrame,
    products: DataFrame,
    stored: DataFrame,
    n: int,
    seed: int = 42,
    as_of: datetime | None = None,
) -> DataFrame:
    """``n`` orders of existing customers, dated in the last year, any of six statuses."""
    _check_count(n, "n")
    _require_rows(customers, "customers", "generating orders")
    _require_rows(products, "products", "generating orders")
    as_of = as_of or datetime.now().replace(microsecond=0)
    rows = _new_keys(customers.sparkSession, stored, "order_id", n)
    with_customer = _draw_parent(rows, n, customers, "customer_id", seed, "order_customer", "order_id")
    return with_customer.select(
        "order_id",
        "customer_id",
        _instant_before(as_of, 365, seed, "order_date", "order_id").alias("order_date"),
        choice(seed, "status", ORDER_STATUSES, "order_id").alias("status"),
    )


def generate_order_items(orders: DataFrame, products: DataFrame, seed: int = 42) -> DataFrame:
    """One to four distinct products per order, each with a quantity of one to five.

    The k products are a uniform sample without replacement, drawn with
    Floyd's algorithm inside one ``aggregate`` expression: for j from P-k to
    P-1 take a draw x in 0..j, or j if x was already taken.  No order is ever
    paired with the whole catalog.
    """
    _require_rows(products, "products", "generating order items")
    numbered, count, product_tasks = _numbered_ids(products, "product_id")
    tasks = tasks_for(orders)
    order_ids = spread(orders.select("order_id").where(F.col("order_id").isNotNull()), tasks, "order_id").distinct()
    sized = order_ids.withColumn("_n", count).withColumn(
        "_k", uniform_int(seed, "n_lines", 1, F.least(F.lit(4), F.col("_n")), "order_id")
    )

    def step(taken: Column, j: Column) -> Column:
        x = F.pmod(F.xxhash64(F.lit(str(seed)), F.lit("line_product"), F.col("order_id"), j), j + 1)
        return F.concat(taken, F.array(F.when(F.array_contains(taken, x), j).otherwise(x)))

    positions = F.aggregate(
        F.sequence(F.col("_n") - F.col("_k"), F.col("_n") - 1),
        F.array().cast("array<bigint>"),
        step,
    )
    picked = sized.select("order_id", F.explode(positions).alias("_idx"))
    drawn = picked.select("order_id", (F.col("_idx") + 1).alias("_pos"))
    return _at_position(drawn, numbered, max(tasks, product_tasks)).select(
        "order_id",
        "product_id",
        uniform_int(seed, "quantity", 1, 5, "order_id", "product_id").cast("int").alias("quantity"),
    )


def _sentence(seed: int, key: str, words: int = 8) -> Column:
    """A sentence of ``words`` words, capitalised, ending in '.'."""
    picks = F.transform(
        F.sequence(F.lit(1), F.lit(words)),
        lambda i: F.element_at(
            F.array(*[F.lit(w) for w in WORDS]),
            (F.pmod(F.xxhash64(F.lit(str(seed)), F.lit("sentence"), F.col(key), i), F.lit(len(WORDS))) + 1).cast("int"),
        ),
    )
    text = F.array_join(picks, " ")
    return F.concat(F.upper(F.substring(text, 1, 1)), F.substr(text, F.lit(2)), F.lit("."))


def generate_reviews(
    customers: DataFrame,
    products: DataFrame,
    stored: DataFrame,
    n: int,
    seed: int = 42,
    as_of: datetime | None = None,
) -> DataFrame:
    """``n`` reviews by existing customers of existing products (not necessarily bought)."""
    _check_count(n, "n")
    _require_rows(customers, "customers", "generating reviews")
    _require_rows(products, "products", "generating reviews")
    as_of = as_of or datetime.now().replace(microsecond=0)
    rows = _new_keys(customers.sparkSession, stored, "review_id", n)
    rows = _draw_parent(rows, n, customers, "customer_id", seed, "review_customer", "review_id")
    rows = _draw_parent(rows, n, products, "product_id", seed, "review_product", "review_id")
    comment = F.concat(
        F.lit("This product is "),
        choice(seed, "adjective", REVIEW_ADJECTIVES, "review_id"),
        F.lit(". "),
        _sentence(seed, "review_id"),
    )
    return rows.select(
        "review_id",
        "customer_id",
        "product_id",
        uniform_int(seed, "rating", 1, 5, "review_id").cast("int").alias("rating"),
        comment.alias("comment"),
        _instant_before(as_of, 365, seed, "review_date", "review_id").alias("review_date"),
    )


def shipment_rows(eligible: DataFrame, seed: int) -> DataFrame:
    """Shipment columns for rows of ``order_id, order_date, status``.

    Ships 1-3 whole days after the order and arrives 1-7 days after that
    (possibly in the future); both dates are NULL when the order date is.
    """
    shipped = F.timestamp_add("DAY", uniform_int(seed, "ship_days", 1, 3, "order_id"), F.col("order_date"))
    delivered = F.timestamp_add(
        "DAY", uniform_int(seed, "delivery_days", 1, 7, "order_id"), F.col("_shipped")
    )
    state = F.when(F.lower("status") == "delivered", F.lit("delivered")).otherwise(F.lit("in_transit"))
    return eligible.withColumn("_shipped", shipped).select(
        "order_id",
        F.col("_shipped").alias("shipped_date"),
        delivered.alias("delivery_date"),
        choice(seed, "carrier", CARRIERS, "order_id").alias("shipping_method"),
        state.alias("status"),
    )


def generate_shipments(orders: DataFrame, n: int = 0, seed: int = 42) -> DataFrame:
    """A shipment per order row whose lower-cased status is shipped or delivered.

    ``n > 0`` keeps the ``n`` rows with the lowest order_id (ranked with
    :func:`with_position`, not collected); ``0`` keeps all.  No key is assigned.
    """
    if n < 0:
        raise ValueError(f"n must be >= 0, got {n}")
    _require_rows(orders, "orders", "generating shipments")
    eligible = orders.select("order_id", "order_date", "status").where(
        F.lower("status").isin(*SHIPPED_STATUSES)
    )
    if n > 0:
        order = [F.asc("order_id"), F.asc("order_date"), F.asc("status")]
        eligible = with_position(eligible, order, name="_r").where(F.col("_r") <= n).drop("_r")
    return shipment_rows(eligible, seed)
