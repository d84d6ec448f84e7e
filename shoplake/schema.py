"""Declared schema of the shop: six tables, their keys, constraints and defaults.

The shop's relational model is kept here as plain data so that loaders, checks,
generators and writers all read the same declaration.  Spark's Parquet tables do
not enforce NOT NULL, keys, CHECK rules or VARCHAR limits, so each rule is turned
into a set-based job in :mod:`shoplake.operators.quality`.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql.types import (
    ArrayType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(10, 2)

CUSTOMERS = StructType(
    [
        StructField("customer_id", LongType()),
        StructField("first_name", StringType()),
        StructField("last_name", StringType()),
        StructField("email", StringType()),
        StructField("created_at", TimestampNTZType()),
    ]
)

PRODUCTS = StructType(
    [
        StructField("product_id", LongType()),
        StructField("name", StringType()),
        StructField("category", StringType()),
        StructField("price", MONEY),
        StructField("created_at", TimestampNTZType()),
    ]
)

ORDERS = StructType(
    [
        StructField("order_id", LongType()),
        StructField("customer_id", LongType()),
        StructField("order_date", TimestampNTZType()),
        StructField("status", StringType()),
    ]
)

ORDER_ITEMS = StructType(
    [
        StructField("order_id", LongType()),
        StructField("product_id", LongType()),
        StructField("quantity", IntegerType()),
    ]
)

REVIEWS = StructType(
    [
        StructField("review_id", LongType()),
        StructField("customer_id", LongType()),
        StructField("product_id", LongType()),
        StructField("rating", IntegerType()),
        StructField("comment", StringType()),
        StructField("review_date", TimestampNTZType()),
    ]
)

SHIPMENTS = StructType(
    [
        StructField("shipment_id", LongType()),
        StructField("order_id", LongType()),
        StructField("shipped_date", TimestampNTZType()),
        StructField("delivery_date", TimestampNTZType()),
        StructField("shipping_method", StringType()),
        StructField("status", StringType()),
    ]
)

PRICE_HISTORY = StructType(
    [
        StructField("price_id", LongType()),
        StructField("product_id", LongType()),
        StructField("price", MONEY),
        StructField("valid_from", TimestampNTZType()),
    ]
)

INBOX_LINE = StructType(
    [StructField("product_id", LongType()), StructField("quantity", IntegerType())]
)

ORDER_INBOX = StructType(
    [
        StructField("batch_id", LongType()),
        StructField("line_no", IntegerType()),
        StructField("customer_id", LongType()),
        StructField("order_date", TimestampNTZType()),
        StructField("status", StringType()),
        StructField("received_at", TimestampNTZType()),
        StructField("lines", ArrayType(INBOX_LINE)),
    ]
)


@dataclass(frozen=True)
class Reference:
    """A foreign key: ``table.column`` must name an existing ``parent.parent_column``."""

    table: str
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class Table:
    """One shop table: its schema and the rules declared on it."""

    name: str
    schema: StructType
    key: tuple[str, ...]
    serial: str | None = None
    not_null: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)
    defaults: dict[str, object] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def file_name(self) -> str:
        """Name under which the table is stored in a shop folder."""
        return f"shop_{self.name}"


# Reporting time used when a job is not given ``as_of``: the day after the last
# order date the shop's history covers, so reports are reproducible.
REPORT_AS_OF = datetime(2025, 1, 1)

# Sentinel for defaults that take the job's ``as_of`` time.
AS_OF = "as_of"

TABLES: dict[str, Table] = {
    "customers": Table(
        "customers",
        CUSTOMERS,
        key=("customer_id",),
        serial="customer_id",
        not_null=("customer_id", "first_name", "last_name", "email"),
        max_length={"first_name": 50, "last_name": 50, "email": 100},
        defaults={"created_at": AS_OF},
    ),
    "products": Table(
        "products",
        PRODUCTS,
        key=("product_id",),
        serial="product_id",
        not_null=("product_id", "name", "price"),
        max_length={"name": 100, "category": 50},
        defaults={"created_at": AS_OF},
    ),
    "orders": Table(
        "orders",
        ORDERS,
        key=("order_id",),
        serial="order_id",
        not_null=("order_id", "customer_id"),
        max_length={"status": 20},
        defaults={"order_date": AS_OF, "status": "pending"},
    ),
    "order_items": Table(
        "order_items",
        ORDER_ITEMS,
        key=("order_id", "product_id"),
        not_null=("order_id", "product_id", "quantity"),
    ),
    "reviews": Table(
        "reviews",
        REVIEWS,
        key=("review_id",),
        serial="review_id",
        not_null=("review_id", "customer_id", "product_id"),
        defaults={"review_date": AS_OF},
    ),
    "shipments": Table(
        "shipments",
        SHIPMENTS,
        key=("shipment_id",),
        serial="shipment_id",
        not_null=("shipment_id", "order_id"),
        max_length={"shipping_method": 50, "status": 20},
        defaults={"status": "in_transit"},
    ),
}

# The six tables in the order reports list them; parents come before children,
# which is also the order in which appends are written.
TABLE_NAMES: tuple[str, ...] = tuple(TABLES)

INBOX = Table("order_inbox", ORDER_INBOX, key=("batch_id", "line_no", "received_at"))

PRICES = Table("price_history", PRICE_HISTORY, key=("price_id",), serial="price_id")

# Tables beside the six, read by the jobs that need them.
SIDE_TABLES: dict[str, Table] = {t.name: t for t in (INBOX, PRICES)}

REFERENCES: tuple[Reference, ...] = (
    Reference("orders", "customer_id", "customers", "customer_id"),
    Reference("order_items", "order_id", "orders", "order_id"),
    Reference("order_items", "product_id", "products", "product_id"),
    Reference("reviews", "customer_id", "customers", "customer_id"),
    Reference("reviews", "product_id", "products", "product_id"),
    Reference("shipments", "order_id", "orders", "order_id"),
)

# Precision and scale of the declared price column, DECIMAL(10,2).
PRICE_PRECISION, PRICE_SCALE = 10, 2

# Shop vocabularies.  Category and its inclusive price band in whole currency units.
CATEGORY_BANDS: tuple[tuple[str, int, int], ...] = (
    ("Electronics", 50, 2000),
    ("Home", 10, 500),
    ("Clothing", 5, 150),
    ("Books", 5, 50),
    ("Toys", 5, 100),
    ("Sports", 10, 300),
    ("Beauty", 5, 100),
)

# Order statuses, in the order the order flow passes through them.
ORDER_STATUSES: tuple[str, ...] = (
    "pending",
    "processing",
    "shipped",
    "delivered",
    "cancelled",
    "returned",
)

# Order statuses that mean the parcel has left the warehouse.
SHIPPED_STATUSES: tuple[str, ...] = ("shipped", "delivered")

# Carriers a generated shipment is sent with.
CARRIERS: tuple[str, ...] = ("UPS", "FedEx", "USPS", "DHL")

# Shipment states.
SHIPMENT_STATUSES: tuple[str, ...] = ("in_transit", "delivered")

# Adjectives of generated review comments ("This product is <adjective>.").
REVIEW_ADJECTIVES: tuple[str, ...] = (
    "great",
    "terrible",
    "excellent",
    "poor",
    "decent",
    "fantastic",
    "awful",
    "amazing",
)
