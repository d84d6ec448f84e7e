"""Product and review reports.

Lines and reviews are aggregated per product_id before product names are
attached, so a bestseller on a tenth of all lines is reduced by the partial
aggregation on each map task and never reaches one join task in full.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.columns import clean_text, days_between, month_start, share
from shoplake.functions.ordering import top_k_per_group
from shoplake.functions.spread import spread, tasks_for
from shoplake.operators.sales import matched_lines
from shoplake.schema import CATEGORY_BANDS, MONEY
from shoplake.session import scratch_path

Tables = Mapping[str, DataFrame]


def product_units(t: Tables) -> DataFrame:
    """``product_id, name, category, total_units_sold`` for products with lines.

    Orders are not read: a line counts whether or not its order exists.
    """
    units = t["order_items"].groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("total_units_sold")
    )
    return units.join(t["products"].select("product_id", "name", "category"), "product_id")


def best_selling_products(t: Tables, k: int = 10) -> DataFrame:
    """The ``k`` products with most units sold (NULL units first, ties by id)."""
    return (
        product_units(t)
        .select("product_id", "name", "total_units_sold")
        .orderBy(F.desc_nulls_first("total_units_sold"), F.asc("product_id"))
        .limit(k)
    )


def top_products_per_category(t: Tables, k: int = 3) -> DataFrame:
    """The ``k`` best-selling products of each category (NULL units rank last)."""
    ranked = top_k_per_group(
        product_units(t),
        ["category"],
        [F.desc_nulls_last("total_units_sold"), F.asc("product_id")],
        k,
    )
    return ranked.select(
        "category", F.col("rank").cast("int").alias("rank"), "product_id", "name", "total_units_sold"
    )


def product_ratings(t: Tables) -> DataFrame:
    """Mean rating and review count per reviewed product, best first, NULL first."""
    per_product = t["reviews"].groupBy("product_id").agg(
        F.avg("rating").cast("double").alias("avg_rating"),
        F.count(F.lit(1)).alias("review_count"),
    )
    return (
        per_product.join(t["products"].select("product_id", "name"), "product_id")
        .select("product_id", "name", "avg_rating", "review_count")
        .orderBy(F.desc_nulls_first("avg_rating"), F.asc("product_id"))
    )


# Products per block when a large basket is split for pairing.
BASKET_BLOCK = 64


def co_purchased_pairs(t: Tables, min_orders: int = 2, block: int = BASKET_BLOCK) -> DataFrame:
    """Pairs of different products in the same order, with their number of orders.

    Each order's lines are made distinct first.  An order with more than
    ``block`` distinct products is split into ``ceil(size / block)`` blocks by
    a hash of the product, and the pairs are produced per (order, block,
    block) key: product a of block i meets product b of block j for i <= j
    only, so each pair of the order is produced once and no task handles more
    than ``block * block`` pairs of one order, however large the basket.
    Orders of up to ``block`` products use a single key, as a plain self-join.
    """
    basket = t["order_items"].select("order_id", "product_id").distinct()
    sizes = basket.groupBy("order_id").agg(F.count(F.lit(1)).alias("_size"))
    sized = basket.join(sizes, "order_id").select(
        "order_id",
        "product_id",
        F.ceil(F.col("_size") / F.lit(block)).cast("int").alias("_blocks"),
    ).withColumn("_blk", F.pmod(F.xxhash64("product_id"), F.col("_blocks")).cast("int"))
    left = sized.select(
        "order_id",
        F.col("product_id").alias("product_a"),
        F.col("_blk").alias("_b1"),
        F.explode(F.sequence(F.col("_blk"), F.col("_blocks") - 1)).alias("_b2"),
    )
    right = sized.select(
        "order_id",
        F.col("product_id").alias("product_b"),
        F.explode(F.sequence(F.lit(0), F.col("_blk"))).alias("_b1"),
        F.col("_blk").alias("_b2"),
    )
    same_block = (F.col("_b1") == F.col("_b2")) & (F.col("product_a") < F.col("product_b"))
    pairs = left.join(right, ["order_id", "_b1", "_b2"]).where(same_block | (F.col("_b1") < F.col("_b2")))
    return (
        pairs.select(
            F.least("product_a", "product_b").alias("product_a"),
            F.greatest("product_a", "product_b").alias("product_b"),
        )
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("n_orders"))
        .where(F.col("n_orders") >= min_orders)
    )


CO_PURCHASED_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM shop_order_items)
SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS n_orders
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
GROUP BY 1, 2 HAVING COUNT(*) >= 2
"""


def category_bands(spark) -> DataFrame:
    """The shop's price band per category, keyed by the lower-cased category."""
    rows = [(c.lower(), lo, hi) for c, lo, hi in CATEGORY_BANDS]
    return spark.createDataFrame(rows, "band_key string, lo int, hi int").select(
        "band_key",
        F.col("lo").cast(MONEY).alias("band_min"),
        F.col("hi").cast(MONEY).alias("band_max"),
    )


def price_band_violations(t: Tables) -> DataFrame:
    """Products priced outside their category's band (category matched loosely).

    The band table has one row per category of the shop, so it is broadcast.
    """
    products = t["products"]
    bands = F.broadcast(category_bands(products.sparkSession))
    return (
        products.withColumn("band_key", clean_text("category"))
        .join(bands, "band_key")
        .where((F.col("price") < F.col("band_min")) | (F.col("price") > F.col("band_max")))
        .select("product_id", "category", "price", "band_min", "band_max")
    )


PRICE_BAND_VIOLATIONS_SQL = r"""
WITH b(band_key, band_min, band_max) AS (VALUES
  ('electronics', 50, 2000), ('home', 10, 500), ('clothing', 5, 150), ('books', 5, 50),
  ('toys', 5, 100), ('sports', 10, 300), ('beauty', 5, 100))
SELECT p.product_id, p.category, p.price,
       CAST(b.band_min AS DECIMAL(10,2)) AS band_min, CAST(b.band_max AS DECIMAL(10,2)) AS band_max
FROM shop_products p
JOIN b ON lower(regexp_replace(p.category, '^\s+|\s+$', '', 'g')) = b.band_key
WHERE p.price < b.band_min OR p.price > b.band_max
"""


def products_never_sold(t: Tables) -> DataFrame:
    """Catalog products on no order line at all."""
    sold = t["order_items"].select("product_id").distinct()
    return t["products"].join(sold, "product_id", "left_anti").select(
        "product_id", "name", "category"
    )


PRODUCTS_NEVER_SOLD_SQL = """
SELECT product_id, name, category FROM shop_products p
WHERE NOT EXISTS (SELECT 1 FROM shop_order_items oi WHERE oi.product_id = p.product_id)
"""


def product_return_rate(t: Tables) -> DataFrame:
    """Share of each product's orders that were returned.

    An order is returned if any of its stored rows says so.
    """
    returned = t["orders"].groupBy("order_id").agg(
        F.max((clean_text("status") == "returned").cast("int")).alias("returned")
    )
    lines = t["order_items"].select("order_id", "product_id").distinct()
    return (
        lines.join(returned, "order_id")
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("n_orders"),
            F.sum(F.coalesce(F.col("returned"), F.lit(0))).cast("bigint").alias("n_returned"),
        )
        .select("product_id", "n_orders", "n_returned", share("n_returned", "n_orders").alias("return_rate"))
    )


PRODUCT_RETURN_RATE_SQL = r"""
WITH o AS (
  SELECT order_id,
         MAX(CASE WHEN lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'returned' THEN 1 ELSE 0 END) AS returned
  FROM shop_orders GROUP BY order_id
), l AS (SELECT DISTINCT order_id, product_id FROM shop_order_items)
SELECT l.product_id, COUNT(*) AS n_orders, CAST(SUM(o.returned) AS BIGINT) AS n_returned,
       CAST(SUM(o.returned) AS DOUBLE) / COUNT(*) AS return_rate
FROM l JOIN o ON l.order_id = o.order_id GROUP BY l.product_id
"""


def purchases(t: Tables) -> DataFrame:
    """Distinct (customer_id, product_id) pairs bought in any order."""
    owners = t["orders"].select("order_id", "customer_id").distinct()
    return (
        t["order_items"].select("order_id", "product_id")
        .join(owners, "order_id")
        .select("customer_id", "product_id")
        .distinct()
    )


def product_reorder_rate(t: Tables) -> DataFrame:
    """Share of each product's buyers who bought it in two or more orders."""
    tasks = tasks_for(t["order_items"])
    owners = spread(t["orders"].select("order_id", "customer_id"), tasks, "order_id").distinct()
    lines = spread(t["order_items"].select("order_id", "product_id"), tasks, "order_id").distinct()
    # Each pair of order and buyer is there once, so buyers with two orders show by
    # their smallest and largest id.
    bought = spread(lines.join(owners, "order_id"), tasks, "product_id", "customer_id")
    per_buyer = bought.groupBy("product_id", "customer_id").agg(
        F.when(F.min("order_id") < F.max("order_id"), 2).otherwise(1).alias("n"))
    return (
        per_buyer.groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("n_buyers"),
            F.count(F.when(F.col("n") >= 2, 1)).alias("n_repeat_buyers"),
        )
        .select(
            "product_id",
            "n_buyers",
            "n_repeat_buyers",
            share("n_repeat_buyers", "n_buyers").alias("reorder_rate"),
        )
    )


PRODUCT_REORDER_RATE_SQL = """
WITH b AS (
  SELECT oi.product_id, o.customer_id, COUNT(DISTINCT o.order_id) AS n
  FROM shop_order_items oi JOIN shop_orders o ON oi.order_id = o.order_id
  GROUP BY 1, 2
)
SELECT product_id, COUNT(*) AS n_buyers, COUNT(*) FILTER (WHERE n >= 2) AS n_repeat_buyers,
       CAST(COUNT(*) FILTER (WHERE n >= 2) AS DOUBLE) / COUNT(*) AS reorder_rate
FROM b GROUP BY product_id
"""


def rating_histogram(t: Tables) -> DataFrame:
    """Reviews per (product, rating as stored)."""
    return t["reviews"].groupBy("product_id", "rating").agg(
        F.count(F.lit(1)).alias("n_reviews")
    )


RATING_HISTOGRAM_SQL = """
SELECT product_id, rating, COUNT(*) AS n_reviews FROM shop_reviews GROUP BY 1, 2
"""

# Opening phrase of a generated review comment, capturing its adjective.
ADJECTIVE_PATTERN = r"^This product is (\p{L}+)\."


def comment_adjective_vs_rating(t: Tables) -> DataFrame:
    """Review count and mean rating per adjective of the comment's opening phrase."""
    word = F.regexp_extract(F.col("comment"), ADJECTIVE_PATTERN, 1)
    adjective = F.when(word != "", F.lower(word))
    return t["reviews"].groupBy(adjective.alias("adjective")).agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.avg("rating").cast("double").alias("avg_rating"),
    )


COMMENT_ADJECTIVE_VS_RATING_SQL = r"""
SELECT lower(NULLIF(regexp_extract(comment, '^This product is (\p{L}+)\.', 1), '')) AS adjective,
       COUNT(*) AS n_reviews, CAST(AVG(rating) AS DOUBLE) AS avg_rating
FROM shop_reviews GROUP BY 1
"""


def reviews_without_purchase(t: Tables) -> DataFrame:
    """Reviews by customers who never ordered the reviewed product."""
    return (
        t["reviews"]
        .join(purchases(t), ["customer_id", "product_id"], "left_anti")
        .select("review_id", "customer_id", "product_id", "rating")
    )


REVIEWS_WITHOUT_PURCHASE_SQL = """
SELECT r.review_id, r.customer_id, r.product_id, r.rating FROM shop_reviews r
WHERE NOT EXISTS (
  SELECT 1 FROM shop_orders o JOIN shop_order_items oi ON o.order_id = oi.order_id
  WHERE o.customer_id = r.customer_id AND oi.product_id = r.product_id)
"""


def verified_product_ratings(t: Tables) -> DataFrame:
    """Ratings counting only reviews by customers who bought the product."""
    verified = t["reviews"].join(purchases(t), ["customer_id", "product_id"], "left_semi")
    per_product = verified.groupBy("product_id").agg(
        F.avg("rating").cast("double").alias("avg_rating"),
        F.count(F.lit(1)).alias("n_reviews"),
    )
    return (
        per_product.join(t["products"].select("product_id", "name"), "product_id")
        .select("product_id", "name", "avg_rating", "n_reviews")
        .orderBy(F.desc_nulls_first("avg_rating"), F.asc("product_id"))
    )


VERIFIED_PRODUCT_RATINGS_SQL = """
WITH v AS (
  SELECT r.* FROM shop_reviews r
  WHERE EXISTS (
    SELECT 1 FROM shop_orders o JOIN shop_order_items oi ON o.order_id = oi.order_id
    WHERE o.customer_id = r.customer_id AND oi.product_id = r.product_id)
)
SELECT p.product_id, p.name, CAST(AVG(v.rating) AS DOUBLE) AS avg_rating, COUNT(*) AS n_reviews
FROM v JOIN shop_products p ON v.product_id = p.product_id
GROUP BY p.product_id, p.name
ORDER BY avg_rating DESC NULLS FIRST, p.product_id
"""


def basket_size_distribution(t: Tables) -> DataFrame:
    """Orders per number of distinct products on them (0 for orders without lines).

    ``share`` is the fraction of all distinct orders.  Lines of unknown orders
    are left out; unknown products count as products.
    """
    orders = t["orders"].select("order_id").distinct()
    sizes = t["order_items"].select("order_id", "product_id").distinct().groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_products")
    )
    per_order = orders.join(sizes, "order_id", "left").select(
        F.coalesce(F.col("n_products"), F.lit(0)).alias("n_products")
    )
    counts = per_order.groupBy("n_products").agg(F.count(F.lit(1)).alias("n_orders"))
    total = F.sum("n_orders").over(Window.partitionBy())
    return counts.select("n_products", "n_orders", share("n_orders", total).alias("share")).orderBy("n_products")


BASKET_SIZE_DISTRIBUTION_SQL = """
WITH o AS (SELECT DISTINCT order_id FROM shop_orders),
s AS (SELECT order_id, COUNT(DISTINCT product_id) AS n FROM shop_order_items GROUP BY order_id),
c AS (SELECT COALESCE(s.n, 0) AS n_products, COUNT(*) AS n_orders FROM o LEFT JOIN s ON o.order_id = s.order_id GROUP BY 1)
SELECT n_products, n_orders, CAST(n_orders AS DOUBLE) / SUM(n_orders) OVER () AS share FROM c ORDER BY n_products
"""


def review_rating_trend(t: Tables) -> DataFrame:
    """Reviews and mean rating per product category (as stored) and month of review.

    Reviews of unknown products drop out; NULL review dates form a NULL month.
    """
    per_product = t["reviews"].groupBy("product_id", month_start("review_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.count("rating").alias("rated"), F.sum("rating").alias("total")
    )
    return (
        per_product.join(t["products"].select("product_id", "category"), "product_id")
        .groupBy("category", "month")
        .agg(
            F.sum("n").alias("n_reviews"),
            (F.sum("total").cast("double") / F.sum("rated")).alias("avg_rating"),
        )
        .orderBy(F.asc_nulls_last("category"), F.asc_nulls_last("month"))
    )


REVIEW_RATING_TREND_SQL = """
SELECT p.category, date_trunc('month', r.review_date) AS month, COUNT(*) AS n_reviews,
       CAST(SUM(r.rating) AS DOUBLE) / COUNT(r.rating) AS avg_rating
FROM shop_reviews r JOIN shop_products p ON r.product_id = p.product_id
GROUP BY 1, 2
"""


def category_affinity(t: Tables) -> DataFrame:
    """For each pair of categories, the customers who bought in both, and the number expected.

    Categories are compared trimmed and in lower case.  Customers are reduced to
    the distinct sets of categories they bought in before pairs are formed, so
    the work after that does not grow with the customers.
    """
    catalog = t["products"].select("product_id", clean_text("category").alias("category"))
    bought = (
        t["order_items"].select("order_id", "product_id").join(catalog.dropna(), "product_id")
        .select("order_id", "category").distinct()
        .join(t["orders"].select("order_id", "customer_id"), "order_id")
        .groupBy("customer_id").agg(F.array_sort(F.collect_set("category")).alias("categories"))
    )
    sets = bought.groupBy("categories").agg(F.count(F.lit(1)).alias("n"))
    held = sets.select("categories", "n", F.explode("categories").alias("category_a"))
    buyers = held.groupBy("category_a").agg(F.sum("n").alias("n_a"))
    everyone = F.coalesce(sets.agg(F.sum("n")).scalar(), F.lit(0))
    both = (
        held.select("category_a", "n", F.explode("categories").alias("category_b"))
        .where("category_a < category_b")
        .groupBy("category_a", "category_b").agg(F.sum("n").alias("n_both"))
    )
    others = buyers.withColumnsRenamed({"category_a": "category_b", "n_a": "n_b"})
    pairs = buyers.join(others, F.col("category_a") < F.col("category_b"))
    return (
        pairs.join(both, ["category_a", "category_b"], "left")
        .withColumn("n_both", F.coalesce("n_both", F.lit(0)).cast("bigint"))
        .withColumn("n_expected", F.col("n_a").cast("double") * F.col("n_b") / everyone)
        .select("category_a", "category_b", "n_a", "n_b", "n_both", "n_expected",
                share("n_both", "n_expected").alias("lift"))
    )


# ---------------------------------------------------------------------------
# Baskets and reviews


def frequent_baskets(t: Tables, min_share: float = 0.001) -> DataFrame:
    """Sets of two or more products that at least ``min_share`` of all baskets hold.

    A basket is the different products on an order's lines.  Frequent sets of any
    size are grown from trees of shared basket beginnings, one per product and
    spread over the cluster, so no pairs of products are ever listed in full.
    """
    baskets = t["order_items"].groupBy("order_id").agg(F.collect_set("product_id").alias("items"))
    path = scratch_path(baskets.sparkSession, "baskets")
    baskets.select("items").write.parquet(path)
    baskets = baskets.sparkSession.read.parquet(path)
    n = baskets.count()
    if not n:
        return baskets.sparkSession.createDataFrame([], "products array<bigint>, n_orders bigint, share double")
    found = FPGrowth(itemsCol="items", minSupport=min_share).fit(baskets).freqItemsets
    return found.where(F.size("items") > 1).select(
        F.array_sort("items").alias("products"), F.col("freq").alias("n_orders"),
        (F.col("freq") / F.lit(n)).alias("share"),
    )


def review_after_purchase(t: Tables) -> DataFrame:
    """Dated reviews with the reviewer's latest order of the product up to that time.

    Reviews and purchases of a customer and product are sorted into one history and
    the last order is carried along, so a reseller's thousands of orders are passed
    once and never paired with reviews.  ``order_id`` and ``days_since_order`` are
    NULL where the product hadn't been bought yet.
    """
    who = ["customer_id", "product_id"]
    bought = matched_lines(t).where(F.col("order_date").isNotNull()).select(
        *who, F.col("order_date").alias("at"), F.struct("order_date", "order_id").alias("order")).distinct()
    reviews = t["reviews"].where(F.col("review_date").isNotNull()).select(
        *who, F.col("review_date").alias("at"), F.struct("review_id", "rating").alias("review"))
    history = bought.unionByName(reviews, allowMissingColumns=True)
    # At the same time an order comes before a review, and the higher order id last.
    until = Window.partitionBy(*who).orderBy("at", F.col("review").isNotNull(), "order.order_id").rowsBetween(
        Window.unboundedPreceding, 0)
    return (
        history.withColumn("order", F.last("order", ignorenulls=True).over(until))
        .where(F.col("review").isNotNull())
        .select(
            "review.review_id", *who, "review.rating", "order.order_id",
            days_between("order.order_date", "at").alias("days_since_order"),
        )
    )


REVIEW_AFTER_PURCHASE_SQL = """
SELECT r.review_id, r.customer_id, r.product_id, any_value(r.rating) AS rating,
       MAX(struct_pack(d := o.order_date, i := o.order_id)).i AS order_id,
       epoch_us(any_value(r.review_date) - MAX(o.order_date)) / 86400e6 AS days_since_order
FROM shop_reviews r LEFT JOIN (
  SELECT o.order_id, o.order_date, o.customer_id, oi.product_id
  FROM shop_orders o JOIN shop_order_items oi ON oi.order_id = o.order_id
) o ON o.customer_id = r.customer_id AND o.product_id = r.product_id AND o.order_date <= r.review_date
WHERE r.review_date IS NOT NULL GROUP BY 1, 2, 3
"""
