"""Declared constraints of the shop tables as set-based Spark checks.

Parquet tables accept any row, so NOT NULL, keys, uniqueness, references,
CHECK rules and type limits are verified by jobs.  Every check returns
violations in one shape, ``table_name, rule, key, n_rows``: the key of the
offending rows as text and how many stored rows carry it.

Each check scans a table once and aggregates by key before comparing with
other tables (a reference check joins distinct child values, not child rows),
so hot keys are collapsed by the partial aggregation before any join.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, StringType, LongType

from shoplake.functions.columns import key_text
from shoplake.functions.ordering import with_position
from shoplake.functions.spread import spread, tasks_for
from shoplake.schema import AS_OF, PRICE_PRECISION, PRICE_SCALE, REFERENCES, TABLES

Tables = Mapping[str, DataFrame]

VIOLATIONS = StructType(
    [
        StructField("table_name", StringType()),
        StructField("rule", StringType()),
        StructField("key", StringType()),
        StructField("n_rows", LongType()),
    ]
)


def _empty(t: Tables) -> DataFrame:
    spark = next(iter(t.values())).sparkSession
    return spark.createDataFrame([], VIOLATIONS)


def _union(frames: list[DataFrame], t: Tables) -> DataFrame:
    return reduce(DataFrame.unionByName, frames) if frames else _empty(t)


def _row_key(table: str) -> Column:
    return key_text(*TABLES[table].key)


Rules = list[tuple[str, Column]]


def _not_null_rules(table: str) -> Rules:
    return [(f"not_null:{c}", F.col(c).isNull()) for c in TABLES[table].not_null]


def _range_rules(table: str) -> Rules:
    return {
        "order_items": [("check:quantity", F.col("quantity") <= 0)],
        "reviews": [("check:rating", ~F.col("rating").between(1, 5))],
    }.get(table, [])


def _type_rules(table: str) -> Rules:
    rules = [
        (f"length:{c}", F.char_length(F.rtrim(F.col(c))) > n)
        for c, n in TABLES[table].max_length.items()
    ]
    if table == "products":
        rules.append(("decimal:price", ~price_fits(F.col("price"))))
    return rules


def row_rules(table: str) -> Rules:
    """(rule, failing predicate) of every rule that a row breaks by itself."""
    return [*_not_null_rules(table), *_range_rules(table), *_type_rules(table)]


def failed_rules(rules: Rules) -> Column:
    """The names of the rules that a row breaks."""
    return F.array_compact(F.array(*[F.when(fails, F.lit(rule)) for rule, fails in rules]))


def _check_rows(t: Tables, rules_of: Callable[[str], Rules]) -> DataFrame:
    """Violations of the given rules in all tables, with one scan per table."""
    return _union([_flagged(t[n], n, rules_of(n)) for n in TABLES if n in t and rules_of(n)], t)


def _flagged(df: DataFrame, table: str, rules: Rules) -> DataFrame:
    """Count rows per (rule, key).

    All rules of a table are evaluated in one scan: each row carries the array
    of rules it fails, which is exploded and aggregated.
    """
    return (
        df.select(_row_key(table).alias("key"), failed_rules(rules).alias("_rules"))
        .where(F.size("_rules") > 0)
        .select("key", F.explode("_rules").alias("rule"))
        .groupBy("rule", "key")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(table).alias("table_name"), "rule", "key", "n_rows")
    )


def check_not_null(t: Tables) -> DataFrame:
    """Rows with NULL in a column declared NOT NULL (serial keys included)."""
    return _check_rows(t, _not_null_rules)


def check_primary_keys(t: Tables) -> DataFrame:
    """Key values (NULL-free) held by two or more rows of a table."""
    frames = []
    for name, table in TABLES.items():
        if name not in t:
            continue
        key = list(table.key)
        present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])
        # Hardly two rows share a key, and those that do go to one task by its first column.
        rows = spread(t[name].select(*key).where(present), tasks_for(t[name]), key[0])
        frames.append(
            rows.groupBy(*key)
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") > 1)
            .select(
                F.lit(name).alias("table_name"),
                F.lit("primary_key").alias("rule"),
                key_text(*key).alias("key"),
                "n_rows",
            )
        )
    return _union(frames, t)


def check_unique_email(t: Tables) -> DataFrame:
    """Email values (exact, case and blanks significant) stored on two or more rows."""
    emails = t["customers"].select("email").where(F.col("email").isNotNull())
    return (
        spread(emails, tasks_for(t["customers"]), "email")
        .groupBy("email")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
        .select(
            F.lit("customers").alias("table_name"),
            F.lit("unique:email").alias("rule"),
            F.col("email").alias("key"),
            "n_rows",
        )
    )


def check_foreign_keys(t: Tables) -> DataFrame:
    """Reference values with no parent row, per reference, with their child row count."""
    frames = []
    for ref in REFERENCES:
        if ref.table not in t or ref.parent not in t:
            continue
        tasks = max(tasks_for(t[ref.table]), tasks_for(t[ref.parent]))
        child = t[ref.table].select(F.col(ref.column).alias("_ref")).where(F.col("_ref").isNotNull())
        if ref.parent == "orders":  # few rows name one order, but many one customer or product
            child = spread(child, tasks, "_ref")
        child = child.groupBy("_ref").agg(F.count(F.lit(1)).alias("n_rows"))
        parent = spread(t[ref.parent].select(F.col(ref.parent_column).alias("_ref")), tasks, "_ref")
        frames.append(
            child.join(parent, "_ref", "left_anti").select(
                F.lit(ref.table).alias("table_name"),
                F.lit(f"fk:{ref.column}->{ref.parent}").alias("rule"),
                F.col("_ref").cast("string").alias("key"),
                "n_rows",
            )
        )
    return _union(frames, t)


def check_ranges(t: Tables) -> DataFrame:
    """Quantities that are not positive and ratings outside 1..5 (NULL passes)."""
    return _check_rows(t, _range_rules)


def price_fits(c: Column) -> Column:
    """Whether a number fits DECIMAL(10,2): at most 8 integer digits and 2 decimals."""
    limit = F.lit(10 ** (PRICE_PRECISION - PRICE_SCALE)).cast("decimal(38,0)")
    exact = c.cast("decimal(38,10)")
    return (F.abs(exact) < limit) & (exact == F.round(exact, PRICE_SCALE))


def check_types(t: Tables) -> DataFrame:
    """Text over its declared length (trailing spaces ignored) and prices not fitting DECIMAL(10,2)."""
    return _check_rows(t, _type_rules)


def all_violations(t: Tables) -> DataFrame:
    """Every violation of every declared rule, in one report."""
    return reduce(
        DataFrame.unionByName,
        [
            _check_rows(t, row_rules),
            check_primary_keys(t),
            check_unique_email(t),
            check_foreign_keys(t),
        ],
    )


# ---------------------------------------------------------------------------
# Preparing rows to append


def apply_defaults(df: DataFrame, table: str, as_of: datetime) -> DataFrame:
    """Add the columns a sender omitted, filled with their declared defaults.

    Columns present in ``df`` are kept unchanged, explicit NULLs included; a
    missing column without a default is added as a typed NULL.  The serial key
    is left to :func:`assign_ids`.
    """
    spec = TABLES[table]
    out = df
    for f in spec.schema.fields:
        if f.name in df.columns or f.name == spec.serial:
            continue
        default = spec.defaults.get(f.name)
        if default == AS_OF:
            value = F.lit(as_of).cast(f.dataType)
        elif default is not None:
            value = F.lit(default).cast(f.dataType)
        else:
            value = F.lit(None).cast(f.dataType)
        out = out.withColumn(f.name, value)
    return out


def max_key(df: DataFrame, column: str) -> DataFrame:
    """One row holding the largest stored value of ``column`` (0 when empty) as ``_max``."""
    return df.agg(F.coalesce(F.max(column), F.lit(0)).cast("bigint").alias("_max"))


def assign_ids(df: DataFrame, stored: DataFrame, column: str, order: list[Column]) -> DataFrame:
    """Give every row of ``df`` a serial ``column`` continuing after ``stored``'s largest.

    Row ``r`` (1-based, in ``order``) gets ``max + r``: distinct, contiguous and
    independent of how the data is split.  ``order`` must be total.
    """
    numbered = with_position(df, order, name="_r")
    base = max_key(stored, column).scalar()
    return numbered.withColumn(column, base + F.col("_r")).drop("_r")


# ---------------------------------------------------------------------------
# The same rules as SQL over the stored ``shop_<table>`` tables, built from the
# declaration above; each statement returns ``table_name, rule, key, n_rows``.


def _sql_key(table: str) -> str:
    return " || ',' || ".join(f"CAST({c} AS VARCHAR)" for c in TABLES[table].key)


def _sql_report(selects: list[str]) -> str:
    body = "\nUNION ALL ".join(selects)
    return f"SELECT table_name, rule, key, COUNT(*) AS n_rows FROM (\n{body}\n) GROUP BY table_name, rule, key\n"


CHECK_NOT_NULL_SQL = _sql_report(
    [
        f"SELECT '{name}' AS table_name, 'not_null:{c}' AS rule, {_sql_key(name)} AS key "
        f"FROM shop_{name} WHERE {c} IS NULL"
        for name, spec in TABLES.items()
        for c in spec.not_null
    ]
)

CHECK_PRIMARY_KEYS_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS table_name, 'primary_key' AS rule, {_sql_key(name)} AS key, COUNT(*) AS n_rows "
    f"FROM shop_{name} WHERE {' AND '.join(f'{c} IS NOT NULL' for c in spec.key)} "
    f"GROUP BY {', '.join(spec.key)} HAVING COUNT(*) > 1"
    for name, spec in TABLES.items()
)

CHECK_UNIQUE_EMAIL_SQL = """
SELECT 'customers' AS table_name, 'unique:email' AS rule, email AS key, COUNT(*) AS n_rows
FROM shop_customers WHERE email IS NOT NULL GROUP BY email HAVING COUNT(*) > 1
"""

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL ".join(
    f"SELECT '{r.table}' AS table_name, 'fk:{r.column}->{r.parent}' AS rule, "
    f"CAST(c.{r.column} AS VARCHAR) AS key, COUNT(*) AS n_rows FROM shop_{r.table} c "
    f"WHERE c.{r.column} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM shop_{r.parent} p WHERE p.{r.parent_column} = c.{r.column}) GROUP BY c.{r.column}"
    for r in REFERENCES
)

CHECK_RANGES_SQL = _sql_report(
    [
        f"SELECT 'order_items' AS table_name, 'check:quantity' AS rule, {_sql_key('order_items')} AS key "
        "FROM shop_order_items WHERE quantity <= 0",
        f"SELECT 'reviews', 'check:rating', {_sql_key('reviews')} FROM shop_reviews "
        "WHERE NOT (rating BETWEEN 1 AND 5)",
    ]
)

CHECK_TYPES_SQL = _sql_report(
    [
        f"SELECT '{name}' AS table_name, 'length:{c}' AS rule, {_sql_key(name)} AS key "
        f"FROM shop_{name} WHERE length(rtrim({c})) > {n}"
        for name, spec in TABLES.items()
        for c, n in spec.max_length.items()
    ]
    + [
        f"SELECT 'products', 'decimal:price', {_sql_key('products')} FROM shop_products "
        "WHERE NOT (abs(CAST(price AS DECIMAL(38,10))) < 100000000 AND price = round(price, 2))"
    ]
)

VALIDATE_SHOP_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM ({q})"
    for q in (
        CHECK_NOT_NULL_SQL,
        CHECK_PRIMARY_KEYS_SQL,
        CHECK_UNIQUE_EMAIL_SQL,
        CHECK_FOREIGN_KEYS_SQL,
        CHECK_RANGES_SQL,
        CHECK_TYPES_SQL,
    )
)

ASSIGN_IDS_SQL = """
SELECT batch_id, line_no, received_at,
       (SELECT COALESCE(MAX(order_id), 0) FROM shop_orders)
         + ROW_NUMBER() OVER (ORDER BY batch_id, line_no, received_at) AS order_id
FROM shop_order_inbox
"""
