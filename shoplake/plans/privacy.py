"""Copies of the shop tables that don't reveal who the customers are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.schema import TABLES
from shoplake.sources.store import ShopStore

_BLOCK = 64
#: Columns that name people, or may.
PERSONAL = {"customers": ("first_name", "last_name", "email"), "reviews": ("comment",)}


def keyed_hash(text: Column, secret: str) -> Column:
    """HMAC-SHA256 of ``text`` as lowercase hex; NULL stays NULL.

    Without the secret a value can't be found by hashing all candidates.
    """
    key = secret.encode()
    if len(key) > _BLOCK:
        raise ValueError(f"a secret has at most {_BLOCK} bytes")
    key = key.ljust(_BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))), 256)


def pseudonymise_shop(store: ShopStore, secret: str, out: str) -> DataFrame:
    """Write all six tables under ``out`` with ``customer_ref`` instead of ``customer_id``.

    The same customer gets the same reference in every table and every run with this
    secret, customers missing from the customer table too.  Names, emails and review
    comments are left out; all other values and rows stay as stored.  Returns the
    copied orders.  The secret is not written.
    """
    if not secret:
        raise ValueError("a secret is needed, or anybody could work out the customers")
    for name, table in TABLES.items():
        columns = [
            keyed_hash(F.col(c).cast("string"), secret).alias("customer_ref") if c == "customer_id" else F.col(c)
            for c in table.columns if c not in PERSONAL.get(name, ())
        ]
        store.read(name).select(*columns).write.parquet(f"{out}/{table.file_name}.parquet")
    return store.spark.read.parquet(f"{out}/{TABLES['orders'].file_name}.parquet")
