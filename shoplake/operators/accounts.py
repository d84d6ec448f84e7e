"""Customer accounts that probably belong to one person."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.columns import clean_text
from shoplake.functions.groups import linked_groups
from shoplake.session import scratch_path

Tables = Mapping[str, DataFrame]


def _spellings(name: str) -> Column:
    """Keys under which texts that differ by at most one character meet.

    ``one``: the text without its i-th character, with i and its length; texts that
    share one differ by a replaced character at most.  ``cut``: the same without
    the position, which equals a ``whole`` text that lacks just that character.
    """
    text = F.col(name)
    at = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    without = lambda i: F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1))
    key = lambda kind, *parts: F.struct(F.lit(kind).alias("kind"), F.concat_ws(":", *parts).alias("value"))
    return F.concat(
        F.array(key("whole", text)),
        F.transform(at, lambda i: key("cut", without(i))),
        F.transform(at, lambda i: key("one", i.cast("string"), F.length(text).cast("string"), without(i))),
    )


def unify_customer_accounts(t: Tables) -> DataFrame:
    """``customer_id, person_id, n_accounts``: accounts of one person under its lowest id.

    Accounts belong together if their names are equal and their emails' local parts
    differ by at most one inserted, deleted or replaced character, or if a chain of
    such accounts joins them.  Letter case and surrounding blanks don't matter; an
    account without a first name, last name or email stays alone.

    Accounts meet under spellings with one character left out, and each is linked
    to one member of such a group instead of to all, so a name that thousands share
    makes no more links than accounts.
    """
    accounts = t["customers"].groupBy("customer_id").agg(
        *(F.any_value(c).alias(c) for c in ("first_name", "last_name", "email")))
    known = accounts.select(
        "customer_id", clean_text("first_name").alias("first"), clean_text("last_name").alias("last"),
        F.regexp_replace(clean_text("email"), r"@[^@]*\z", "").alias("local"),
    ).dropna()
    people = known.groupBy("first", "last", "local").agg(F.min("customer_id").alias("a"))
    path = scratch_path(t["customers"].sparkSession, "people")
    people.write.parquet(path)
    people = t["customers"].sparkSession.read.parquet(path)
    # Most names have one email only, which needs no comparing.
    shared = people.groupBy("first", "last").agg(F.count(F.lit(1)).alias("n"), F.min("a").alias("name"))
    shared = shared.where(F.col("n") > 1).select("first", "last", "name")
    met = people.join(shared, ["first", "last"]).select(
        "name", "a", F.explode(_spellings("local")).alias("key")).select("name", "a", "key.*")
    replaced = met.where(F.col("kind") == "one").groupBy("name", "value").agg(
        F.min("a").alias("b"), F.collect_set("a").alias("all")).where(F.size("all") > 1)
    whole = met.where(F.col("kind") == "whole").select("name", "value", F.col("a").alias("b"))
    longer = met.where(F.col("kind") == "cut").join(whole, ["name", "value"]).select("a", "b")
    links = replaced.select(F.explode("all").alias("a"), "b").unionByName(longer).where("a != b")
    groups = linked_groups(links).select(F.col("node").alias("a"), F.col("group").alias("person"))
    persons = (
        known.join(people, ["first", "last", "local"]).join(groups, "a", "left")
        .select("customer_id", F.coalesce("person", "a").alias("person_id"))
    )
    out = accounts.select("customer_id").join(persons, "customer_id", "left").withColumn(
        "person_id", F.coalesce("person_id", "customer_id"))
    sizes = out.groupBy("person_id").agg(F.count(F.lit(1)).alias("n_accounts"))
    return out.join(sizes, "person_id").select("customer_id", "person_id", "n_accounts")
