"""Column expressions shared by the shop queries.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECONDS_PER_DAY = 86400e6


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(ts: str | Column) -> Column:
    """First instant of the calendar month of a zoneless timestamp, still zoneless.

    ``date_trunc`` would turn a zoneless timestamp into a session-zone one, so
    the month is taken on the date and cast back.
    """
    return F.trunc(col(ts).cast("date"), "month").cast("timestamp_ntz")


def clean_text(c: str | Column) -> Column:
    """Text with surrounding white space removed and letters lower-cased."""
    return F.lower(F.regexp_replace(col(c), r"^\s+|\s+$", ""))


def customer_name(first: str = "first_name", last: str = "last_name") -> Column:
    """``first last`` as stored; NULL when either part is NULL."""
    return F.concat(F.col(first), F.lit(" "), F.col(last))


def days_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in days as a double, to the microsecond."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end)) / F.lit(MICROSECONDS_PER_DAY)


def key_text(*cols: str) -> Column:
    """A key rendered as text, parts joined by ','; NULL if any part is NULL."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(","))
        parts.append(F.col(c).cast("string"))
    return parts[0] if len(parts) == 1 else F.concat(*parts)


def share(part: str | Column, whole: str | Column) -> Column:
    """``part / whole`` as a double; NULL when the whole is NULL or zero."""
    return F.try_divide(col(part).cast("double"), col(whole).cast("double"))
