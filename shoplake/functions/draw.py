"""Reproducible random draws as column expressions.

``rand(seed)`` depends on how rows are split into partitions, so a generated
table would change with the cluster size.  A draw here is a hash of the seed,
a per-column tag and the row's key: the same parameters give the same rows on
any number of executors, and a re-run task recomputes exactly the same values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BITS = 2**53


def draw(seed: int, tag: str, *key: Column | str) -> Column:
    """A uniform non-negative 53-bit integer for (seed, tag, key)."""
    parts = [F.lit(str(seed)), F.lit(tag)] + [
        (F.col(k) if isinstance(k, str) else k).cast("string") for k in key
    ]
    h = F.xxhash64(F.concat_ws(":", *parts))
    return F.pmod(h, F.lit(_BITS))


def uniform_int(seed: int, tag: str, lo: int | Column, hi: int | Column, *key) -> Column:
    """An integer uniform in ``lo..hi`` (both inclusive)."""
    lo_c = lo if isinstance(lo, Column) else F.lit(lo)
    hi_c = hi if isinstance(hi, Column) else F.lit(hi)
    span = (hi_c - lo_c + F.lit(1)).cast("long")
    return (lo_c + F.pmod(draw(seed, tag, *key), span)).cast("long")


def uniform_real(seed: int, tag: str, *key) -> Column:
    """A double uniform in [0, 1)."""
    return draw(seed, tag, *key).cast("double") / F.lit(float(_BITS))


def choice(seed: int, tag: str, values: tuple[str, ...], *key) -> Column:
    """One of ``values``, uniformly."""
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (uniform_int(seed, tag, 0, len(values) - 1, *key) + 1).cast("int"))
