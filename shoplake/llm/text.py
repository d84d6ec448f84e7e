"""Words, hashes and character n-grams of whole text batches, with numpy.

The operators of this package read text columns as Arrow batches inside Spark
tasks.  These helpers work on the UTF-8 bytes of many documents at once, so
that no Python loop runs over words.  Hashes are the same on every machine.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 20

_BYTES = np.arange(256)
#: Words are runs of anything but ASCII white space.
NOT_SPACE = ~np.isin(_BYTES, [9, 10, 11, 12, 13, 32])
#: Words are runs of ASCII letters and digits and of all non-ASCII characters.
ALPHANUMERIC = (
    (_BYTES >= 128)
    | ((_BYTES >= 48) & (_BYTES <= 57))
    | ((_BYTES >= 65) & (_BYTES <= 90))
    | ((_BYTES >= 97) & (_BYTES <= 122))
)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: One random value per byte; upper-case ASCII letters share their lower-case value.
BYTE_VALUES = mix((_BYTES.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
BYTE_VALUES[65:91] = BYTE_VALUES[97:123]

_BASE = 0x5851F42D4C957F2D
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, 2 * len(_powers))
        steps = np.full(size, _BASE, np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps)
        steps[1:] = pow(_BASE, -1, 1 << 64)
        _inverses = np.cumprod(steps)
    return _powers, _inverses


class SpanHasher:
    """Hashes of byte ranges of ``data``, ignoring ASCII letter case.

    A running polynomial sum makes each range cost the same whatever its
    length, so words and overlapping n-grams are hashed alike.
    """

    def __init__(self, data: np.ndarray):
        powers, self._inverse = _power_tables(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * powers[: len(data)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        sums = (self._sums[ends] - self._sums[starts]) * self._inverse[starts]
        return mix(sums + (ends - starts).astype(np.uint64))


def blocks(
    texts: pa.Array, limit: int = BLOCK_BYTES
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, bytes, offsets)`` for runs of rows of about ``limit`` bytes.

    A null is an empty text, and a longer row comes alone and whole.  Afterwards
    memory that Arrow no longer uses goes back to the system, for workers live on.
    """
    if not len(texts):
        return
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(bounds, bounds[lo] + limit, "right")) - 1)
        start, end = int(bounds[lo]), int(bounds[hi])
        yield lo, data[start:end], bounds[lo : hi + 1] - start
        lo = hi
    del texts, offsets, data, bounds
    pa.default_memory_pool().release_unused()


def word_spans(
    data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and each document's range in them."""
    word = is_word[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    inside = np.zeros(len(data) + 1, bool)
    inside[1:-1] = word[:-1] & word[1:] if len(data) else False
    inside &= ~edge
    starts = np.flatnonzero(word & ~inside[:-1])
    ends = np.flatnonzero(word & ~inside[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of many disjoint ranges, in blocks, so that one huge text fits memory."""
    out = np.empty(len(starts), np.uint64)
    lo = 0
    while lo < len(starts):
        base = starts[lo]
        hi = max(lo + 1, int(np.searchsorted(ends, base + BLOCK_BYTES, "right")))
        hasher = SpanHasher(data[base : ends[hi - 1]])
        out[lo:hi] = hasher(starts[lo:hi] - base, ends[lo:hi] - base)
        lo = hi
    return out


def ngram_hashes(
    data: np.ndarray, offsets: np.ndarray, sizes: tuple[int, ...], limit: int = BLOCK_BYTES
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(size, hashes of character n-grams, each document's range in them).

    More than ``limit`` bytes come in pieces.  An n-gram belongs to the piece it
    begins in, so that together they hold each one once.
    """
    longest = 4 * max(sizes)
    for lo in range(0, len(data), limit):
        piece = data[lo : lo + limit + longest]
        hasher = SpanHasher(piece)
        first = np.append(np.flatnonzero((piece & 0xC0) != 0x80), len(piece))
        bounds = np.searchsorted(first, np.clip(offsets - lo, 0, len(piece)))
        room = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(first) - 1)
        room[np.searchsorted(first, limit) :] = 0
        for n in sizes:
            at = np.flatnonzero(room >= n)
            yield n, hasher(first[at], first[at + n]), np.searchsorted(at, bounds)


def ranges(lo: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All integers of the ranges [lo, hi), and the range each belongs to."""
    sizes = hi - lo
    of = np.repeat(np.arange(len(lo)), sizes)
    return np.arange(len(of)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + lo[of], of


def learning_fold(key: Column, folds: int) -> Column:
    """A row's fold from 0 to ``folds`` - 1, by the CRC-32 of its key as text (null: empty)."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit(""))) % folds


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values[bounds[i]:bounds[i + 1]]`` for every row i."""
    sums = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def crc32_of(ids: bytes) -> int:
    return zlib.crc32(ids) & 0xFFFFFFFF
