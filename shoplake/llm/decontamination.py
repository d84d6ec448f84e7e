"""Find and remove documents that repeat benchmark passages word for word.

Each block of documents becomes a suffix array: the positions where a match can
start, sorted by the words that follow.  Every benchmark suffix of the window's
length is binary-searched in every block's array, which gives all verbatim
occurrences with their places; neighbouring hits join into the longest match.
Positions whose next words include one that no benchmark item has can't match
and are left out of the arrays, which keeps them small.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm import text
from shoplake.session import scratch_path

WINDOW = 13
SHARD_BYTES = 1 << 22
#: Benchmark text searched in one pass, in bytes; a larger benchmark takes several.
PASS_BYTES = 1 << 26


@dataclass
class Searches:
    """The windows of one length: sorted distinct keys and where items hold them."""

    length: int
    keys: np.ndarray  # distinct windows, as big-endian word numbers
    first: np.ndarray  # range of each key in places
    places: np.ndarray  # positions in the benchmark's words
    items: np.ndarray  # the item of each place


def _suffix_keys(words: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """The ``length`` words from each position, as byte strings that sort like them."""
    rows = words[at[:, None] + np.arange(length)].astype(">u4")
    return rows.view(f"S{4 * length}").ravel()


def _fitting(bounds: np.ndarray, length: int, total: int) -> np.ndarray:
    """Positions with ``length`` words left in their text."""
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(total)
    return np.flatnonzero(left >= length)


def prepare(items: list[tuple[object, str | None]], window: int) -> tuple[np.ndarray, list]:
    """The benchmark's word hashes, sorted, and its windows by length."""
    hashes, bounds = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for _, data, offsets in text.blocks(pa.array([t for _, t in items], pa.string())):
        starts, ends, ranges = text.word_spans(data, offsets, text.ALPHANUMERIC)
        hashes.append(text.span_hashes(data, starts, ends))
        bounds.append(ranges[1:] + bounds[-1][-1])
    words, ranges = np.concatenate(hashes), np.concatenate(bounds)
    vocabulary = np.unique(words)
    numbers = np.searchsorted(vocabulary, words) + 1
    sizes = np.diff(ranges)
    item_of = np.repeat(np.arange(len(items)), sizes)
    reach = np.minimum(sizes, window)
    searches = []
    for length in np.unique(reach[reach > 0]).tolist():
        at = _fitting(ranges, length, len(words))
        at = at[reach[item_of[at]] == length]
        keys = _suffix_keys(numbers, at, length)
        order = np.argsort(keys, kind="stable")
        distinct, first = np.unique(keys[order], return_index=True)
        places = at[order]
        searches.append(
            Searches(length, distinct, np.append(first, len(at)), places, item_of[places])
        )
    return vocabulary, searches


def _new_runs(hits: np.ndarray, keys: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Which of the hits, in text order, belong to the first of their document's equal runs.

    A run is a stretch of hits at every word.  Where a document repeats one, it
    meets the same items at the same length again.
    """
    if not len(hits):
        return np.zeros(0, bool)
    document = np.searchsorted(bounds, hits, "right")
    new = np.ones(len(hits), bool)
    new[1:] = (np.diff(hits) != 1) | (np.diff(document) != 0)
    first, run = np.flatnonzero(new), np.cumsum(new) - 1
    place = (np.arange(len(hits)) - first[run]).astype(np.uint64)
    content = np.add.reduceat(text.mix(text.mix(keys.astype(np.uint64)) + place), first)
    about = np.stack([document[first].astype(np.uint64), content], axis=1)
    chosen = np.zeros(len(first), bool)
    chosen[np.unique(about, axis=0, return_index=True)[1]] = True
    return chosen[run]


def search_shard(
    numbers: np.ndarray, bounds: np.ndarray, searches: list[Searches]
) -> tuple[np.ndarray, np.ndarray]:
    """Which words are hit, and the (position, benchmark place, item, length) of different matches."""
    marks = np.zeros(len(numbers) + 1, np.int64)
    unknown = np.concatenate([[0], np.cumsum(numbers == 0)])
    found = [np.zeros((0, 4), np.int64)]
    for s in searches:
        at = _fitting(bounds, s.length, len(numbers))
        at = at[unknown[at + s.length] == unknown[at]]
        keys = _suffix_keys(numbers, at, s.length)
        suffixes = np.argsort(keys, kind="stable")
        keys, at = keys[suffixes], at[suffixes]
        lo, hi = np.searchsorted(keys, s.keys, "left"), np.searchsorted(keys, s.keys, "right")
        rank, key = text.ranges(lo, hi)
        hits = at[rank]
        np.add.at(marks, hits, 1)
        np.add.at(marks, hits + s.length, -1)
        order = np.argsort(hits)
        order = order[_new_runs(hits[order], key[order], bounds)]
        hits, key = hits[order], key[order]
        place, of = text.ranges(s.first[key], s.first[key + 1])
        found.append(np.stack(
            [hits[of], s.places[place], s.items[place], np.full(len(of), s.length)], axis=1
        ))
    return np.cumsum(marks[:-1]) > 0, np.concatenate(found)


def longest_matches(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths in words of the maximal matches that the hits make up."""
    order = np.lexsort((found[:, 0], found[:, 1] - found[:, 0]))
    f = found[order]
    new = np.ones(len(f), bool)
    new[1:] = (np.diff(f[:, 0]) != 1) | (np.diff(f[:, 1]) != 1) | (np.diff(f[:, 2]) != 0)
    first = np.flatnonzero(new)
    last = np.append(first, len(f))[1:] - 1
    return f[first, 0], f[last, 0] - f[first, 0] + f[first, 3]


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW,
    key: str = "doc_id", column: str = "text", item: str = "item_id",
) -> DataFrame:
    """One row per row of ``documents`` saying how much of it is benchmark text.

    Words are runs of ASCII letters, digits and non-ASCII characters, in lower
    case.  A document word is hit inside any occurrence of ``window``
    consecutive words of an item, or of a whole item that has fewer.  Returns
    the key, n_words, n_hit, n_items and items_sha256 (the items found),
    contaminated (at least a twentieth of the words is hit), longest_match with
    longest_start (in words; null without a match), and text_hash.

    Null texts have no words.  Items that share an id count as one, items
    without an id count as ``null``.  An empty benchmark marks nothing.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col(item).cast("string"), F.col(column))
    size = items.agg(F.sum(F.octet_length(column))).first()[0] or 0
    passes = 1 + size // PASS_BYTES
    part = F.pmod(F.xxhash64(*items.columns), F.lit(passes))
    found = documents.select(
        F.col(key).alias("k"), F.col(column).alias("t"), F.xxhash64(column).alias("h"),
        *(F.lit(None).cast(kind).alias(name) for name, kind in _STATE.items()),
    )
    for i in range(passes):
        # One pass searches a part of the benchmark of bounded size in all documents.
        found = _search(found, items.where(part == i).collect(), window, last=i + 1 == passes)
        if i + 1 < passes:
            path = scratch_path(spark, "benchmark_hits")
            found.write.parquet(path)
            found = spark.read.parquet(path)
    names = F.array_join(F.array_sort("items"), ",")
    return found.select(
        F.col("k").alias(key), "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
        "longest_match", "longest_start", F.col("h").alias("text_hash"),
    )


#: What a pass adds to a document; hits holds one bit per word, or null without any.
_STATE = {
    "n_words": "long", "n_hit": "long", "items": "array<string>", "hits": "binary",
    "longest_match": "long", "longest_start": "long",
}


def _search(documents: DataFrame, items: list, window: int, last: bool) -> DataFrame:
    """Add one part's hits to the state of (k, t, h, state...); the ``last`` drops the texts."""
    vocabulary, searches = prepare([tuple(r) for r in items], window)
    names = [r[0] for r in items]
    held = documents.sparkSession.sparkContext.broadcast((vocabulary, searches, names))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, searches, names = held.value
        for batch in batches:
            before = batch.select([*_STATE]).to_pylist()
            for row, data, offsets in text.blocks(batch.column(1), SHARD_BYTES):
                starts, ends, bounds = text.word_spans(data, offsets, text.ALPHANUMERIC)
                words = text.span_hashes(data, starts, ends)
                numbers = np.searchsorted(vocabulary, words) + 1
                if len(vocabulary):
                    near = np.minimum(numbers, len(vocabulary)) - 1
                    numbers[vocabulary[near] != words] = 0
                else:
                    numbers[:] = 0
                hit, found = search_shard(numbers, bounds, searches)
                found = found[np.argsort(found[:, 0], kind="stable")]
                for i in range(len(offsets) - 1):
                    state = before[row + i]
                    state["n_words"] = int(bounds[i + 1] - bounds[i])
                    state["n_hit"] = state["n_hit"] or 0
                    state["items"] = state["items"] or []
                ranges = np.searchsorted(found[:, 0], bounds)
                for i in np.flatnonzero(np.diff(ranges)).tolist():
                    matches = found[ranges[i] : ranges[i + 1]] - [bounds[i], 0, 0, 0]
                    _add(before[row + i], hit[bounds[i] : bounds[i + 1]], matches, names)
            states = pa.RecordBatch.from_pylist(before, batch.select([*_STATE]).schema)
            kept = ["k", "h"] if last else ["k", "t", "h"]
            yield pa.record_batch(
                [*map(batch.column, kept), *states.columns], names=[*kept, *_STATE]
            )

    kept = documents.drop("t") if last else documents
    return documents.mapInArrow(search, kept.schema)


def _add(state: dict, hit: np.ndarray, found: np.ndarray, names: list) -> None:
    """Join one document's hits into what earlier passes found."""
    if state["hits"] is not None:
        hit = hit | np.unpackbits(np.frombuffer(state["hits"], np.uint8), count=len(hit)).astype(bool)
    state["hits"] = np.packbits(hit).tobytes()
    state["n_hit"] = int(hit.sum())
    state["items"] = list({*state["items"], *(names[i] for i in np.unique(found[:, 2]))})
    starts, lengths = longest_matches(found)
    best = int(np.lexsort((starts, -lengths))[0])
    found_now = (int(lengths[best]), -int(starts[best]))
    if found_now > (state["longest_match"] or 0, -(state["longest_start"] or 0)):
        state["longest_match"], state["longest_start"] = found_now[0], -found_now[1]


def remove_contaminated(
    documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", column: str = "text"
) -> DataFrame:
    """``documents`` without those that hold too much benchmark text, all columns kept.

    Each row is judged by its own text, also where keys repeat or are missing.
    """
    found = find_contamination(documents, benchmark, key=key, column=column)
    bad = found.where("contaminated").select(
        F.col(key).alias("_k"), F.col("text_hash").alias("_h")).distinct()
    same_row = documents[key].eqNullSafe(bad["_k"]) & (F.xxhash64(documents[column]) == bad["_h"])
    return documents.join(bad, same_row, "left_anti")
