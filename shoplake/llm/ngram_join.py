"""Groups of near-duplicate documents by an exact join on word n-grams.

Two documents link when their sets of distinct word n-grams are similar enough.
Similar sets differ in few n-grams.  All n-grams are split by hash into more
segments than a pair may have differences, so some segments hold the same
n-grams in both sets, and a segment's hash is a key that they share.  How many
segments there are depends on a band of set sizes; sets near the border of two
bands take part in both.

Each set uses only as many of its segments as are needed to be sure of a shared
one, cheapest first: segments with rare n-grams come before those that only
hold text found in many documents.  Sets so small that one difference is allowed
use the whole set and the set without each of its members instead.

Keys put documents into families.  Inside a family, an inverted index counts
the n-grams that sets have in common, which decides every pair exactly.  Only as
many links as connect the documents are written, however dense the family is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.groups import linked_groups
from shoplake.llm import text
from shoplake.session import scratch_path

#: Counters for how many documents hold an n-gram, shared by n-grams of one hash.
COUNTERS = 1 << 17
#: An n-gram is common if its counter is so many times the mean.
COMMON = 4
FILTER_BITS = 1 << 24
#: N-grams that one task compares at a time; larger families are compared in blocks.
FAMILY_BLOCK = 1 << 21

#: Lower ends of the size bands.  Sets under 4 n-grams have no other similar set.
BANDS = np.array([4, 8] + [int(8 * 1.75**i) + 1 for i in range(1, 60)])
_U = np.uint64


def ngram_sets(
    data: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Each document's distinct n-gram hashes, sorted, and its range in them.

    Words are split by ASCII white space, in lower case.  A document of fewer
    words has one n-gram, all of it; one without words has none.
    """
    starts, ends, bounds = text.word_spans(data, offsets, text.NOT_SPACE)
    words = text.span_hashes(data, starts, ends)
    counts = np.diff(bounds)
    sums = np.zeros(len(words), _U)
    for k in range(min(size, len(words))):
        sums[: len(words) - k] += words[k:] * _U(2 * k + 0x9E3779B97F4A7C15)
    room = np.repeat(bounds[1:], counts) - np.arange(len(words))
    whole = room >= size
    for i in np.flatnonzero((counts > 0) & (counts < size)).tolist():
        own = words[bounds[i] : bounds[i + 1]]
        factors = np.arange(len(own), dtype=_U) * _U(2) + _U(0x9E3779B97F4A7C15)
        sums[bounds[i]] = (own * factors).sum(dtype=_U) + _U(len(own))
        whole[bounds[i]] = True
    values = text.mix(sums[whole])
    ranges = np.concatenate([[0], np.cumsum(np.where(counts < size, counts > 0, counts - size + 1))])
    for a, b in zip(ranges[:-1].tolist(), ranges[1:].tolist(), strict=True):
        values[a:b].sort()
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    new[ranges[:-1][ranges[:-1] < len(values)]] = True
    kept = np.concatenate([[0], np.cumsum(new)])
    return values[new], kept[ranges]


def fingerprints(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One number per set; different sets of a billion share one with a chance of 3 %."""
    sums = np.concatenate([np.zeros(1, _U), np.cumsum(text.mix(values ^ _U(0x5BD1E995)), dtype=_U)])
    return text.mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(_U)).view(np.int64)


def most_differences(small, large, percent: int):
    """N-grams in only one of two sets of these sizes, at most, if they are similar."""
    return (small + large) * (100 - percent) // (100 + percent)


def segments(band: int, percent: int) -> int:
    """More than the most differences of a pair whose smaller set is in the band."""
    largest = int(BANDS[band + 1]) - 1
    needed = most_differences(largest, largest * 100 // percent, percent) + 1
    return needed + 1 + needed // 4


def signatures(
    values: np.ndarray, bounds: np.ndarray, common: np.ndarray, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all sets and the set each belongs to; similar sets share one."""
    sizes = np.diff(bounds)
    band = np.searchsorted(BANDS, sizes, "right") - 1
    below = BANDS[np.maximum(band, 0)] - 1  # the largest partner in the band below
    own = np.flatnonzero(band >= 0)
    lower = np.flatnonzero((band >= 1) & (below * 100 >= sizes * percent))
    sets = np.concatenate([own, lower])
    bands = np.concatenate([band[own], band[lower] - 1])
    partner = np.concatenate([sizes[own] * 100 // percent, below[lower]])
    allowed = most_differences(sizes[sets], partner, percent)

    count = np.array([1 if most_differences(int(BANDS[b + 1]) - 1, int(BANDS[b + 1]), percent) <= 1
                      else segments(b, percent) for b in range(int(bands.max(initial=0)) + 1)])[bands]
    first = np.concatenate([[0], np.cumsum(count)])
    at, of = text.ranges(bounds[sets], bounds[sets + 1])
    member = text.mix(values[at] ^ _U(0x5BD1E995))
    segment = first[of] + (values[at] % count[of].astype(_U)).astype(np.int64)
    order = np.argsort(segment, kind="stable")
    used, start = np.unique(segment[order], return_index=True)
    content = np.zeros(first[-1], _U)
    rare = np.zeros(first[-1], np.int64)
    if len(used):
        content[used] = np.add.reduceat(member[order], start)
        is_rare = ~common[(values[at] % _U(COUNTERS)).astype(np.int64)]
        rare[used] = np.add.reduceat(is_rare[order].astype(np.int64), start)

    owner = np.repeat(np.arange(len(sets)), count)
    place = np.arange(first[-1]) - first[owner] + (bands[owner] << 32)
    salt = text.mix(place.astype(_U))
    keys = text.mix(content + salt)
    cheapest = np.lexsort((keys, -rare, owner))
    chosen = cheapest[np.arange(len(keys)) - first[owner] <= allowed[owner]]
    whole = count[of] == 1
    without = text.mix(content[segment[whole]] - member[whole] + salt[segment[whole]])
    return (
        np.concatenate([keys[chosen], without]).view(np.int64),
        sets[np.concatenate([owner[chosen], of[whole]])],
    )


def links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Enough pairs of similar sets to connect all that similar pairs connect."""
    sizes = np.array([len(s) for s in sets])
    values = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(values, kind="stable")
    values, holders = values[order], owner[order]
    root = list(range(len(sets)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    found = []
    for i, own in enumerate(sets):
        lo, hi = np.searchsorted(values, own, "left"), np.searchsorted(values, own, "right")
        shared = np.bincount(holders[text.ranges(lo, hi)[0]], minlength=i)[:i]
        similar = 100 * shared >= percent * (sizes[:i] + sizes[i] - shared)
        for j in np.flatnonzero(similar).tolist():
            a, b = find(i), find(j)
            if a != b:
                root[a] = b
                found.append((i, j))
    return found


def near_duplicates(
    documents: DataFrame, size: int = 5, percent: int = 80,
    key: str = "doc_id", column: str = "text",
) -> DataFrame:
    """One row per row of ``documents``: its key, ``n_shingles`` and ``component_id``.

    Documents link when their distinct n-grams of ``size`` words have at least
    ``percent`` per cent in common.  ``component_id`` is the least key that
    links reach, the document's own included.  Null texts and those without
    words have no n-grams and link with nothing.  Rows with equal texts are
    linked; a group in which no row has a key has none either.  Other columns
    are ignored.
    """
    found = _groups(documents, size, percent, key, column)
    least = found.where("n > 0").groupBy("g").agg(F.min("k").alias("c"), F.count("*").alias("rows"))
    least = least.where("rows > 1").select(F.col("g").alias("_g"), "c")
    return found.join(least, (F.col("g") == F.col("_g")) & (F.col("n") > 0), "left").select(
        F.col("k").alias(key), F.col("n").alias("n_shingles"),
        F.when(F.col("_g").isNull(), F.col("k")).otherwise(F.col("c")).alias("component_id"),
    )


def _groups(documents: DataFrame, size: int, percent: int, key: str, column: str) -> DataFrame:
    """One row per document: key k, hash of the text h, n-grams n and group g."""
    spark = documents.sparkSession
    kind = documents.schema[key].dataType.simpleString()
    rows = documents.select(
        F.col(key).alias("k"), F.col(column).alias("t"), F.xxhash64(column).alias("h")
    )

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        names = ["k", "h", "n", "f", "counts"]
        keys = None
        for batch in batches:
            keys = batch.schema.field(0).type
            for row, data, offsets in text.blocks(batch.column(1)):
                values, bounds = ngram_sets(data, offsets, size)
                counts += np.bincount((values % _U(COUNTERS)).astype(np.int64), minlength=COUNTERS)
                n = len(offsets) - 1
                yield pa.record_batch(
                    [batch.column(0).slice(row, n), batch.column(2).slice(row, n),
                     pa.array(np.diff(bounds)), pa.array(fingerprints(values, bounds)),
                     pa.nulls(n, pa.binary())],
                    names=names,
                )
        if keys is not None:
            yield pa.record_batch(
                [pa.nulls(1, keys), *(pa.nulls(1, pa.int64()) for _ in range(3)),
                 pa.array([counts.astype(np.uint32).tobytes()])],
                names=names,
            )

    path = scratch_path(spark, "ngram_rows")
    rows.mapInArrow(summarise, f"k {kind}, h long, n long, f long, counts binary").write.parquet(path)
    summary = spark.read.parquet(path)
    counts = summary.where("counts IS NOT NULL").select("counts").rdd.treeAggregate(
        np.zeros(COUNTERS), lambda a, r: a + np.frombuffer(bytes(r[0]), np.uint32), np.add
    )
    common = counts > COMMON * counts.mean()
    summary = summary.where("counts IS NULL").drop("counts")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies are the same set, so a task signs them once
        for batch in batches:
            for _, data, offsets in text.blocks(batch.column(0)):
                values, bounds = ngram_sets(data, offsets, size)
                own, first = np.unique(fingerprints(values, bounds), return_index=True)
                new = np.array([f not in seen for f in own.tolist()], bool)
                own, first = own[new], first[new]
                seen.update(own.tolist())
                at, _ = text.ranges(bounds[first], bounds[first + 1])
                values, sizes = values[at], bounds[first + 1] - bounds[first]
                keys, owner = signatures(
                    values, np.concatenate([[0], np.cumsum(sizes)]), common, percent)
                yield pa.record_batch([pa.array(keys), pa.array(own[owner])], names=["s", "f"])

    # A key's rows are never paired: each is tied to the least set that has the key.
    signed = rows.select("t").mapInArrow(sign, "s long, f long")
    tied = signed.withColumn("least", F.expr("min(f) OVER (PARTITION BY s)"))
    path = scratch_path(spark, "ngram_candidates")
    tied.where("f != least").select(F.col("f").alias("a"), F.col("least").alias("b")).distinct() \
        .write.parquet(path)
    families = linked_groups(spark.read.parquet(path)).withColumnRenamed("group", "root")
    similar = _similar_sets(rows, families, summary, size, percent)
    path = scratch_path(spark, "ngram_links")
    similar.write.parquet(path)
    groups = linked_groups(spark.read.parquet(path)).withColumnRenamed("group", "root")

    return summary.join(groups, F.col("f") == F.col("node"), "left").select(
        "k", "h", "n", F.coalesce("root", "f").alias("g"))


def _similar_sets(
    rows: DataFrame, families: DataFrame, summary: DataFrame, size: int, percent: int
) -> DataFrame:
    """(a, b): links between different sets of the families."""
    spark = rows.sparkSession

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(FILTER_BITS // 8, np.uint8)
        for batch in batches:
            at = batch.column(0).to_numpy().view(_U) % _U(FILTER_BITS)
            np.bitwise_or.at(bits, (at >> _U(3)).astype(np.int64), _U(1) << (at & _U(7)).astype(_U))
        yield pa.record_batch([pa.array([bits.tobytes()])], names=["bits"])

    # A filter of fixed size tells tasks which texts can matter.
    parallel = spark.sparkContext.defaultParallelism
    wanted = families.select("node").coalesce(parallel).mapInArrow(mark, "bits binary").rdd.treeAggregate(
        np.zeros(FILTER_BITS // 8, np.uint8),
        lambda a, r: a | np.frombuffer(bytes(r[0]), np.uint8), np.bitwise_or,
    )
    held = spark.sparkContext.broadcast(wanted)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for _, data, offsets in text.blocks(batch.column(0)):
                values, bounds = ngram_sets(data, offsets, size)
                own = fingerprints(values, bounds)
                at = own.view(_U) % _U(FILTER_BITS)
                bit = (held.value[(at >> _U(3)).astype(np.int64)] >> (at & _U(7)).astype(np.uint8)) & 1
                found = [i for i in np.flatnonzero(bit).tolist() if own[i] not in seen]
                seen.update(own[found].tolist())
                sets = [values[bounds[i] : bounds[i + 1]].tobytes() for i in found]
                yield pa.record_batch([pa.array(own[found]), pa.array(sets, pa.binary())],
                                      names=["f", "grams"])

    def compare(family: pd.DataFrame) -> pd.DataFrame:
        family = family.drop_duplicates("f")
        own = family.f.to_numpy()
        found = links([np.frombuffer(g, _U) for g in family.grams], percent)
        at = np.array(found, np.int64).reshape(-1, 2)
        return pd.DataFrame({"a": own[at[:, 0]], "b": own[at[:, 1]]})

    sizes = summary.groupBy("f").agg(F.first("n").alias("n"))
    blocks = (
        families.join(sizes, F.col("node") == F.col("f")).groupBy("root")
        .agg((1 + F.floor(F.sum("n") / FAMILY_BLOCK)).cast("int").alias("blocks"))
    )
    members = families.join(blocks, "root").select(
        "node", "root", F.pmod("node", "blocks").cast("int").alias("own"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"),
    )
    sets = rows.select("t").mapInArrow(collect, "f long, grams binary")
    return (
        sets.join(members, F.col("f") == F.col("node"))
        .select("root", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                "f", "grams")
        .groupBy("root", "i", "j").applyInPandas(compare, "a long, b long")
    )


def keep_one(
    documents: DataFrame, size: int = 5, percent: int = 80,
    key: str = "doc_id", column: str = "text",
) -> DataFrame:
    """``documents`` with one row of every near-duplicate group: the one with the least key.

    All columns stay.  Rows that repeat both key and text become one; a key on
    different texts is judged by each text.  Rows without a key or without
    words are kept as they are.
    """
    found = _groups(documents, size, percent, key, column).where("n > 0 AND k IS NOT NULL")
    rows = found.groupBy("g", "k", "h").agg(F.count("*").alias("copies"))
    first = rows.groupBy("g").agg(
        F.min(F.struct("k", "h")).alias("first"), F.sum("copies").alias("rows"))
    first = first.where("rows > 1").select(F.col("g").alias("_g"), "first")
    path = scratch_path(documents.sparkSession, "ngram_groups")
    rows.join(first, F.col("g") == F.col("_g")).select(
        F.col("k").alias("_k"), F.col("h").alias("_h"),
        (F.struct("k", "h") == F.col("first")).alias("stays"), "copies",
    ).where("NOT stays OR copies > 1").write.parquet(path)
    marked = documents.sparkSession.read.parquet(path)

    def same_row(other: DataFrame):
        return (documents[key] == other["_k"]) & (F.xxhash64(documents[column]) == other["_h"])

    repeated = marked.where("stays")
    once = documents.join(repeated, same_row(repeated), "left_semi").dropDuplicates([key, column])
    return documents.join(marked, same_row(marked), "left_anti").unionByName(once)
