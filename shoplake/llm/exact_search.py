"""Exact highest inner products by one KD-tree per shard of the vectors.

A tree halves its shard at the median of the widest component, again and again,
and keeps the tight bounding box of every leaf.  A box bounds the score of all
vectors in it, so a query visits the leaves from the best bound down and stops
once no bound reaches its k-th best score.

Shards are searched in waves, each many times larger than the one before.  The
k-th best score of a query's earlier waves goes along into the next, so later
shards return few rows, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.session import scratch_path

LEAF = 512
#: Vectors in a shard and queries in a block: what one task holds at a time.
SHARD, QUERY_BLOCK = 65_536, 32_768
#: How many times as many shards the next wave searches.
WAVE_GROWTH = 16

_LONG = np.iinfo(np.int64)
#: Whole numbers up to here are exact in double precision.
_EXACT = 2.0**53


def _exact(queries: np.ndarray, most: float) -> bool:
    """Whether sums of products with numbers up to ``most`` stay exact in double precision."""
    return float(np.abs(queries).max(initial=0)) * most * queries.shape[1] < _EXACT


def scores(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """All inner products of whole-numbered vectors, exact; limited to the range of a long."""
    if _exact(queries, float(np.abs(points).max(initial=0))):
        return (queries @ points.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    products = whole(queries) @ whole(points).T
    return np.clip(products, int(_LONG.min), int(_LONG.max)).astype(np.int64)


class KdTree:
    """Leaves of a shard with their boxes; ``k`` is the most neighbours ever asked for."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, k: int, leaf: int = LEAF):
        self.leaves: list[tuple[np.ndarray, np.ndarray]] = []
        lows, highs = [], []
        waiting = [np.arange(len(ids))]
        while waiting:
            own = waiting.pop()
            low, high = points[own].min(axis=0), points[own].max(axis=0)
            widest = int(np.argmax(high - low)) if len(low) else 0
            equal = not len(low) or low[widest] == high[widest]
            if len(own) > leaf and not equal:
                half = len(own) // 2
                order = np.argpartition(points[own, widest], half)
                waiting += [own[order[:half]], own[order[half:]]]
                continue
            if equal:  # all tie for every query, so the smallest ids win
                own = own[np.argsort(ids[own])[:k]]
            self.leaves.append((ids[own], points[own]))
            lows.append(low)
            highs.append(high)
        self._lows, self._highs = np.array(lows), np.array(highs)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each query and leaf, a score that no vector of the leaf exceeds."""
        most = max(np.abs(self._lows).max(initial=0), np.abs(self._highs).max(initial=0))
        if not _exact(queries, float(most)):
            return np.full((len(queries), len(self.leaves)), np.inf)
        return np.maximum(queries, 0) @ self._highs.T + np.minimum(queries, 0) @ self._lows.T

    def search(self, queries: np.ndarray, floors: np.ndarray, k: int):
        """(query, id, score) of each query's ``k`` best rows that reach its floor.

        Every step takes all queries to their next best leaf, so that those who
        meet there are compared together.
        """
        bounds = self.bounds(queries)
        order = np.argsort(-bounds, axis=1, kind="stable")
        floors = floors.copy()
        best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))
        active = np.arange(len(queries))
        for step in range(len(self.leaves)):
            leaf = order[active, step]
            going = bounds[active, leaf] >= floors[active]
            active, leaf = active[going], leaf[going]
            if not len(active):
                break
            found = [best]
            for at in np.unique(leaf):
                who = active[leaf == at]
                ids, points = self.leaves[at]
                own = scores(queries[who], points)
                least = floors[who]
                if len(ids) > k:
                    last = len(ids) - k
                    least = np.maximum(least, np.partition(own, last, axis=1)[:, last])
                row, column = np.nonzero(own >= least[:, None])
                found.append((who[row], ids[column], own[row, column]))
            best = _best(*(np.concatenate(x) for x in zip(*found, strict=True)), k)
            counts = np.bincount(best[0], minlength=len(queries))
            ends = np.cumsum(counts)
            full = np.flatnonzero(counts == k)
            floors[full] = np.maximum(floors[full], best[2][ends[full] - 1])
        return best


def _best(query: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int):
    """Each query's first ``k`` rows by falling score, then by id."""
    order = np.lexsort((ids, ~score, query))  # ~score falls as score rises, without overflow
    query = query[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    order = order[rank < k]
    return query[rank < k], ids[order], score[order]


def _encode(vectors: DataFrame, key: str, column: str, kind: str) -> DataFrame:
    """(id, v): the vectors that take part, as bytes."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = [], []
            for i, v in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if i is not None and v.is_valid and not v.values.null_count:
                    values = v.values.to_numpy().astype(kind)
                    if np.isfinite(values).all():
                        ids.append(i)
                        found.append(values.tobytes())
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(found, pa.binary())],
                                  names=["id", "v"])

    rows = vectors.select(F.col(key).cast("long"), column)
    return rows.mapInArrow(encode, "id long, v binary").groupBy("id").agg(F.max("v").alias("v"))


def highest_scores(
    vectors: DataFrame, every: int = 20, k: int = 20, scale: float = 64,
    key: str = "vec_id", column: str = "embedding", shard: int = SHARD, leaf: int = LEAF,
) -> DataFrame:
    """The ``k`` other rows with the highest score, for each id divisible by ``every``.

    A component x counts as floor(``scale`` * x), and a score is the inner product
    of two such vectors; ties go to the smaller id.  Returns ``query_id``, ``rank``
    from 1, the other row's id under ``key`` and ``score``.

    Rows without an id, null vectors and those that hold null or non-finite
    numbers take no part.  A shorter vector counts as if zeros followed, an empty
    one as all zeros.  Rows that share an id count once, with one of their
    vectors.  Scores outside the range of a long count as its limits.  Other columns
    are ignored; no rows give no rows.
    """
    spark = vectors.sparkSession
    double = isinstance(vectors.schema[column].dataType.elementType, T.DoubleType)
    kind = "<f8" if double else "<f4"
    path = scratch_path(spark, "search_vectors")
    _encode(vectors, key, column, kind).write.parquet(path)
    points = spark.read.parquet(path)
    queries = spark.read.parquet(path).where(F.pmod("id", F.lit(every)) == 0)
    shards = max(spark.sparkContext.defaultParallelism, 1 + points.count() // shard)
    blocks = 1 + queries.count() // QUERY_BLOCK

    def matrix(column: pd.Series, width: int) -> np.ndarray:
        out = np.zeros((len(column), width))
        for row, v in zip(out, column, strict=True):
            values = np.frombuffer(v, kind)[:width]
            row[: len(values)] = values
        return np.floor(out * scale)

    def compare(points: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if points.empty or queries.empty:
            return pd.DataFrame({"q": [], "id": [], "score": []})
        width = int(points.v.map(len).max()) // np.dtype(kind).itemsize
        tree = KdTree(points.id.to_numpy(), matrix(points.v, width), k + 1, leaf)
        out = []
        for lo in range(0, len(queries), 4096):
            part = queries.iloc[lo : lo + 4096]
            at, ids, score = tree.search(matrix(part.v, width), part.floor.to_numpy(), k + 1)
            out.append(pd.DataFrame({"q": part.q.to_numpy()[at], "id": ids, "score": score}))
        return pd.concat(out)

    spread = lambda lo, hi: F.explode(F.sequence(F.lit(lo), F.lit(hi - 1)))
    order = Window.partitionBy("q").orderBy(F.desc("score"), "id")
    best = spark.createDataFrame([], "q long, id long, score long")
    done, width = 0, spark.sparkContext.defaultParallelism
    while done < shards:
        end = min(shards, done + width)
        # A query finds itself too, so its floor is its (k + 1)-th best score.
        floors = best.groupBy("q").agg(F.min("score").alias("floor"), F.count("*").alias("n"))
        floors = floors.where(F.col("n") == k + 1).select("q", "floor")
        sought = (
            queries.select(F.col("id").alias("q"), "v").join(floors, "q", "left")
            .withColumn("floor", F.coalesce("floor", F.lit(int(_LONG.min))))
            .withColumn("block", F.pmod(F.hash("q"), F.lit(blocks)))
            .withColumn("shard", spread(done, end))
        )
        indexed = (
            points.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
            .where(F.col("shard").between(done, end - 1)).withColumn("block", spread(0, blocks))
        )
        found = (
            indexed.groupBy("shard", "block").cogroup(sought.groupBy("shard", "block"))
            .applyInPandas(compare, "q long, id long, score long")
        )
        path = scratch_path(spark, "search_best")
        (
            found.union(best).withColumn("n", F.row_number().over(order))
            .where(F.col("n") <= k + 1).drop("n").write.parquet(path)
        )
        best = spark.read.parquet(path)
        done, width = end, width * WAVE_GROWTH
    return (
        best.where(F.col("q") != F.col("id")).withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select(F.col("q").alias("query_id"), "rank", F.col("id").alias(key), "score")
    )
