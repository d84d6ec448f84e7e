"""Approximate nearest neighbours by a forest of random-projection trees.

Every tree halves the vectors again and again by a random direction, so that
its leaves hold about equally many.  A query walks all trees through one shared
priority queue: the branch whose border is nearest comes first, whichever tree
it is in.  The vectors of the leaves it reaches are compared exactly.

The trees' directions are fitted on a bounded sample; all vectors are indexed.
Equal vectors are indexed and compared once, however many rows carry them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.session import scratch_path

SAMPLE_VECTORS = 50_000
#: Vectors in a leaf, about, as long as the sample can tell that many leaves apart.
LEAF = 8192
#: A task compares a leaf's vectors and queries in blocks of about these sizes.
POINT_BLOCK, QUERY_BLOCK = 8192, 50_000


@dataclass
class Forest:
    """Complete binary trees: node n's children are 2n + 1 and 2n + 2."""

    directions: np.ndarray  # tree, inner node, dimension
    borders: np.ndarray  # tree, inner node

    @property
    def inner(self) -> int:
        return self.borders.shape[1]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every vector in every tree."""
        out = np.zeros((len(self.borders), len(vectors)), np.int64)
        for tree, node in enumerate(out):
            while len(node) and node[0] < self.inner:
                side = np.einsum("ij,ij->i", vectors, self.directions[tree][node])
                node[:] = 2 * node + 1 + (side > self.borders[tree][node])
        return out

    def nearest_leaves(self, query: np.ndarray, n: int) -> list[tuple[int, int]]:
        """The ``n`` leaves of all trees whose borders are nearest to the query."""
        margins = self.directions @ query - self.borders
        queue = [(-np.inf, tree, 0) for tree in range(len(self.borders))]
        found: list[tuple[int, int]] = []
        while queue and len(found) < n:
            far, tree, node = heapq.heappop(queue)
            if node >= self.inner:
                found.append((tree, node))
                continue
            margin = margins[tree, node]
            heapq.heappush(queue, (max(far, -margin), tree, 2 * node + 2))
            heapq.heappush(queue, (max(far, margin), tree, 2 * node + 1))
        return found


def fit(sample: np.ndarray, leaves: int, trees: int, seed: int = 7) -> Forest:
    """Split the sample at the median of random directions until ``leaves`` are reached."""
    draw = np.random.default_rng(seed)
    depth = max(0, int(np.ceil(np.log2(max(1, leaves)))))
    inner = 2**depth - 1
    directions = np.zeros((trees, inner, sample.shape[1]), np.float32)
    borders = np.zeros((trees, inner), np.float32)
    for tree in range(trees):
        members = {0: np.arange(len(sample))}
        for node in range(inner):
            own = members.pop(node)
            if len(own) > 1:
                a, b = sample[draw.choice(own, 2, replace=False)]
                way = a - b
            else:
                way = draw.normal(size=sample.shape[1])
            way = way / (np.linalg.norm(way) or 1)
            side = sample[own] @ way
            border = np.median(side) if len(own) else 0.0
            directions[tree, node], borders[tree, node] = way, border
            members[2 * node + 1], members[2 * node + 2] = own[side <= border], own[side > border]
    return Forest(directions, borders)


def leaves_to_search(forest: Forest, sample: np.ndarray, k: int, recall: float) -> int:
    """How many leaves a query needs to find that share of its ``k`` nearest.

    Measured on the sample.  In the whole corpus the nearest vectors lie closer,
    so there the same number of leaves finds at least as many.
    """
    everything = len(forest.borders) * (forest.inner + 1)
    if len(sample) < 2:
        return everything
    own = forest.leaves(sample)
    ranks = []
    for i in range(0, len(sample), max(1, len(sample) // 200)):
        near = sample @ sample[i]
        near[i] = -np.inf
        near = np.argsort(-near)[: min(k, len(sample) - 1)]
        order = {leaf: n for n, leaf in enumerate(forest.nearest_leaves(sample[i], everything), 1)}
        ranks += [min(order[t, own[t, j]] for t in range(len(own))) for j in near]
    return int(np.quantile(ranks, recall, method="higher"))


def _matrix(vectors, kind: str) -> np.ndarray:
    joined = b"".join(vectors)
    return np.frombuffer(joined, kind).reshape(len(vectors), -1)


def _encode(vectors: DataFrame, key: str, column: str, kind: str) -> DataFrame:
    """(id, v): the usable vectors as bytes."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = [], []
            for i, v in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if i is None or not v.is_valid or v.values.null_count:
                    continue
                values = v.values.to_numpy()
                if np.isfinite(values).all() and values.any():
                    ids.append(i)
                    found.append((values + 0).astype(kind).tobytes())
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(found, pa.binary())],
                                  names=["id", "v"])

    return vectors.select(F.col(key).cast("long"), column).mapInArrow(encode, "id long, v binary")


def nearest_neighbours(
    vectors: DataFrame, every: int = 20, k: int = 20, trees: int = 4, recall: float = 0.97,
    key: str = "vec_id", column: str = "embedding",
) -> DataFrame:
    """The ``k`` nearest other vectors of each row whose id is divisible by ``every``.

    Nearest means the largest inner product, in double precision on the vectors
    as given; equal ones go to the smaller id.  Returns ``query_id``, ``rank``
    from 1, the neighbour's id under ``key`` and ``score``.  ``recall`` is the
    share of true neighbours that the search is set to find.

    Rows without an id, null or zero vectors, vectors with null or non-finite
    numbers, and those of another length than most take no part.  Repeated rows
    count once.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    double = isinstance(vectors.schema[column].dataType.elementType, T.DoubleType)
    kind = "<f8" if double else "<f4"
    encoded = _encode(vectors, key, column, kind).distinct()
    path = scratch_path(spark, "vectors")
    encoded.write.parquet(path)
    encoded = spark.read.parquet(path)
    sizes = encoded.groupBy(F.length("v").alias("size")).count()
    common = sizes.orderBy(F.desc("count"), "size").first()
    if common is None:
        return spark.createDataFrame(
            [], f"query_id long, rank int, {key} long, score double")
    encoded = encoded.where(F.length("v") == common["size"])

    # Only k + 1 rows of equal vectors can be among a query's k nearest others.
    first_ids = Window.partitionBy("v").orderBy("id")
    points = (
        encoded.withColumn("n", F.row_number().over(first_ids)).where(F.col("n") <= k + 1)
        .groupBy("v").agg(F.array_sort(F.collect_list("id")).alias("ids"))
        .select(F.col("ids")[0].alias("p"), "v", "ids")
    )
    path = scratch_path(spark, "distinct_vectors")
    points.write.parquet(path)
    points = spark.read.parquet(path)
    queries = encoded.where(F.pmod("id", F.lit(every)) == 0)
    sought = queries.groupBy("v").agg(F.min("id").alias("q"))

    n_points, n_queries = points.count(), queries.count()
    sample = points.orderBy(F.xxhash64("v")).limit(SAMPLE_VECTORS).select("v").collect()
    sample = _matrix([bytes(r.v) for r in sample], kind).astype(np.float32)
    leaves = min(n_points // LEAF, len(sample) // 16)
    forest = fit(sample, leaves, trees)
    searched = leaves_to_search(forest, sample, k, recall)
    held = spark.sparkContext.broadcast(forest)  # bounded by the sample
    point_blocks = 1 + n_points // ((forest.inner + 1) * POINT_BLOCK)
    query_blocks = 1 + n_queries // QUERY_BLOCK

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                at = held.value.leaves(_matrix(batch.column(1).to_pylist(), kind))
                for tree, leaf in enumerate(at):
                    yield pa.record_batch(
                        [*batch.columns, pa.array([tree] * len(leaf), pa.int32()), pa.array(leaf)],
                        names=["p", "v", "tree", "leaf"],
                    )

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for q, v in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found = held.value.nearest_leaves(np.frombuffer(v, kind), searched)
                tree, leaf = zip(*found, strict=True)
                yield pa.record_batch(
                    [pa.array([q] * len(tree)), pa.array([v] * len(tree)),
                     pa.array(tree, pa.int32()), pa.array(leaf, pa.int64())],
                    names=["q", "v", "tree", "leaf"],
                )

    def compare(points: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if points.empty or queries.empty:
            return pd.DataFrame({"q": [], "p": [], "score": []})
        right, ids = _matrix(points.v, kind).astype(float).T, points.p.to_numpy()
        out = []
        for lo in range(0, len(queries), 256):
            part = queries.iloc[lo : lo + 256]
            scores = _matrix(part.v, kind).astype(float) @ right
            last = max(0, len(ids) - k - 1)
            least = np.partition(scores, last, axis=1)[:, last : last + 1]
            row, at = np.nonzero(scores >= least)
            out.append(pd.DataFrame(
                {"q": part.q.to_numpy()[row], "p": ids[at], "score": scores[row, at]}))
        return pd.concat(out)

    where = ["tree", "leaf", "point_block", "query_block"]
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    indexed = (
        points.select("p", "v").mapInArrow(place, "p long, v binary, tree int, leaf long")
        .withColumn("point_block", F.pmod(F.hash("p"), F.lit(point_blocks)))
        .withColumn("query_block", spread(query_blocks))
    )
    routed = (
        sought.select("q", "v").mapInArrow(route, "q long, v binary, tree int, leaf long")
        .withColumn("query_block", F.pmod(F.hash("q"), F.lit(query_blocks)))
        .withColumn("point_block", spread(point_blocks))
    )
    found = (
        indexed.groupBy(*where).cogroup(routed.groupBy(*where))
        .applyInPandas(compare, "q long, p long, score double")
        .groupBy("q", "p").agg(F.max("score").alias("score"))
    )
    nearest = Window.partitionBy("q").orderBy(F.desc("score"), "id")
    best = (
        found.withColumn("id", F.col("p")).withColumn("n", F.row_number().over(nearest))
        .where(F.col("n") <= k + 1)
        .join(points.select("p", "ids"), "p").select("q", "score", F.explode("ids").alias("id"))
        .withColumn("n", F.row_number().over(nearest)).where(F.col("n") <= k + 1)
        .select("q", "score", F.col("id").alias("_id"))
    )
    rank = Window.partitionBy("query_id").orderBy(F.desc("score"), "_id")
    return (
        queries.select("v", F.col("id").alias("query_id")).join(sought, "v").join(best, "q")
        .where(F.col("query_id") != F.col("_id"))
        .withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("_id").alias(key), "score")
    )
