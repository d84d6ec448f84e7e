"""Highest scores, against all products of small vectors made up for the tests."""

import math
import random

import numpy as np

from shoplake.llm.exact_search import KdTree, highest_scores


def brute_force(rows, every, k):
    usable = {}
    for i, v in rows:
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            usable[i] = [math.floor(64 * float(x)) for x in v]
    out = []
    for q in (i for i in usable if i % every == 0):
        found = [(sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q]
        found = sorted((-min(max(s, -(2**63)), 2**63 - 1), i) for s, i in found)[:k]
        out += [(q, n, i, -s) for n, (s, i) in enumerate(found, 1)]
    return sorted(out)


def search(spark, rows, kind="float", **how):
    frame = spark.createDataFrame(
        [(i, v, "x", 1) for i, v in rows], f"vec_id long, embedding array<{kind}>, v string, q int")
    return sorted(map(tuple, highest_scores(frame, **how).collect()))


def test_matches_all_products_over_several_waves(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(8, 12))
    rows = [(i, (centres[i % 8] + 0.2 * draw.normal(size=12)).astype("f4").tolist())
            for i in range(3000)]
    rows += [(3000 + i, [0.5] * 12) for i in range(400)]  # one vector that many rows hold
    assert search(spark, rows, shard=150, leaf=16) == brute_force(rows, 20, 20)


def test_odd_vectors(spark):
    draw = random.Random(1)
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, -1.0]), (20, []), (40, None), (60, [nan, 1.0]), (80, [None, 1.0]),
            (100, [inf, 0.0]), (None, [1.0, 1.0]), (-20, [0.0, 0.0]), (120, [1e300, -1e300]),
            (140, [3.0]), (160, [1e10, 1e10, 5.0])]
    rows += [(i, [draw.uniform(-2, 2) for _ in range(3)]) for i in range(1, 20)]
    want = brute_force(rows, 20, 5)
    assert search(spark, rows, "double", k=5) == want
    assert search(spark, [*rows, rows[0], rows[-1]], "double", k=5) == want
    assert search(spark, [(0, [1.0])]) == []
    assert search(spark, []) == []


def test_boxes_bound_every_score():
    draw = np.random.default_rng(5)
    points, queries = (np.floor(64 * draw.normal(size=(n, 6))) for n in (2000, 30))
    tree = KdTree(np.arange(2000), points, 21, 64)
    assert sum(len(ids) for ids, _ in tree.leaves) == 2000
    bounds = tree.bounds(queries)
    for at, (_, own) in enumerate(tree.leaves):
        assert ((queries @ own.T).max(axis=1) <= bounds[:, at]).all()
