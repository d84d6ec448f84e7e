"""Global positions and per-group top-k against brute force, on skewed data."""

from pyspark.sql import functions as F

from shoplake.functions.ordering import top_k_per_group, with_position


def skewed(spark):
    # A third of the rows share one key value; values repeat to exercise ties.
    rows = [(i, 1 if i % 3 == 0 else i % 17, (i * 7919) % 50) for i in range(3000)]
    return spark.createDataFrame(rows, "id long, grp long, v long")


def test_positions_are_dense_and_follow_the_order(spark):
    df = skewed(spark)
    order = [F.desc("v"), F.asc("id")]
    got = {r.id: r.position for r in with_position(df, order).collect()}
    expected = sorted(((r.v, r.id) for r in df.collect()), key=lambda x: (-x[0], x[1]))
    assert got == {i: n + 1 for n, (_, i) in enumerate(expected)}


def test_positions_do_not_depend_on_partitioning(spark):
    df = skewed(spark)
    order = [F.asc("v"), F.asc("id")]
    a = {tuple(r) for r in with_position(df.repartition(3), order, partitions=2).collect()}
    b = {tuple(r) for r in with_position(df.repartition(11), order, partitions=13).collect()}
    assert a == b


def test_positions_of_empty_input(spark):
    df = skewed(spark).limit(0)
    assert with_position(df, [F.asc("id")]).collect() == []


def test_top_k_per_group_matches_brute_force(spark):
    df = skewed(spark)
    got = {(r.grp, r.rank): r.id for r in top_k_per_group(df, ["grp"], [F.desc("v"), F.asc("id")], 3).collect()}
    by_group = {}
    for r in df.collect():
        by_group.setdefault(r.grp, []).append((-r.v, r.id))
    expected = {(g, n + 1): i for g, rows in by_group.items() for n, (_, i) in enumerate(sorted(rows)[:3])}
    assert got == expected
