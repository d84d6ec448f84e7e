"""The trie of all conversations: which beginnings they share, and what that saves.

A conversation is its path: one fixed-length code per turn.  In sorted order all
members of a node are neighbours, so paths are dealt to shards by a few splitter
paths.  Only the proper prefixes of splitters can have members in two shards.
They form a small skeleton, which is sent to every task.  Each shard finishes all
other nodes by itself in one pass, and gives its share of every skeleton node;
these shares are then added up.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.session import scratch_path

#: Distinct paths in a shard, about; past the most shards, they grow instead.
SHARD, MOST_SHARDS = 50_000, 4096
#: Splitters keep this many turns, so that the skeleton stays small.
SPLITTER_TURNS = 64
#: Paths drawn to place each splitter.
DRAWN_PER_SHARD = 16

#: A turn's code: 16 bytes of hash, then the length of its text.
_CODE = 20
_NO_ENDS = hashlib.sha256().hexdigest()
_NODE = (
    "skeleton int, parent_skeleton int, conv_id long, depth long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)
_NAMES = [part.split()[0] for part in _NODE.split(", ")]
_ARROW = [pa.int32(), pa.int32(), *[pa.int64()] * 7, pa.string()]


def _turn_chars(path: bytes) -> int:
    """Length of the last turn's text."""
    return int.from_bytes(path[-4:], "big")


def _paths(turns: DataFrame, conversations: DataFrame | None, key: str) -> DataFrame:
    """(k, path): every conversation's codes in the order of its turns."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    whole = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    code = F.concat(F.md5(whole.cast("binary")), F.lpad(F.hex(F.length(text)), 8, "0"))
    turn = F.col("turn").cast("long")
    rows = turns.select(
        F.col(key).cast("long").alias("k"),
        F.struct(turn.isNotNull().alias("known"), turn.alias("turn"), code.alias("code")).alias("t"),
    )
    if conversations is not None:
        ids = conversations.select(F.col(key).cast("long").alias("k")).distinct()
        rows = rows.unionByName(ids, allowMissingColumns=True)
    codes = F.transform(F.sort_array(F.collect_list("t")), lambda t: t["code"])
    return (
        rows.where(F.col("k").isNotNull()).groupBy("k")
        .agg(F.unhex(F.array_join(codes, "")).alias("path"))
    )


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count and hash the sorted ids of each path, one id at a time."""
    now, first, n, digest = None, 0, 0, hashlib.sha256()
    for batch in batches:
        out = []
        for path, key in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if path != now:
                if n:
                    out.append((now, first, n, digest.hexdigest()))
                now, first, n, digest = path, key, 0, hashlib.sha256()
            digest.update(b"," * bool(n) + str(key).encode())
            n += 1
        yield _ends_batch(out)
    if n:
        yield _ends_batch([(now, first, n, digest.hexdigest())])


def _ends_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else ([], [], [], [])
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.string()]
    return pa.record_batch(
        [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)],
        names=["hash", "first", "n", "ends"])


def splitters(sample: list[bytes], shards: int) -> list[bytes]:
    """At most ``shards`` - 1 different paths that part the sample evenly."""
    sample = sorted(sample)
    cuts = {sample[i * len(sample) // shards] for i in range(1, shards)} if sample else set()
    return sorted(cuts - {b""})


def skeleton_of(cuts: list[bytes]) -> dict[bytes, int]:
    """Numbers of all proper prefixes of the splitters, shorter ones first."""
    prefixes = {b""} | {cut[:n] for cut in cuts for n in range(0, len(cut), _CODE)}
    return {path: i for i, path in enumerate(sorted(prefixes, key=lambda p: (len(p), p)))}


@dataclass
class _Node:
    """An open node: what its members so far add up to."""

    path: bytes
    skeleton: int | None
    first: int | None = None
    n: int = 0
    children: int = 0
    leaves: int = 0
    saved: int = 0
    ends: str = _NO_ENDS
    waiting: list[tuple] = field(default_factory=list)  # finished children without parent's id


class ShardWalk:
    """Closes the nodes of one shard as its sorted paths pass by."""

    def __init__(self, skeleton: dict[bytes, int]):
        self._skeleton = skeleton
        self._open = [_Node(b"", 0)]
        self._last = b""

    def add(self, path: bytes, first: int, n: int, ends: str) -> Iterator[tuple]:
        shared = 0
        most = min(len(path), len(self._last))
        while shared < most and path[shared : shared + _CODE] == self._last[shared : shared + _CODE]:
            shared += _CODE
        yield from self._close(shared // _CODE + 1)
        for end in range(shared + _CODE, len(path) + 1, _CODE):
            prefix = path[:end]
            self._open.append(_Node(prefix, self._skeleton.get(prefix)))
        node = self._open[-1]
        node.first, node.n, node.ends = first, n, ends
        self._last = path

    def end(self) -> Iterator[tuple]:
        yield from self._close(0)

    def _close(self, keep: int) -> Iterator[tuple]:
        while len(self._open) > keep:
            node = self._open.pop()
            depth = len(node.path) // _CODE
            if node.skeleton is None:
                node.leaves = node.leaves or 1
                node.saved += (node.n - 1) * _turn_chars(node.path)
                for row in node.waiting:
                    yield (*row[:4], node.first, *row[5:])
            parent = self._open[-1] if self._open else None
            above = parent.skeleton if parent else None
            row = (node.skeleton, above, node.first, depth, None,
                   node.n, node.children, node.leaves, node.saved, node.ends)
            if parent:
                parent.n += node.n
                parent.first = node.first if parent.first is None else min(parent.first, node.first)
                parent.children += node.skeleton is None
                parent.leaves += node.leaves
                parent.saved += node.saved
            if parent and above is None:
                parent.waiting.append(row)
            else:
                yield row


def _node_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(_NAMES)
    return pa.record_batch(
        [pa.array(c, kind) for c, kind in zip(columns, _ARROW, strict=True)], names=_NAMES)


def _whole_skeleton(shares: list, skeleton: dict[bytes, int]) -> list[tuple]:
    """The skeleton's finished nodes from the sums of their shares."""
    found = {row["skeleton"]: row.asDict() for row in shares}
    for path, number in reversed(skeleton.items()):  # the deepest first
        node = found.get(number)
        if node is None:  # without conversations there is no root
            continue
        node["n_leaves"] = node["n_leaves"] or 1
        if path:
            node["own"] = node.get("own", 0) + (node["n_convs"] - 1) * _turn_chars(path)
            parent = found[skeleton[path[:-_CODE]]]
            parent["n_children"] += 1
            parent["own"] = parent.get("own", 0) + node["own"]
            node["parent_conv_id"] = parent["conv_id"]
        node["saved_tokens"] += node.get("own", 0)
    return [tuple(node.get(name) for name in _NAMES) for node in found.values()]


def prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id",
    shard: int = SHARD,
) -> DataFrame:
    """One row per node: a beginning, of ``depth`` turns, that conversations share.

    Takes ``turn``, ``role`` and ``text`` of each conversation; ``conversations``
    may name further ones that have no turns.  Returns ``conv_id``, the smallest of
    the node's members; ``depth``; ``parent_conv_id``; ``n_convs``, its members;
    ``n_children``; ``n_leaves``, childless nodes from here down; ``saved_tokens``,
    the characters that need no second reading if every shared turn from here down
    is read once; ``ends_sha256``, of the sorted ids of the conversations that end
    here.  The root has depth 0 and no parent.

    Turns count in the order of ``turn``, nulls first, and in a fixed order where
    it is equal.  A null role or text counts as empty; rows without a key are left
    out, repeated rows are turns of their own.  A conversation travels as one value
    of 20 bytes a turn.  Other columns are ignored; no conversations give no rows.
    """
    spark = turns.sparkSession
    path = scratch_path(spark, "conversation_paths")
    _paths(turns, conversations, key).withColumn("hash", F.md5("path")).write.parquet(path)
    ends = (
        spark.read.parquet(path).select("hash", "k")
        .repartition("hash").sortWithinPartitions("hash", "k")
        .mapInArrow(_ends, "hash string, first long, n long, ends string")
    )
    different = spark.read.parquet(path).select("hash", "path").distinct()
    path = scratch_path(spark, "distinct_paths")
    different.join(ends, "hash").select("path", "first", "n", "ends").write.parquet(path)
    different = spark.read.parquet(path)

    shards = max(spark.sparkContext.defaultParallelism, 1 + different.count() // shard)
    shards = min(shards, MOST_SHARDS)
    drawn = (
        different.orderBy(F.xxhash64("path")).limit(DRAWN_PER_SHARD * shards)
        .select(F.substring("path", 1, SPLITTER_TURNS * _CODE)).collect()
    )
    cuts = splitters([bytes(row[0]) for row in drawn], shards)
    skeleton = skeleton_of(cuts)
    held = spark.sparkContext.broadcast((cuts, skeleton))  # bounded by the splitters' length

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard = [bisect_right(held.value[0], path) for path in batch.column(0).to_pylist()]
            yield pa.record_batch(
                [pa.array(shard, pa.int32()), *batch.columns],
                names=["shard", "path", "first", "n", "ends"])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, shard = None, None
        for batch in batches:
            out: list[tuple] = []
            for at, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if at != now:
                    out += shard.end() if shard else ()
                    now, shard = at, ShardWalk(held.value[1])
                out += shard.add(*row)
            yield _node_batch(out)
        if shard:
            yield _node_batch(list(shard.end()))

    path = scratch_path(spark, "trie_nodes")
    (
        different.mapInArrow(deal, "shard int, path binary, first long, n long, ends string")
        .repartition(shards, "shard").sortWithinPartitions("shard", "path")
        .mapInArrow(walk, _NODE).write.parquet(path)
    )
    nodes = spark.read.parquet(path)
    shares = (
        nodes.where(F.col("skeleton").isNotNull()).groupBy("skeleton").agg(
            F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
            *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
            F.coalesce(F.max(F.when(F.col("ends_sha256") != _NO_ENDS, F.col("ends_sha256"))),
                       F.lit(_NO_ENDS)).alias("ends_sha256"),
        ).collect()
    )
    top = spark.createDataFrame(_whole_skeleton(shares, skeleton), _NODE)
    parents = top.select(
        F.col("skeleton").alias("parent_skeleton"), F.col("conv_id").alias("_parent"))
    below = (
        spark.read.parquet(path).where(F.col("skeleton").isNull())
        .join(parents, "parent_skeleton", "left")
        .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_parent"))
    )
    return below.select(*_NAMES[2:]).unionByName(top.select(*_NAMES[2:]))
