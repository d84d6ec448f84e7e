"""Shared beginnings of chat turns made up for the tests, against all prefixes one by one."""

import hashlib
import random

from shoplake.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, path string, n int"


def all_prefixes(rows, ids=()):
    """Every node from the members of every prefix."""
    conversations = {i: [] for i in ids}
    for conv, turn, role, text in rows:
        if conv is not None:
            conversations.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(own)) for c, own in conversations.items()}
    members = {}
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members.setdefault(path[:d], set()).add(c)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)

    def below(node):  # leaves, saved
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        sums = [below(c) for c in children.get(node, ())]
        return sum(s[0] for s in sums) or 1, own + sum(s[1] for s in sums)

    out = []
    for node, own in members.items():
        ends = ",".join(str(c) for c in sorted(own) if paths[c] == node)
        out.append((
            min(own), len(node), min(members[node[:-1]]) if node else None, len(own),
            len(children.get(node, ())), *below(node), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(map(str, out))


def nodes(spark, rows, ids=None, **how):
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], TURNS)
    others = None if ids is None else spark.createDataFrame([(i, "x") for i in ids], "conv_id long, k string")
    return sorted(str(tuple(r)) for r in prefix_trie(frame, others, **how).collect())


def made_up(n, seed):
    draw = random.Random(seed)
    rows = []
    for conv in range(n):
        if conv % 3 == 0:  # a third of all conversations are the same
            turns = ["Hello", "Hi", "Bye"]
        elif conv % 3 == 1:  # and a third begin alike, for longer than a splitter keeps
            turns = [*["again"] * 70, *draw.choices(["a", "bé", ""], k=draw.randrange(4))]
        else:
            turns = draw.choices(["Hello", "a", "bé", "", None], k=draw.randrange(1, 6))
        rows += [(conv, at, ("user", "assistant")[at % 2], text) for at, text in enumerate(turns)]
    draw.shuffle(rows)
    return rows


def test_nodes_match_all_prefixes(spark):
    rows = made_up(300, 1)
    assert nodes(spark, rows, shard=10) == all_prefixes(rows)


def test_odd_turns(spark):
    rows = [(1, None, None, "x"), (1, 0, "user", None), (2, 0, "use", "rx"), (2, 1, "user", "x"),
            (None, 0, "user", "x"), (3, 0, "user", ""), (3, 0, "user", ""), (-4, 5, "user", "é" * 100_000)]
    assert nodes(spark, rows, [2, 7, 8, 7]) == all_prefixes(rows, [2, 7, 8])
    assert nodes(spark, [], [5, 6]) == all_prefixes([], [5, 6])
    assert nodes(spark, []) == []
