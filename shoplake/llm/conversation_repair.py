"""Repair the structure of conversations at the lowest cost.

A sound conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn.  Rows are kept, given another role or deleted, and
empty turns are inserted, so that the edits cost least.

The costs of finishing soundly from each of the four places a conversation can be
in form a vector.  Reduced by their smallest entry, only a few different vectors
occur, so tables hold what any of them becomes before any block of four rows.  A
conversation is read from its end, one look-up a block.  Then its blocks are
opened one after another from the start, and the edits written down.  With the
costs goes the alphabetical order of the edits behind them, so that ties are
settled for the whole conversation and not row by row.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, RENAME, DELETE, INSERT = "KRDI"
RENAME_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3

#: Places in a conversation: nothing yet, after the system, a user or an assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
#: Where a kept turn leads, by the first letter of its role.
_KEPT = {
    "s": {_START: _SYSTEM},
    "u": {_START: _USER, _SYSTEM: _USER, _ASSISTANT: _USER},
    "a": {_USER: _ASSISTANT},
}
#: Where an inserted or renamed turn leads: it gets the one role that can follow.
_ADDED = (_USER, _USER, _ASSISTANT, _USER)
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}

#: A row is 0 to 3 for its role, plus 4 if truncated; or it must go; or it is padding.
_LETTERS = "sua"
_MUST_GO, _PADDING, _SYMBOLS = 8, 9, 10
BLOCK = 4

FAULTS = ("blank", "duplicate", "truncated")
_WHITE = " \t\n\x0b\x0c\r"

Vector = tuple[tuple[int, ...], tuple[int, ...]]
#: Costs after the last row, and the order of the edits they stand for.
_END: Vector = ((0, 6, 3, 0), (0, 2, 1, 0))


def _before(after: Vector, symbol: int) -> tuple[int, Vector, list[tuple[str, int]]]:
    """The vector before a row: what it was reduced by, itself, and the edits and next places."""
    costs, ranks = after
    if symbol == _PADDING:
        return 0, after, [("", place) for place in range(4)]
    best = []
    for place in range(4):
        options = [(DELETE_COST + costs[place], DELETE, ranks[place], place)]
        if symbol != _MUST_GO:
            extra = TRUNCATED_COST * (symbol >= 4)
            kept = _KEPT.get((_LETTERS + " ")[symbol % 4], {}).get(place)
            if kept is not None:
                options.append((extra + costs[kept], KEEP, ranks[kept], kept))
            added = _ADDED[place]
            options.append((RENAME_COST + extra + costs[added], RENAME, ranks[added], added))
        best.append(min(options))
    for _ in range(4):
        for place in range(4):
            cost, edits, rank, to = best[_ADDED[place]]
            best[place] = min(best[place], (INSERT_COST + cost, INSERT + edits, rank, to))
    least = min(b[0] for b in best)
    order = sorted({b[1:3] for b in best})
    vector = tuple(b[0] - least for b in best), tuple(order.index(b[1:3]) for b in best)
    return least, vector, [(b[1], b[3]) for b in best]


class BlockTables:
    """What every vector becomes before every block of rows, and at which cost."""

    def __init__(self) -> None:
        self.vectors = [_END]
        index, rows = {_END: 0}, []
        for vector in self.vectors:  # grows while it is read
            row = []
            for symbol in range(_SYMBOLS):
                least, before, _ = _before(vector, symbol)
                if before not in index:
                    index[before] = len(self.vectors)
                    self.vectors.append(before)
                row.append((index[before], least))
            rows.append(row)
        one, one_cost = np.array(rows).transpose(2, 0, 1)
        self.one = one
        following, cost = one, one_cost
        for _ in range(BLOCK - 1):
            cost = (cost[:, None, :] + one_cost[following].transpose(0, 2, 1)).reshape(len(one), -1)
            following = one[following].transpose(0, 2, 1).reshape(len(one), -1)
        self.following, self.cost = following.tolist(), cost.tolist()

    @lru_cache(maxsize=200_000)
    def open(self, vector: int, block: int, place: int) -> tuple[str, int]:
        """The edits of a block entered at ``place``, and where they lead."""
        symbols, after = [int(s) for s in f"{block:0{BLOCK}d}"], []
        for symbol in reversed(symbols):
            after.append(vector)
            vector = self.one[vector, symbol]
        edits = []
        for symbol, vector in zip(symbols, reversed(after), strict=True):
            own, place = _before(self.vectors[vector], symbol)[2][place]
            edits.append(own)
        return "".join(edits), place


@lru_cache(maxsize=1)
def block_tables() -> BlockTables:
    return BlockTables()


def cheapest_edits(symbols: bytes) -> tuple[int, str]:
    """The lowest cost for rows given as symbols, and the first of its edits in ASCII order."""
    tables = block_tables()
    padded = np.full(-len(symbols) % BLOCK + len(symbols), _PADDING, np.uint8)
    padded[len(padded) - len(symbols) :] = np.frombuffer(symbols, np.uint8)
    blocks = padded.reshape(-1, BLOCK) @ (_SYMBOLS ** np.arange(BLOCK)[::-1])
    vector, cost, after = 0, 0, array("H")
    for block in blocks[::-1].tolist():
        after.append(vector)
        cost += tables.cost[vector][block]
        vector = tables.following[vector][block]
    cost += tables.vectors[vector][0][_START]
    place, edits = _START, []
    for block, vector in zip(blocks.tolist(), reversed(after), strict=True):
        own, place = tables.open(vector, block, place)
        edits.append(own)
    while place in (_SYSTEM, _USER):
        edits.append(INSERT)
        place = _ADDED[place]
    return cost, "".join(edits)


class _Conversation:
    """One conversation as it passes: first its rows' faults, then its texts."""

    def __init__(self, key) -> None:
        self.key = key
        self.counts = dict.fromkeys(FAULTS, 0)
        self.illegal = self.turns = 0
        self.cost, self.edits = 0, ""
        self._symbols = bytearray()
        self._initial = self._first = self._last = None
        self._decided = False
        self._at, self._place = 0, _START

    def see(self, turn: int | None, role: str, fault: str) -> None:
        initial = role[:1]
        if self._initial is not None and self._initial + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self._initial = initial
        if turn is not None and turn != self._last:
            self.turns += 1
            self._first, self._last = (turn if self._first is None else self._first), turn
        if fault:
            self.counts[fault] += 1
        if fault in ("blank", "duplicate"):
            self._symbols.append(_MUST_GO)
        else:
            kind = _LETTERS.index(initial) if initial and initial in _LETTERS else 3
            self._symbols.append(kind + 4 * (fault == "truncated"))

    @property
    def gaps(self) -> int:
        return self._last - self._first + 1 - self.turns if self.turns else 0

    def _add(self) -> str:
        self._place = _ADDED[self._place]
        return _ROLES[self._place]

    def _inserted(self) -> Iterator[tuple[str, str, str]]:
        while self.edits[self._at : self._at + 1] == INSERT:
            self._at += 1
            yield INSERT, self._add(), ""

    def repair(self, role: str, text: str) -> Iterator[tuple[str, str, str]]:
        """(edit, role, text) of the row and of what is inserted before it."""
        if not self._decided:
            self.cost, self.edits = cheapest_edits(bytes(self._symbols))
            self._decided = True
        yield from self._inserted()
        edit = self.edits[self._at]
        self._at += 1
        if edit == KEEP:
            self._place = _KEPT[role[0]][self._place]
        elif edit == RENAME:
            role = self._add()
        yield edit, role, text

    def end(self) -> Iterator[tuple[str, str, str]]:
        return self._inserted()


def _in_order(rows: DataFrame, key: str) -> DataFrame:
    """Every conversation's rows twice: all with their faults first, then all with their texts.

    So a task can decide on the edits before it meets the texts, and never holds
    more than one byte a row of a conversation, however long that is.
    """
    rows = rows.select(
        F.col(key).alias("k"), F.col("turn").cast("long").alias("turn"),
        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")),
    )
    order = Window.partitionBy("k").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    again = Window.partitionBy("k", "role", "text").orderBy("at")
    trimmed = F.rtrim("text", F.lit(_WHITE))
    fault = (
        F.when(trimmed == "", "blank").when(F.row_number().over(again) > 1, "duplicate")
        .when(~F.substring(trimmed, -1, 1).isin(".", "!", "?"), "truncated").otherwise("")
    )
    return (
        rows.withColumn("at", F.row_number().over(order)).withColumn("fault", fault)
        .withColumn("texts", F.explode(F.array(F.lit(False), F.lit(True))))
        .withColumn("text", F.when(F.col("texts"), F.col("text")))
        .sortWithinPartitions("k", "texts", "at")
        .select("k", "texts", "turn", "role", "fault", "text")
    )


def _conversations(batches: Iterator[pa.RecordBatch]):
    """(conversation, its repaired rows) one after another; read the rows before going on."""
    rows = (
        row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True)
    )
    row = next(rows, None)

    def repaired(conversation: _Conversation):
        nonlocal row
        while row is not None and row[0] == conversation.key and row[1]:
            yield from conversation.repair(row[3], row[5])
            row = next(rows, None)
        yield from conversation.end()

    while row is not None:
        conversation = _Conversation(row[0])
        while not row[1]:
            conversation.see(row[2], row[3], row[4])
            row = next(rows)
        yield conversation, repaired(conversation)


def _batches(rows: Iterator[tuple], names: list[str], key: pa.DataType, kinds: list[pa.DataType]):
    """Record batches of about a megabyte of text, or 10,000 rows."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1])
        if len(held) == 10_000 or size > 1 << 20:
            yield _batch(held, names, [key, *kinds])
            held, size = [], 0
    if held:
        yield _batch(held, names, [key, *kinds])


def _batch(rows: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.record_batch(
        [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], names=names)


def _key_type(rows: DataFrame, key: str) -> tuple[str, pa.DataType]:
    from pyspark.sql.pandas.types import to_arrow_type

    kind = rows.schema[key].dataType
    return kind.simpleString(), to_arrow_type(kind)


def repair_conversations(rows: DataFrame, key: str = "conv_id") -> DataFrame:
    """The repaired turns of all conversations, and the deleted ones with their edit.

    Takes ``turn``, ``role`` and ``text`` of each conversation.  Its rows count in
    the order of ``turn`` (nulls first), then role and text.  Blank texts and rows
    whose role and text came before are deleted; a text that does not end in
    ``.``, ``!`` or ``?`` is truncated and costs extra if it stays.  Returns the
    key, ``position`` from 0, ``edit`` (K kept, R role changed, D deleted, I
    inserted), ``role`` and ``text``.

    A null role or text counts as empty, null keys as one conversation.  Other
    columns are ignored, and no rows give no rows.
    """
    name, arrow = _key_type(rows, key)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = (
            (conversation.key, n, *turn)
            for conversation, repaired in _conversations(batches) for n, turn in enumerate(repaired)
        )
        names = ["k", "position", "edit", "role", "text"]
        yield from _batches(turns, names, arrow, [pa.int64(), *[pa.string()] * 3])

    out = f"k {name}, position long, edit string, role string, text string"
    return _in_order(rows, key).mapInArrow(repair, out).withColumnRenamed("k", key)


def repair_report(rows: DataFrame, key: str = "conv_id") -> DataFrame:
    """What :func:`repair_conversations` finds and does, one row per conversation.

    ``gaps``: turn numbers missing between the first and the last.  ``blank``,
    ``duplicate`` and ``truncated``: rows by their first fault.  ``illegal``:
    neighbouring rows whose roles cannot follow each other.  ``cost`` and
    ``audit``: the edits' cost and letters.  ``repaired_sha256``: of the remaining
    turns, each as ``role:text``, one a line.
    """
    name, arrow = _key_type(rows, key)
    counts = ["gaps", *FAULTS, "illegal", "cost"]

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(
            found(batches), ["k", *counts, "repaired_sha256", "audit"], arrow,
            [*[pa.int64()] * len(counts), *[pa.string()] * 2])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conversation, repaired in _conversations(batches):
            digest, between = hashlib.sha256(), b""
            for edit, role, text in repaired:
                if edit != DELETE:
                    digest.update(between + f"{role}:{text}".encode())
                    between = b"\n"
            c = conversation
            yield (c.key, c.gaps, *c.counts.values(), c.illegal, c.cost, digest.hexdigest(), c.edits)

    out = f"k {name}, {', '.join(f'{c} long' for c in counts)}, repaired_sha256 string, audit string"
    return (
        _in_order(rows, key).mapInArrow(report, out)
        .select(F.col("k").alias(key), *counts, "audit", "repaired_sha256")
    )
