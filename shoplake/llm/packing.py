"""Pack tokenised documents into training sequences of a fixed length.

Each task packs its documents as they come, with best-fit over a fixed number
of open sequences.  The open ones are found through a bitset keyed by free
space; when one too many is open, the fullest is closed.  What tasks leave
part-filled is packed again the same way, so that more tasks do not mean more
half-empty sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm import text
from shoplake.llm.tokenizer import read_definition, word_ids
from shoplake.session import scratch_path

OPEN_SEQUENCES = 1024
#: Part-filled sequences that one task packs again.
REPACKED_PER_TASK = 50_000

_PIECES = (
    "piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
)


class BestFit:
    """Online best-fit over at most ``most_open`` open sequences of ``size`` tokens."""

    def __init__(self, size: int, first_id: int, most_open: int = OPEN_SEQUENCES):
        self._size = size
        self._next = first_id
        self._most_open = most_open
        self._free = 0  # bit f: a sequence with f free places is open
        self._by_free: dict[int, list[int]] = {}
        self._open = 0

    def place(self, length: int) -> tuple[int, int]:
        """The sequence and offset for the next piece, of 1 to ``size`` tokens."""
        fitting = self._free >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self._size, self._next
            self._next += 1
        if free > length:
            self._by_free.setdefault(free - length, []).append(sequence)
            self._free |= 1 << (free - length)
            self._open += 1
            if self._open > self._most_open:
                self._take((self._free & -self._free).bit_length() - 1)
        return sequence, self._size - free

    def _take(self, free: int) -> int:
        same = self._by_free[free]
        sequence = same.pop()
        if not same:
            self._free &= ~(1 << free)
        self._open -= 1
        return sequence


def _first_id() -> int:
    """Sequence ids of different tasks never meet."""
    return TaskContext.get().partitionId() << 33


def pack_documents(
    documents: DataFrame, tokenizer_path: str, size: int = 4096, end_id: int = 1,
    key: str = "doc_id", column: str = "text", ids: bool = False,
) -> DataFrame:
    """Cut and pack every document; one row per piece.

    A document is its token ids followed by ``end_id``.  Only documents of more
    than ``size`` tokens are cut, into pieces of ``size``.  Returns the key,
    ``piece`` (from 0), ``start`` (ids of the document before it), ``length``,
    ``ids_crc32``, ``sequence_id`` and its gapless ``offset`` there, and with
    ``ids`` the piece's token ids as little-endian 32-bit numbers.

    A null or empty text is the end id alone.  Repeated rows are packed once
    each, null keys stay null, other columns are ignored, and no documents give
    no rows.
    """
    spark = documents.sparkSession
    definition = read_definition(tokenizer_path)
    end = np.uint32(end_id).tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, cache = word_ids(definition)
        fit = BestFit(size, _first_id())
        for batch in batches:
            for row, data, offsets in text.blocks(batch.column(1)):
                starts, ends, hashes, bounds = tokenizer.words(data, offsets)
                found, ranges = cache(data, starts, ends, hashes)
                found, ranges = found.astype("<u4").tobytes(), (4 * ranges[bounds]).tolist()
                out: list[tuple] = []
                for i in range(len(offsets) - 1):
                    document = found[ranges[i] : ranges[i + 1]] + end
                    for n, at in enumerate(range(0, len(document), 4 * size)):
                        piece = document[at : at + 4 * size]
                        length = len(piece) // 4
                        place = fit.place(length)
                        crc = text.crc32_of(piece)
                        out.append((row + i, n, at // 4, length, crc, *place, piece))
                rows, n, start, length, crc, sequence, offset, piece = zip(*out, strict=True)
                columns = [
                    batch.column(0).take(pa.array(rows)), pa.array(n, pa.int32()),
                    *(pa.array(x, pa.int64()) for x in (start, length, crc, sequence, offset)),
                ]
                names = ["k", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
                if ids:
                    columns.append(pa.array(piece, pa.binary()))
                    names.append("ids")
                yield pa.record_batch(columns, names=names)

    kind = documents.schema[key].dataType.simpleString()
    packed = documents.select(key, column).mapInArrow(
        pack, f"k {kind}, {_PIECES}" + ", ids binary" * ids
    )
    # Written once: both the second packing and the result read these rows, and a
    # lost executor must not place the pieces differently.
    path = scratch_path(spark, "packed")
    packed.write.parquet(path)
    packed = spark.read.parquet(path)
    moved = _repack(packed, size)
    return (
        packed.join(moved, "sequence_id", "left")
        .withColumn("offset", F.col("offset") + F.coalesce("_shift", F.lit(0)))
        .withColumn("sequence_id", F.coalesce("_into", "sequence_id"))
        .select(F.col("k").alias(key), "piece", "start", "length", "ids_crc32", "sequence_id",
                "offset", *["ids"] * ids)
    )


def _repack(packed: DataFrame, size: int) -> DataFrame:
    """Where part-filled sequences go: (sequence_id, _into, _shift)."""
    spark = packed.sparkSession
    partial = (
        packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where(F.col("n") < size)
    )
    path = scratch_path(spark, "part_filled")
    partial.write.parquet(path)
    partial = spark.read.parquet(path)
    tasks = 1 + partial.count() // REPACKED_PER_TASK

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fit = BestFit(size, _first_id() | 1 << 32)
        for batch in batches:
            placed = [fit.place(n) for n in batch.column(1).to_pylist()]
            into, shift = zip(*placed, strict=True) if placed else ((), ())
            yield pa.record_batch(
                [batch.column(0), pa.array(into, pa.int64()), pa.array(shift, pa.int64())],
                names=["sequence_id", "_into", "_shift"],
            )

    return (
        partial.repartition(tasks, "sequence_id")
        .sortWithinPartitions(F.desc("n"), "sequence_id")
        .mapInArrow(pack, "sequence_id long, _into long, _shift long")
    )
