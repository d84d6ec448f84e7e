"""Tokens per document, for budgets and length limits.

Counting looks each word's token count up in two tiers.  The first is one
compact table of the corpus's frequent words, sent to every task; the second is
a cache in each worker, filled by the tokenizer library.  Words are never
shuffled: the frequent words come from fixed-size tables that tasks build over
all documents and that are merged slot by slot.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shoplake.llm import text
from shoplake.llm.tokenizer import WordTokenizer, read_definition, word_lengths

#: Slots of the table of frequent words, and the longest word (in bytes) it holds.
SLOTS = 1 << 15
LONGEST = 24

Table = tuple[np.ndarray, np.ndarray, np.ndarray]  # per slot: hash, weight, word


def empty_table() -> Table:
    return np.zeros(SLOTS, np.uint64), np.zeros(SLOTS, np.int64), np.zeros(SLOTS, f"S{LONGEST}")


def merge_tables(a: Table, b: Table) -> Table:
    """Per slot: equal words add up, of different ones the heavier keeps the difference."""
    same = a[0] == b[0]
    heavier = a[1] >= b[1]
    weight = np.where(same, a[1] + b[1], np.abs(a[1] - b[1]))
    return np.where(heavier, a[0], b[0]), weight, np.where(heavier, a[2], b[2])


def block_table(data, starts, ends, hashes) -> Table:
    """The most frequent word of each slot in one block of texts."""
    table = empty_table()
    found, at, counts = np.unique(hashes, return_index=True, return_counts=True)
    order = np.argsort(counts, kind="stable")
    found, at, counts = found[order], at[order], counts[order]
    slots = (found & np.uint64(SLOTS - 1)).astype(np.int64)
    winner = np.full(SLOTS, -1)
    winner[slots] = np.arange(len(slots))  # the last, most frequent one stays
    used = np.flatnonzero(winner >= 0)
    pick = winner[used]
    start, size = starts[at[pick]], (ends - starts)[at[pick]]
    reach = np.arange(LONGEST)
    letters = data[np.minimum(start[:, None] + reach, len(data) - 1)]
    letters = np.where(reach < size[:, None], letters, 0).astype(np.uint8)
    words = np.ascontiguousarray(letters).view(f"S{LONGEST}").ravel()
    whole = np.char.str_len(words) == size
    used, pick, words = used[whole], pick[whole], words[whole]
    table[0][used], table[1][used], table[2][used] = found[pick], counts[pick], words
    return table


def frequent_words(texts: DataFrame, definition: str) -> Table:
    """One table over all rows of the one-column ``texts``, of fixed size."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, table = WordTokenizer(definition), empty_table()
        for batch in batches:
            for _, data, offsets in text.blocks(batch.column(0)):
                starts, ends, hashes, _ = tokenizer.words(data, offsets)
                if len(starts):
                    table = merge_tables(table, block_table(data, starts, ends, hashes))
        yield pa.record_batch({"t": [b"".join(column.tobytes() for column in table)]})

    def unpack(row) -> Table:
        raw = bytes(row[0])
        return (
            np.frombuffer(raw, np.uint64, SLOTS),
            np.frombuffer(raw, np.int64, SLOTS, 8 * SLOTS),
            np.frombuffer(raw, f"S{LONGEST}", SLOTS, 16 * SLOTS),
        )

    tables = texts.mapInArrow(summarise, "t binary").rdd.map(unpack)
    return tables.treeAggregate(empty_table(), merge_tables, merge_tables)


def count_tokens(
    documents: DataFrame, tokenizer_path: str, limit: int = 2048,
    key: str = "doc_id", column: str = "text",
) -> DataFrame:
    """One row per row of ``documents``: its key, n_bytes, n_tokens and over_limit.

    ``n_tokens`` is what the tokenizer file's library gives for the whole text,
    without added tokens; ``over_limit`` says whether it exceeds ``limit``.  A
    null text counts as empty, with 0 tokens.  Repeated rows give repeated rows,
    null keys stay null, and other columns are ignored.
    """
    definition = read_definition(tokenizer_path)
    hashes, weights, words = frequent_words(documents.select(column), definition)
    used = np.flatnonzero(weights > 0)
    encoded = WordTokenizer(definition).encode([w.decode("utf-8", "replace") for w in words[used]])
    lengths = np.zeros(SLOTS, np.int64)
    lengths[used] = [len(ids) for ids in encoded]
    held = np.zeros(SLOTS, bool)
    held[used] = True
    # A fixed number of slots, so the size of what is sent is bounded.
    frequent = documents.sparkSession.sparkContext.broadcast((hashes, held, lengths))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, cache = word_lengths(definition)
        slot_hash, slot_held, slot_length = frequent.value
        for batch in batches:
            total = np.zeros(batch.num_rows, np.int64)
            for row, data, offsets in text.blocks(batch.column(1)):
                starts, ends, found, bounds = tokenizer.words(data, offsets)
                slots = (found & np.uint64(SLOTS - 1)).astype(np.int64)
                n = slot_length[slots]
                miss = np.flatnonzero((slot_hash[slots] != found) | ~slot_held[slots])
                n[miss] = cache(data, starts[miss], ends[miss], found[miss])
                sums = np.concatenate([[0], np.cumsum(n)])
                total[row : row + len(offsets) - 1] = sums[bounds[1:]] - sums[bounds[:-1]]
            size = pc.fill_null(pc.binary_length(batch.column(1)), 0).cast(pa.int64())
            yield pa.record_batch(
                [batch.column(0), size, pa.array(total), pa.array(total > limit)],
                names=["k", "n_bytes", "n_tokens", "over_limit"],
            )

    kind = documents.schema[key].dataType.simpleString()
    schema = f"k {kind}, n_bytes long, n_tokens long, over_limit boolean"
    return documents.select(key, column).mapInArrow(count, schema).withColumnRenamed("k", key)
