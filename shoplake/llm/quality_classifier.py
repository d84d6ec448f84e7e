"""Document quality from learned word and character n-gram vectors.

Every word and character n-gram hashes to one of a fixed number of learned
vectors.  A document is the mean of its vectors, and a softmax layer turns that
mean into the probability of good quality.  Labelled documents are few, so the
model is trained on the driver by stochastic gradient descent over a bounded
number of them; scoring is spread over all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.llm import text

BUCKETS = 1 << 16
DIMENSIONS = 8
SIZES = (3, 5)
#: The bucket of a word that repeats the one before it, whichever word it is.
REPEATED = 0
#: Labelled documents used for training, at most.
TRAINING_DOCUMENTS = 3000


def features(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of all words and n-grams of a block, with each document's range."""
    starts, ends, bounds = text.word_spans(data, offsets, text.NOT_SPACE)
    words = text.span_hashes(data, starts, ends)
    again = np.zeros(len(words), bool)
    again[1:] = words[1:] == words[:-1]
    again[bounds[:-1][bounds[:-1] < len(words)]] = False
    yield np.where(again, REPEATED, _bucket(words, 1)), bounds
    for n, hashes, ranges in text.ngram_hashes(data, offsets, SIZES):
        yield _bucket(hashes, n), ranges


def _bucket(hashes: np.ndarray, salt: int) -> np.ndarray:
    return ((hashes >> np.uint64(8 * (salt % 5))) & np.uint64(BUCKETS - 1)).astype(np.int64)


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(label, text) to (label, buckets, shares), the document's mean as a sparse row."""
    for batch in batches:
        labels, buckets, shares = [], [], []
        for i in range(batch.num_rows):
            bag = np.zeros(BUCKETS, np.int64)
            for _, data, offsets in text.blocks(batch.column(1).slice(i, 1)):
                for used, _ in features(data, offsets):
                    bag += np.bincount(used, minlength=BUCKETS)
            used = np.flatnonzero(bag)
            labels.append(batch.column(0)[i].as_py())
            buckets.append(used.astype(np.int32).tobytes())
            shares.append((bag[used] / max(1, bag.sum())).astype(np.float32).tobytes())
        yield pa.record_batch(
            [pa.array(labels, pa.int32()), pa.array(buckets), pa.array(shares)],
            names=["label", "buckets", "shares"],
        )


def train(
    documents: DataFrame, labels: DataFrame, label: str = "quality", column: str = "text",
    key: str = "doc_id", most: int = TRAINING_DOCUMENTS,
    epochs: int = 3, rate: float = 2.0, seed: int = 1,
) -> np.ndarray:
    """Learn from documents labelled 0 or 1; returns one score per bucket, then the bias.

    The output layer is linear in the mean vector, so the learned vectors fold
    into a single number per bucket: a document's log-odds are their mean.  Of
    more than ``most`` labels, about so many are drawn by a hash of their key.
    Without any labelled document all documents score 0.5.
    """
    labels = labels.where(F.col(label).isin(0, 1)).select(key, F.col(label).cast("int"))
    share = (most << 30) // max(most, labels.count())
    drawn = labels.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < share)
    rows = (
        documents.select(key, column).join(F.broadcast(drawn), key)  # bounded by ``most``
        .select(label, column)
        .mapInArrow(_bags, "label int, buckets binary, shares binary")
        .collect()
    )
    bags = sorted((r.label, bytes(r.buckets), bytes(r.shares)) for r in rows)
    return descend(bags, epochs, rate, seed)


def descend(
    bags: list[tuple[int, bytes, bytes]], epochs: int, rate: float, seed: int
) -> np.ndarray:
    """Stochastic gradient descent over (label, buckets, shares), one document a step."""
    draw = np.random.default_rng(seed)
    vectors = draw.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    output = draw.normal(0, 0.1, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    steps = epochs * len(bags)
    for step in range(steps):
        if step % len(bags) == 0:
            order = draw.permutation(len(bags))
        wanted, used, share = bags[order[step % len(bags)]]
        used, share = np.frombuffer(used, np.int32), np.frombuffer(share, np.float32)
        mean = share @ vectors[used]
        odds = mean @ output + bias
        error = np.exp(odds - odds.max())
        error /= error.sum()
        error[wanted] -= 1
        now = rate * (1 - step / steps)
        back = output @ error
        output -= now * np.outer(mean, error)
        bias -= 0.05 * now * error
        # A bucket's share of a document is tiny; scaled up, rare features learn too.
        vectors[used] -= np.outer(now * np.sqrt(share), back)
    if not bags:
        return np.zeros(BUCKETS + 1, np.float32)
    difference = output[:, 1] - output[:, 0]
    return np.append(vectors @ difference, bias[1] - bias[0]).astype(np.float32)


def score(
    documents: DataFrame, model: np.ndarray, name: str = "quality_score",
    column: str = "text", keep: list[str] | None = None,
) -> DataFrame:
    """The rows of ``documents`` with their probability of good quality as ``name``.

    Returns the columns in ``keep`` (all, if not given); one already called
    ``name`` is replaced.  A null or empty text scores by the model's bias alone,
    repeated rows score alike, and no rows give no rows.
    """
    weights, bias = model[:-1], float(model[-1])
    keep = [c for c in (documents.columns if keep is None else keep) if c != name]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, n = np.zeros(batch.num_rows), np.zeros(batch.num_rows)
            for row, data, offsets in text.blocks(batch.column(column)):
                at = slice(row, row + len(offsets) - 1)
                for buckets, bounds in features(data, offsets):
                    total[at] += text.row_sums(weights[buckets], bounds)
                    n[at] += np.diff(bounds)
            scores = pa.array(1 / (1 + np.exp(-total / np.maximum(n, 1) - bias)))
            yield pa.record_batch([*map(batch.column, keep), scores], names=[*keep, name])

    schema = T.StructType([*(documents.schema[c] for c in keep), T.StructField(name, T.DoubleType())])
    return documents.select(*dict.fromkeys([*keep, column])).mapInArrow(apply, schema)
