"""The language of a text, by naive Bayes over hashed character n-grams.

Training counts every n-gram of every labelled document: each task adds up its
own counts per language, and Spark sums those in slices, so that no task holds
more than a slice of one language.  The log-probabilities then form a small
matrix that is sent to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm import text

SIZES = (2, 4)
SLICE = 1 << 12
#: Numbers in the broadcast matrix, at most; more languages share fewer buckets each.
MATRIX_CELLS = 1 << 22
UNDETERMINED = "und"

Model = tuple[list[str], np.ndarray, np.ndarray]  # languages, log n-gram and log prior


def _buckets(languages: int) -> int:
    return min(1 << 16, max(SLICE, 1 << (MATRIX_CELLS // max(1, languages)).bit_length() - 1))


def _ngrams(data, offsets, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for n, hashes, bounds in text.ngram_hashes(data, offsets, SIZES):
        yield ((hashes >> np.uint64(8 * n)) & np.uint64(buckets - 1)).astype(np.int64), bounds


def train(labelled: DataFrame, label: str = "lang", column: str = "text") -> Model:
    """Learn from all rows whose label is not null; null texts count as empty.

    Without such rows the model knows no language.
    """
    rows = labelled.where(F.col(label).isNotNull()).select(
        F.col(label).cast("string").alias("label"), F.col(column).alias("text")
    )
    priors = {r.label: r.n for r in rows.groupBy("label").agg(F.count("*").alias("n")).collect()}
    languages = sorted(priors)
    buckets = _buckets(len(languages))
    index = pa.array(languages, pa.string())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            of_row = pc.index_in(batch.column(0), index).to_numpy()
            for row, data, offsets in text.blocks(batch.column(1)):
                here = of_row[row : row + len(offsets) - 1]
                for used, bounds in _ngrams(data, offsets, buckets):
                    of_gram = np.repeat(here, np.diff(bounds))
                    for k in np.unique(here).tolist():
                        one = np.bincount(used[of_gram == k], minlength=buckets)
                        counts[k] = counts.get(k, 0) + one
        for k, total in counts.items():
            at = range(0, buckets, SLICE)
            yield pa.record_batch(
                [pa.array([k] * len(at), pa.int32()), pa.array(at, pa.int32()),
                 pa.array([total[i : i + SLICE].astype(np.int64).tobytes() for i in at])],
                names=["k", "first", "counts"],
            )

    def add(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLICE, np.int64)
        for batch in batches:
            for counts in batch.column("counts"):
                total += np.frombuffer(counts.as_py(), np.int64)
        yield pa.record_batch(
            [pa.array([key[0].as_py()], pa.int32()), pa.array([key[1].as_py()], pa.int32()),
             pa.array([total.tobytes()])],
            names=["k", "first", "counts"],
        )

    schema = "k int, first int, counts binary"
    slices = rows.mapInArrow(count, schema).groupBy("k", "first").applyInArrow(add, schema)
    ngrams = np.ones((len(languages), buckets))  # one more of each: nothing is impossible
    for r in slices.collect():
        ngrams[r.k, r.first : r.first + SLICE] += np.frombuffer(bytes(r.counts), np.int64)
    prior = np.array([priors[x] for x in languages], float)
    return (
        languages,
        np.log(ngrams / ngrams.sum(axis=1, keepdims=True)).astype(np.float32),
        np.log(prior / max(1, prior.sum())),
    )


def identify(
    documents: DataFrame, model: Model, key: str = "doc_id", column: str = "text"
) -> DataFrame:
    """One row per row of ``documents``: its key, ``lang_pred`` and ``score``.

    ``score`` is the probability of the predicted language, from 0 to 1.  A null
    text, one without any letter, or a model without languages gives ``und``
    with score 0.  Equally likely languages resolve to the first by name.  Repeated
    rows get equal results, other columns are ignored, and no rows give no rows.
    """
    spark = documents.sparkSession
    languages, ngrams, prior = model
    buckets = ngrams.shape[1]
    matrix = spark.sparkContext.broadcast(ngrams)  # bounded by MATRIX_CELLS

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds = np.tile(prior, (batch.num_rows, 1))
            for row, data, offsets in text.blocks(batch.column(1)):
                at = slice(row, row + len(offsets) - 1)
                for used, bounds in _ngrams(data, offsets, buckets):
                    for k in range(len(languages)):
                        odds[at, k] += text.row_sums(matrix.value[k][used], bounds)
            best = odds.argmax(axis=1)
            share = 1 / np.exp(odds - odds.max(axis=1, keepdims=True)).sum(axis=1)
            known = batch.column(2)
            names = pa.array(languages, pa.string()).take(pa.array(best))
            yield pa.record_batch(
                [batch.column(0), pc.if_else(known, names, UNDETERMINED),
                 pc.if_else(known, pa.array(share), 0.0)],
                names=["k", "lang_pred", "score"],
            )

    has_letter = F.coalesce(F.col(column).rlike(r"\p{L}"), F.lit(False))
    rows = documents.select(F.col(key).alias("k"), F.col(column), has_letter)
    if languages:
        kind = documents.schema[key].dataType.simpleString()
        rows = rows.mapInArrow(predict, f"k {kind}, lang_pred string, score double")
    else:
        rows = rows.select("k", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    return rows.withColumnRenamed("k", key)
