"""Ready-to-run jobs over a folder of training data.

Each job takes ``(spark, root)``, where ``root`` holds ``documents.parquet``,
``pages.parquet`` and the other tables, and applies one operator to the whole
table with its production settings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import (
    decontamination,
    exact_search,
    html_extraction,
    language_id,
    license_scan,
    nearest_neighbours,
    ngram_join,
    packing,
    quality_classifier,
    secret_scan,
    token_counts,
)
from shoplake.llm.text import learning_fold
from shoplake.llm.tokenizer import default_tokenizer


def _read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def quality_model(documents: DataFrame, labels: DataFrame):
    """The classifier learned from labelled documents outside the held-out third."""
    labels = labels.where(learning_fold(F.col("doc_id"), 3) != 1)
    return quality_classifier.train(documents, labels)


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; a third of the labels is held out to measure accuracy."""
    documents = _read(spark, root, "documents")
    model = quality_model(documents, _read(spark, root, "labels"))
    scores = quality_classifier.score(documents, model, "score", keep=["doc_id"])
    return scores.select(
        "doc_id", (learning_fold(F.col("doc_id"), 3) == 1).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return packing.pack_documents(_read(spark, root, "documents"), default_tokenizer())


def count_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2048 tokens."""
    return token_counts.count_tokens(_read(spark, root, "documents"), default_tokenizer())


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; a fifth of the labels is held out to measure accuracy."""
    documents = _read(spark, root, "documents")
    held_out = learning_fold(F.col("doc_id"), 5) == 0
    model = language_id.train(documents.where(~held_out))
    return language_id.identify(documents, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def find_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats benchmark items word for word."""
    return decontamination.find_contamination(
        _read(spark, root, "documents"), _read(spark, root, "benchmark")
    )


def scan_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licenses named in every document, with the places of exact phrases."""
    return license_scan.scan_licenses(_read(spark, root, "documents"))


def scan_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Passwords, keys and tokens in every document, with their places."""
    return secret_scan.scan_secrets(_read(spark, root, "documents")).drop(
        "text_hash", "loose_values"
    )


def find_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest_neighbours.nearest_neighbours(_read(spark, root, "embeddings"))


def find_highest_scores(spark: SparkSession, root: str) -> DataFrame:
    """The 20 others with the highest inner product for every twentieth embedding, exact."""
    return exact_search.highest_scores(_read(spark, root, "embeddings"))


def extract_pages(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return html_extraction.extract_text(_read(spark, root, "pages"))


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Documents of which at least 80 % of the five-word sequences agree, in groups."""
    return ngram_join.near_duplicates(_read(spark, root, "documents"))
