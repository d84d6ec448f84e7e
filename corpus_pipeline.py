"""Turn raw documents into packed training sequences.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame, which is
written and read again as the next stage's documents.  ``root`` is the folder
with the tables that stages look things up in: ``labels`` and ``benchmark``.
All stages but the last return the columns of their documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import decontamination, ngram_join, packing, quality_classifier, secret_scan
from shoplake.llm.jobs import quality_model
from shoplake.llm.tokenizer import default_tokenizer
from shoplake.session import scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the classifier finds more likely poor than good."""
    model = quality_model(docs, spark.read.parquet(f"{root}/labels.parquet"))
    scored = quality_classifier.score(docs, model, "_quality")
    return scored.where(F.col("_quality") >= 0.5).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return ngram_join.keep_one(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold too much benchmark text."""
    benchmark = spark.read.parquet(f"{root}/benchmark.parquet")
    return decontamination.remove_contaminated(docs, benchmark)


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace passwords, keys and live-looking tokens in the texts."""
    return secret_scan.mask_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 4096 tokens."""
    return packing.pack_documents(docs, default_tokenizer(), ids=True)


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", remove_benchmark_passages),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents`` under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "_"))
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
