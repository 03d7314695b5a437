"""Prepare a training corpus from ``documents``: filter, deduplicate, mask, mix and pack.

Each stage takes the documents that the one before kept and, but for the last, returns
documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aeolus.llm import mixing, packing, perplexity, secrets, simhash
from aeolus.llm.text import read_documents
from aeolus.session import scratch_dir


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose perplexity is usual for their language."""
    return perplexity.keep_usual(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced."""
    return secrets.scanner_for(docs).mask(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their places in training sequences."""
    return packing.pack(docs, packing.vocabulary())


STAGES = [
    ("keep good text", keep_good_text),
    ("drop near duplicates", drop_near_duplicates),
    ("mask secrets", mask_secrets),
    ("mix sources", mix_sources),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; every stage's result is written and read again."""
    docs, folder = read_documents(spark, sf_dir), scratch_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
