"""A training corpus from raw documents: quality, copies, near copies, mix, tokens.

Each stage takes ``(spark, docs, folder)`` and works on everything its
predecessor kept. :func:`run` writes every stage's result as Parquet to the
session's shared scratch folder and gives the reread table to the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from workforce.llm.chunked_bpe import encode_documents
from workforce.llm.exact_dedup import drop_exact_copies
from workforce.llm.hyperminhash import drop_near_duplicates
from workforce.llm.line_frequency import clean_documents
from workforce.llm.poisson_mix import mix_sources
from workforce.llm.scratch import stored


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove page furniture and reject poor or depleted documents."""
    return clean_documents(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_exact_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares most of its five-word shingles."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    return mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return encode_documents(docs)


STAGES = [("quality", quality), ("exact_dedup", exact_dedup), ("near_dedup", near_dedup), ("mix", mix),
          ("encode", encode)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents`` table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline-{name}")
    return docs
