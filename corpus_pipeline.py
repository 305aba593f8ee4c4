"""From raw documents to token files: the corpus pipeline, stage by stage.

Each stage takes the documents that the stage before it kept.  ``run`` writes
every stage's result as Parquet in the session's shared folder and reads it
back, so a failed stage starts again from the last finished one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from laptrace.llm import contamination, jobs, language, mixing, simhash
from laptrace.llm.staging import staged


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text in any language."""
    return language.keep_known(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return simhash.keep_one_of_each(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return contamination.remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin documents so that sources reach their target weights."""
    return mixing.mix_sources(docs)


def token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Store the documents' token ids, and list each document as read back from the files."""
    return jobs.store_tokens(docs)


STAGES = [
    ("known_language", known_language),
    ("without_near_duplicates", without_near_duplicates),
    ("without_benchmark_passages", without_benchmark_passages),
    ("mixed_sources", mixed_sources),
    ("token_files", token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
