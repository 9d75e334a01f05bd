"""Prepare a corpus for training: from raw documents to packed token sequences.

Each stage is a function of (spark, docs, folder). Its result is written as
Parquet and read again as the next stage's documents, so a run that lost
machines repeats no more than one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm import decontamination, line_quality, near_duplicates, packing, repeated_passages
from ledgerlens.llm.common import limit_batches, read_table
from ledgerlens.session import checkpoint_dir


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat themselves or are too short, and lines that a host repeats everywhere."""
    return line_quality.keep_good_documents(docs)


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    limit_batches(spark)
    return near_duplicates.keep_one_of_each_group(docs)


def passage_removal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut out passages that an earlier document already has."""
    limit_batches(spark)
    return repeated_passages.keep_first_passages(docs)


def benchmark_removal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark in ``folder``."""
    return decontamination.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def sequence_packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise what is left and pack it into sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicate_removal),
    ("repeated_passages", passage_removal),
    ("decontamination", benchmark_removal),
    ("packing", sequence_packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``; returns the packed pieces."""
    docs = read_table(spark, folder, "documents")
    root = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
