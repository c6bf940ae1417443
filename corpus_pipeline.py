"""From raw documents to training tokens: the stages of the corpus pipeline.

Each stage takes ``(spark, docs, tables_dir)`` and returns what it keeps;
:func:`run` writes every result as Parquet and hands it to the next stage.
All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.llm import decontamination, jobs, line_dedup, near_duplicates, quality
from basketry.session import scratch_path
from basketry.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document, or they themselves, already had."""
    return line_dedup.drop_repeated_lines(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no item of the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def training_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of the remaining documents, with digests of the ids and of the decoded text."""
    return jobs.tokenized(docs)


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_repeated_lines),
    ("near-duplicate removal", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_passages),
    ("byte-level BPE", training_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus-stage")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
