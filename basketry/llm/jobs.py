"""One callable per corpus job: ``job(spark, tables_dir) -> DataFrame``.

``tables_dir`` is a folder holding ``documents``, ``pages``, ``benchmark``,
``embeddings`` and ``conversations`` as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import (
    bpe, decontamination, embedding_whitening, html_text, language_id, line_dedup,
    line_report, near_duplicates, personal_data, quality, secret_scan, token_alignment, url_filter,
)
from basketry.paths import join_path
from basketry.tables import read_table

# Verdicts kept by people for whole sites; the longest fitting rule decides.
SITE_RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# The two tokenizers whose tokens are aligned with each other.
ALIGNED_VOCABULARIES = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from two thirds of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    samples = language_id.sample_languages(docs.filter(~language_id.is_held_out()))
    return language_id.identify_languages(docs, samples).select(
        "doc_id", language_id.is_held_out().alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts, distances from the language and the verdict per document."""
    return quality.judge_quality(read_table(spark, tables_dir, "documents"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every crawled page by its URL."""
    return url_filter.judge_urls(read_table(spark, tables_dir, "pages"), SITE_RULES)


def tokenized(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Documents encoded with the vocabulary of ``tokenizer_dir`` (default: ``TOKENIZER_DIR``)."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    rank_file = bpe.read_rank_file(docs.sparkSession, join_path(folder, VOCABULARY))
    return bpe.encode_documents(docs, rank_file)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document's encoding and its decoding."""
    return tokenized(read_table(spark, tables_dir, "documents")).drop("token_ids")


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials found in every document."""
    docs = read_table(spark, tables_dir, "documents")
    return secret_scan.secret_digest(secret_scan.find_secrets(docs))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data found in every document."""
    docs = read_table(spark, tables_dir, "documents")
    return personal_data.personal_data_digest(personal_data.find_personal_data(docs))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of each document that repeat an earlier line; no row where none does."""
    return line_dedup.find_repeated_lines(read_table(spark, tables_dir, "documents"))


def repeated_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that repeat over all documents, with counts and rank."""
    return line_report.repeated_line_report(read_table(spark, tables_dir, "documents"))


def benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that each document contains."""
    return decontamination.find_benchmark_overlaps(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicates.find_near_duplicates(
        read_table(spark, tables_dir, "documents"), near_duplicates.SketchSettings(shingle_words=2))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document."""
    files = (bpe.read_rank_file(spark, join_path(os.environ["TOKENIZER_DIR"], name))
             for name in ALIGNED_VOCABULARIES)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = token_alignment.align_tokenizers(read_table(spark, tables_dir, "documents"), *files)
    return token_alignment.with_link_counts(
        aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every crawled page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return html_text.extract_main_text(pages).drop("html")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the 32 principal components of all embeddings, at unit variance."""
    return embedding_whitening.whitened_components(
        read_table(spark, tables_dir, "embeddings")).select(
        "vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error")
