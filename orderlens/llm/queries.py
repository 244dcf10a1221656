"""Corpus jobs over a folder that holds the tables as Parquet. Each takes (spark, folder) and covers whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.llm import (
    bpe, decontamination, embedding_dedup, fill_in_middle, html_text, language_id, packing, pii, quality, secrets, simhash,
    source_audit, warc,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of each other, so that one of each group can stay."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens each document has, with digests that prove ids and decoded text."""
    return bpe.token_report(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of each web page, without what surrounds it."""
    return html_text.extract_pages(_table(spark, folder, "pages"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Which vectors of a label are near copies, and which one of each group stays."""
    return embedding_dedup.near_duplicate_vectors(_table(spark, folder, "embeddings"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language each document is written in."""
    return language_id.predict_languages(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark items, word for word or with other numbers, names and units."""
    return decontamination.contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """What web archives of the pages hold once written and read back."""
    return warc.archive_report(_table(spark, folder, "pages"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data."""
    return pii.personal_data_report(_table(spark, folder, "documents"))


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds credentials."""
    return secrets.secret_report(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How good each document is by what labelled documents teach."""
    return quality.score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def fill_in_middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is cut and rearranged so that a model learns to fill gaps."""
    return fill_in_middle.fill_in_middle_report(_table(spark, folder, "documents"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language are apart in their words, and which words mark each."""
    return source_audit.audit_sources(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens stand in training sequences of 2,048 tokens."""
    return packing.packing_report(_table(spark, folder, "documents"))
