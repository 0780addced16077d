"""The text operators as jobs over a data folder: functions of (spark, folder)."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm import decontamination, filter_audit, host_quality, jaccard_join, language_id, line_dedup, merge_dropout
from fraudlens.llm import simhash, source_divergence, suffix_repeats, toxicity, window_repeats
from fraudlens.tables import load


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, by five-word shingles."""
    return jaccard_join.jaccard_components(load(spark, data_dir, "documents"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of every document that repeat an earlier line, nearly or exactly."""
    return line_dedup.line_report(load(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule measures and verdicts of all documents, their hosts' verdicts included."""
    return host_quality.quality_report(load(spark, data_dir, "documents"))


def exact_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share word for word."""
    return suffix_repeats.repeated_passages(load(spark, data_dir, "documents"))


def similar_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share nearly word for word."""
    return window_repeats.similar_passages(load(spark, data_dir, "documents"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores of all documents."""
    return toxicity.toxicity_report(load(spark, data_dir, "documents"), load(spark, data_dir, "labels"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every crawled page and every document.

    Pages bring markup, address and text. Documents bring text and their
    source, which serves as their host. The text model learns from the
    documents' own language labels.
    """
    docs = load(spark, data_dir, "documents")
    pages = language_id.page_evidence(load(spark, data_dir, "pages"))
    both = pages.select(F.lit(None).cast("bigint").alias("doc_id"), "page_id", "text", "declared", "host").union(
        docs.select("doc_id", F.lit(None).cast("bigint"), "text", F.lit(None).cast("string"), "source")
    )
    return language_id.identified(both, *language_id.text_model(docs))


def pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as SentencePiece pieces with merge-dropout."""
    return merge_dropout.encoded(load(spark, data_dir, "documents"), piece_model(tokenizer_dir))


def piece_model(tokenizer_dir: str | None = None) -> bytes:
    """The BPE model file of a tokenizer folder (default: ``TOKENIZER_DIR``)."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items, paraphrased ones included."""
    return decontamination.benchmark_leaks(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, by fingerprints that differ in two bits or fewer."""
    return simhash.simhash_components(load(spark, data_dir, "documents"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove from each language, in every order."""
    return filter_audit.interaction_audit(load(spark, data_dir, "documents"), load(spark, data_dir, "labels"))


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and which words mark a source."""
    return source_divergence.source_divergence(load(spark, data_dir, "documents"))
