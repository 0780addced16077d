"""Ingest of CSV exports: parse, quarantine, profile and stage as Parquet.

The first phase of a study. Export lines are classified once and kept in
memory (spilling to disk) while the good rows and the rejected lines are
written; the profile is then computed from the staged Parquet table, so later
phases never re-parse text.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens import operators as op
from fraudlens.operators.correlation import PAIRWISE
from fraudlens.schema import FRAUD_NAME, ID, LABEL, NORMAL_NAME, PROFILE_FEATURES, VARIABLES
from fraudlens.session import run_dir
from fraudlens.sources import (
    classify_lines,
    file_summary,
    parsed_rows,
    quarantine,
    read_parquet,
    read_text_lines,
    write_parquet,
)
from fraudlens.tables import CARD_TXN, CSV_LINES, load


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, CSV_LINES)


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed transaction rows of the CSV export lines, fields matched by header."""
    return parsed_rows(classify_lines(_lines(spark, data_dir)))


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV export lines that fail parsing, with the reason."""
    return quarantine(classify_lines(_lines(spark, data_dir)))


def csv_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: lines, parsed rows, rejected lines, skipped lines, header width."""
    return file_summary(classify_lines(_lines(spark, data_dir)))


def parquet_sink(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the staged table to a Parquet folder, replacing earlier output, and read it back."""
    path = out_dir or run_dir(spark, "sink")
    write_parquet(load(spark, data_dir, CARD_TXN), path)
    return read_parquet(spark, path)


def profile(staged: DataFrame, label: str = LABEL, features=PROFILE_FEATURES) -> DataFrame:
    """The ingest profile as ``(metric, name, value)`` rows.

    ``class_count`` per label value ('null' for NULL), ``class_total``,
    ``class_name_count`` per display name, and ``label_corr`` per feature.
    """
    y = F.col(label)
    counts = staged.groupBy(label).agg(F.count(F.lit(1)).cast("double").alias("value"))
    class_count = counts.select(
        F.lit("class_count").alias("metric"),
        F.coalesce(y.cast("string"), F.lit("null")).alias("name"),
        "value",
    )
    totals = staged.agg(
        F.count(F.lit(1)).cast("double").alias("all"),
        F.count_if(y == 1).cast("double").alias("fraud"),
    )
    named = totals.select(
        F.inline(
            F.array(
                F.struct(F.lit("class_total").alias("metric"), F.lit("all").alias("name"), F.col("all").alias("value")),
                F.struct(
                    F.lit("class_name_count").alias("metric"),
                    F.lit(FRAUD_NAME).alias("name"),
                    F.col("fraud").alias("value"),
                ),
                F.struct(
                    F.lit("class_name_count").alias("metric"),
                    F.lit(NORMAL_NAME).alias("name"),
                    (F.col("all") - F.col("fraud")).alias("value"),
                ),
            )
        )
    )
    corrs = op.target_correlations(staged, label, features, PAIRWISE).select(
        F.lit("label_corr").alias("metric"), F.col("feature").alias("name"), F.col("corr").alias("value")
    )
    return class_count.unionByName(named).unionByName(corrs)


def ingest(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Parse export lines, stage good rows and quarantine bad lines under ``out_dir``.

    Writes ``staged`` (id, V1..V28, Amount, Class) and ``quarantine`` as
    Parquet, replacing earlier output, and returns the profile of the staged
    table.
    """
    classified = classify_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_parquet(parsed_rows(classified).select(ID, *VARIABLES), f"{out_dir}/staged")
        write_parquet(quarantine(classified), f"{out_dir}/quarantine")
    finally:
        classified.unpersist()
    return profile(read_parquet(spark, f"{out_dir}/staged"))


def ingest_profile(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Phase 1 on the CSV exports of ``data_dir``: stage, quarantine, profile."""
    return ingest(spark, _lines(spark, data_dir), out_dir or run_dir(spark, "ingest"))


def ingest_exports(spark: SparkSession, exports: str, out_dir: str) -> DataFrame:
    """Phase 1 on CSV export files in storage (a path or glob Spark can read).

    Files are read as numbered lines, split across tasks like any text input,
    and then staged, quarantined and profiled as :func:`ingest` does.
    """
    return ingest(spark, read_text_lines(spark, exports), out_dir)
