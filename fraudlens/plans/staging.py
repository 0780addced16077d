"""Staging of landed transactions: upserts by id and exactly-once file appends.

``card_txn`` is a landing table: ids repeat, records are delivered twice,
and corrected versions of a record land later. Two staging jobs keep a clean
table from it.

* :func:`stage_upsert` merges records into a table keyed by id, keeping
  each id's latest loaded version; merges append to a change log that is
  compacted into snapshots now and then.
* :func:`incremental_file_ingest` appends landed files to a staged table,
  each file exactly once, with a log of the files already appended so that a
  restarted run resumes where the last one stopped.

:func:`cleaned_table` turns the landed records into training rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudlens.operators.cleaning import filled_rows, settled_rows
from fraudlens.schema import ID, STAGED_SCHEMA
from fraudlens.session import run_dir
from fraudlens.sources import read_parquet, write_parquet
from fraudlens.sources.staged import (
    BATCH_COL,
    CHANGES,
    append_changes,
    committed_batches,
    compact_latest,
    read_batches,
    read_latest,
    write_batch,
)
from fraudlens.tables import CARD_TXN, load

FILE_COL = "src_file"


def upsert(
    spark: SparkSession,
    root: str,
    updates: DataFrame,
    key: str = ID,
    order: str = "load_ts",
    compact_every: int = 10,
) -> DataFrame:
    """Merge ``updates`` into the table at ``root`` and return the table.

    The records are appended as the next batch of the table's change log, so
    a merge writes what the updates hold; every ``compact_every`` batches the
    log is folded into a new snapshot. The table read back holds each key's
    latest row by ``order``: applying records again, in other batches or in
    another order gives the same table.
    """
    done = committed_batches(spark, f"{root.rstrip('/')}/{CHANGES}")
    batch = done[-1] + 1 if done else 0
    append_changes(updates, root, batch)
    if compact_every and (batch + 1) % compact_every == 0:
        compact_latest(spark, root, updates.schema, key, order)
    return read_latest(spark, root, updates.schema, key, order)


def stage_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The staged table after merging every landed record, latest version per id."""
    root = out_dir or run_dir(spark, "staged-latest")
    return upsert(spark, root, load(spark, data_dir, CARD_TXN))


def _log_schema(file_col: str) -> T.StructType:
    return T.StructType([T.StructField(file_col, T.StringType()), T.StructField(BATCH_COL, T.IntegerType())])


def appended_files(spark: SparkSession, log_root: str, file_col: str = FILE_COL) -> DataFrame:
    """The log of appended files: ``(file, batch)``, one row per file."""
    return read_batches(spark, log_root, _log_schema(file_col))


def append_new_files(
    spark: SparkSession,
    landed: DataFrame,
    table_root: str,
    log_root: str,
    file_col: str = FILE_COL,
) -> int | None:
    """Append the rows of every landed file not yet in the log; return the batch number.

    All rows of a file travel together. The files not yet logged form the
    next batch: their rows are written to ``<table_root>/batch=<n>``, and only
    then are the file names logged under ``<log_root>/batch=<n>``. A run that
    stops between the two steps leaves the batch unlogged, so the next run
    takes the same files again and overwrites that folder: no file is taken
    twice and none is missed. Returns None when nothing was pending.
    """
    log = appended_files(spark, log_root, file_col)
    last = log.agg(F.max(BATCH_COL)).first()[0]
    batch = 0 if last is None else int(last) + 1
    done = log.select(file_col).distinct()
    pending = landed.join(done, landed[file_col].eqNullSafe(done[file_col]), "left_anti")
    files = pending.select(file_col).distinct()
    if files.isEmpty():
        return None
    write_batch(pending, table_root, batch)
    write_batch(
        spark.read.parquet(f"{table_root.rstrip('/')}/{BATCH_COL}={batch}").select(file_col).distinct(),
        log_root,
        batch,
    )
    return batch


def read_appended(spark: SparkSession, table_root: str, log_root: str, schema: T.StructType, file_col: str = FILE_COL):
    """The staged table: rows of the batches that the log has committed."""
    last = appended_files(spark, log_root, file_col).agg(F.max(BATCH_COL)).first()[0]
    if last is None:
        return spark.createDataFrame([], schema)
    with_batch = T.StructType(schema.fields + [T.StructField(BATCH_COL, T.IntegerType())])
    rows = read_batches(spark, table_root, with_batch)
    return rows.filter(F.col(BATCH_COL) <= F.lit(int(last))).drop(BATCH_COL)


def incremental_file_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append every landed file of ``card_txn`` to a staged table exactly once."""
    base = out_dir or run_dir(spark, "file-ingest")
    landed = load(spark, data_dir, CARD_TXN)
    append_new_files(spark, landed, f"{base}/staged", f"{base}/log")
    return read_appended(spark, f"{base}/staged", f"{base}/log", STAGED_SCHEMA)


def cleaned_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one complete training row per payment, and return these rows.

    They go to ``<out_dir>/cleaned``. Ids whose latest records disagree or have
    no valid label go to ``<out_dir>/quarantine`` with the reason.
    """
    base = out_dir or run_dir(spark, "cleaned")
    write_parquet(settled_rows(load(spark, data_dir, CARD_TXN)), f"{base}/settled")
    settled = read_parquet(spark, f"{base}/settled")
    write_parquet(settled.filter("reason IS NOT NULL").select(ID, "reason"), f"{base}/quarantine")
    write_parquet(filled_rows(settled), f"{base}/cleaned")
    return read_parquet(spark, f"{base}/cleaned")
